"""Register a folder of published files as a catalog table that can be queried by name."""

import logging
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, unix_micros
from pyspark.sql.types import StructField, StructType

from legwork.functions.columns import named_struct
from legwork.storage import Location, WorkFolder, glob_literal

log = logging.getLogger(__name__)

_CRAWLED_UNTIL_PROPERTY = "legwork.crawledUntil"


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class TableName:
    """Identifies a table in the session catalog. Its database is created at ``location`` if it does not exist."""

    database: str
    table: str
    location: str | None = None

    @classmethod
    def parse(cls, name: str) -> "TableName":
        database, _, table = name.rpartition(".")
        return cls(database or "default", table)

    @classmethod
    def in_new_database(cls, spark: SparkSession, table: str) -> "TableName":
        """Return a table name in a unique database on shared storage, isolated from other jobs."""
        return cls(
            f"legwork_{uuid.uuid4().hex[:12]}", table, WorkFolder(spark, "database").uri
        )

    @classmethod
    def for_output(
        cls, spark: SparkSession, output_dir: str, table: str
    ) -> "TableName":
        """Return a table name whose database is derived from ``output_dir`` and is stable across sessions."""
        uri = Location(spark, output_dir).uri
        return cls(
            f"legwork_{uuid.uuid5(uuid.NAMESPACE_URL, uri).hex[:12]}",
            table,
            f"{uri}/database",
        )

    def __str__(self) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(self.table)}"

    def create_database(self, spark: SparkSession) -> None:
        create_sql = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)}"
        if self.location:
            spark.sql(
                f"{create_sql} LOCATION :location", args={"location": self.location}
            )
        else:
            spark.sql(create_sql)


@dataclass(frozen=True)
class CrawlResult:
    """Schema changes found by a crawl: columns added to the table and columns missing from all new files."""

    added: list[str]
    vanished: list[str]


def _lowercase_fields(schema: StructType) -> list[StructField]:
    return [StructField(field.name.lower(), field.dataType) for field in schema]


def _discover_new_files(
    spark: SparkSession, folder: str, table_name: TableName
) -> list[str]:
    """List files modified since the last crawl (or the latest files if none were) and update the high-water mark."""
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())
    files = spark.read.format("binaryFile").load(glob_literal(folder))
    listing = files.select("path", unix_micros("modificationTime").alias("written"))
    latest_mtime = listing.agg(F.max("written")).first()[0]
    spark.sql(
        f"ALTER TABLE {table_name} SET TBLPROPERTIES ('{_CRAWLED_UNTIL_PROPERTY}' = '{latest_mtime}')"
    )
    cutoff_mtime = min(
        int(properties.get(_CRAWLED_UNTIL_PROPERTY, 0)), latest_mtime - 1
    )
    return listing.where(col("written") > cutoff_mtime).toArrow()["path"].to_pylist()


def register(spark: SparkSession, folder: str, table_name: TableName) -> list[str]:
    """Create a table over the Parquet files in ``folder``, or add new columns if it exists. Return the added columns."""
    file_fields = _lowercase_fields(
        spark.read.option("mergeSchema", True).parquet(glob_literal(folder)).schema
    )
    table_name.create_database(spark)
    if spark.catalog.tableExists(str(table_name)):
        existing_columns = {
            column.lower() for column in spark.table(str(table_name)).columns
        }
        added_fields = [
            field for field in file_fields if field.name not in existing_columns
        ]
        if added_fields:
            spark.sql(
                f"ALTER TABLE {table_name} ADD COLUMNS ({StructType(added_fields).toDDL()})"
            )
    else:
        added_fields = file_fields
        spark.catalog.createTable(
            str(table_name), path=folder, source="parquet", mergeSchema="true"
        )
    spark.catalog.refreshTable(str(table_name))
    return [field.name for field in added_fields]


def crawl(spark: SparkSession, folder: str, table_name: TableName) -> CrawlResult:
    """Create or update the catalog table for the Parquet files in ``folder`` without rewriting any files.

    New columns are added. Columns missing from the new files are kept and reported, and read as null where absent.
    """
    folder = Location(spark, folder).uri
    added_columns = register(spark, folder, table_name)
    new_files = _discover_new_files(spark, folder, table_name)
    partition_columns = re.findall(
        r"/([^/=]+)=[^/]*(?=/)", new_files[0].removeprefix(folder).lower()
    )
    if partition_columns:
        spark.catalog.recoverPartitions(str(table_name))

    file_columns = (
        spark.read.option("mergeSchema", True)
        .parquet(*map(glob_literal, new_files))
        .columns
    )
    present_columns = {*partition_columns, *map(str.lower, file_columns)}
    missing_columns = [
        column
        for column in map(str.lower, spark.table(str(table_name)).columns)
        if column not in present_columns
    ]
    if missing_columns:
        log.warning(
            "The new files of %s no longer have: %s",
            table_name,
            ", ".join(missing_columns),
        )
    return CrawlResult(added_columns, missing_columns)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, data type, total row count and non-null count, computed in a single pass."""

    def build_column_profile(name: str, data_type: str) -> Column:
        counts = {
            "row_count": count("*"),
            "non_null_count": count(quote_identifier(name)),
        }
        return named_struct(
            column_name=lit(name.lower()), data_type=lit(data_type), **counts
        )

    profiles = [build_column_profile(name, data_type) for name, data_type in df.dtypes]
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))
