"""The typed reporting table, stored in the session catalog or a JDBC database."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from legwork.functions.columns import alias_columns
from legwork.sinks.catalog import TableName
from legwork.storage import resolve_output_folder

log = logging.getLogger(__name__)

NAME_SETTING = "spark.legwork.table.name"
# Each setting under this prefix is a JDBC option: url, user, password, numPartitions and so on.
JDBC_SETTING_PREFIX = "spark.legwork.table.jdbc."
DEFAULT_TABLE = "flight_itineraries"
JDBC_DEFAULTS = {"batchsize": "10000", "numPartitions": "16"}


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet catalog table. If its database has an explicit location, its path is stable across sessions."""

    name: TableName

    def empty_and_load(self, df: DataFrame) -> None:
        spark, name = df.sparkSession, str(self.name)
        self.name.create_database(spark)
        if not spark.catalog.tableExists(name):
            path = self.name.location and f"{self.name.location}/{self.name.table}"
            spark.catalog.createTable(
                name, path, source="parquet", schema=df.schema.toNullable()
            )
        # Select the target columns first so that a schema mismatch fails before any data is overwritten.
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(str(self.name))

    def count(self, spark: SparkSession) -> int:
        return self.read(spark).count()


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table reachable from every executor. ``options`` may hold a password, so the repr omits it."""

    name: str
    options: Mapping[str, str] = field(repr=False)

    def empty_and_load(self, df: DataFrame) -> None:
        options = {
            **JDBC_DEFAULTS,
            **self.options,
            "dbtable": self.name,
            "truncate": "true",
        }
        df.write.format("jdbc").options(**options).mode("overwrite").save()

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.format("jdbc").options(**self.options, dbtable=self.name).load()
        )

    def count(self, spark: SparkSession) -> int:
        count_query = f"SELECT COUNT(*) AS row_total FROM {self.name}"
        return int(
            spark.read.format("jdbc")
            .options(**self.options, query=count_query)
            .load()
            .first()[0]
        )


ReportingTable = CatalogTable | JdbcTable


def get_configured_table(
    spark: SparkSession, output_dir: str | None = None
) -> ReportingTable:
    """Return the table set in the Spark config, falling back to the table for ``output_dir``, then to a new one."""
    name = spark.conf.get(NAME_SETTING, None)
    jdbc_options = {
        key.removeprefix(JDBC_SETTING_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_SETTING_PREFIX)
    }
    if jdbc_options:
        return JdbcTable(name or DEFAULT_TABLE, jdbc_options)
    if name:
        return CatalogTable(TableName.parse(name))
    return CatalogTable(
        TableName.for_output(
            spark, resolve_output_folder(spark, output_dir, "reporting"), DEFAULT_TABLE
        )
    )


@dataclass(frozen=True)
class LoadResult:
    """The result of a refresh: the table's ``row_count`` on success, or the ``error`` on failure."""

    table: str
    row_count: int | None = None
    error: Exception | None = None

    @property
    def failed(self) -> bool:
        return self.error is not None

    def as_report(self, spark: SparkSession) -> DataFrame:
        error = lit(self.error and str(self.error)).cast("string")
        columns = alias_columns(
            table=lit(self.table),
            row_count=lit(self.row_count).cast("long"),
            error=error,
        )
        return spark.range(0, 1, 1, 1).select(*columns)


def refresh(table: ReportingTable, df: DataFrame) -> LoadResult:
    """Truncate the table, keeping its definition, then load ``df`` and verify the row count.

    Errors are logged and returned rather than raised, so that the run can still write its files.
    A row count mismatch, such as duplicate inserts from a retried task, is also an error.
    """
    try:
        table.empty_and_load(df)
        actual_count = table.count(df.sparkSession)
        expected_count = df.count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"{expected_count} rows were sent, but the table holds {actual_count}"
            )
    except Exception as error:
        log.error("Loading %s failed: %s", table.name, error)
        return LoadResult(str(table.name), error=error)
    log.info("Loaded %d rows into %s", actual_count, table.name)
    return LoadResult(str(table.name), row_count=actual_count)
