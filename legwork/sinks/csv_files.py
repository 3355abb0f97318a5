"""Read and write CSV that round-trips losslessly, except that '' is read back as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from legwork.operators.lake import run_day
from legwork.sinks.fixed_folder import SnapshotFolder
from legwork.storage import glob_literal

# RFC 4180 quoting. By default, Spark trims values, escapes with backslashes and treats a
# newline inside quotes as the end of a record.
_COMMON_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {**_COMMON_OPTIONS, "quoteAll": True, "lineSep": "\n", "emptyValue": ""}
READ_OPTIONS = {**_COMMON_OPTIONS, "multiLine": True, "mode": "FAILFAST"}

# Multiline CSV files are not splittable, so limit their size.
ROWS_PER_FILE = 500_000


def replace_csv(rows: DataFrame, parent: str, name: str) -> None:
    """Overwrite the folder ``<parent>/<name>`` with ``rows`` as CSV, even if ``rows`` is empty."""
    writer = rows.write.options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    SnapshotFolder(rows.sparkSession, parent, name).fill(writer.csv)


def write_dated_csv(itineraries: DataFrame, folder: str) -> None:
    """Write CSV partitioned by ``run_day``, overwriting only the partitions present in the input.

    The input is clustered by run, so each task holds few days and no shuffle is needed before writing.
    """
    (
        itineraries.select("*", run_day())
        .write.options(
            **WRITE_OPTIONS,
            maxRecordsPerFile=ROWS_PER_FILE,
            partitionOverwriteMode="dynamic",
        )
        .partitionBy("run_day")
        .mode("overwrite")
        .csv(folder)
    )


def read_dated_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all partitions, including the ``run_day`` column. Fails if a header does not match ``schema``."""
    full_schema = StructType([*schema.fields, StructField("run_day", DateType())])
    return (
        spark.read.options(**READ_OPTIONS, enforceSchema=False)
        .schema(full_schema)
        .csv(glob_literal(folder))
    )
