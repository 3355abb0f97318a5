"""Read the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators.dimensions import Dimensions, ReferenceEntries
from legwork.schemas import TABLE_SCHEMAS
from legwork.storage import Location, glob_literal

BATCH_BYTES_SETTING = "spark.legwork.stream.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 256 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        glob_literal(f"{data_dir}/{name}.parquet")
    )
    # Drop extra columns that partition discovery adds for subfolders such as ``run=...``.
    return (
        df
        if df.columns == TABLE_SCHEMAS[name].names
        else df.select(*TABLE_SCHEMAS[name].names)
    )


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_segments")


def read_entries(spark: SparkSession, data_dir: str) -> ReferenceEntries:
    return ReferenceEntries(
        *(
            read_table(spark, data_dir, f"{kind}_entries")
            for kind in ReferenceEntries._fields
        )
    )


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    return Dimensions.build(
        read_entries(spark, data_dir), read_table(spark, data_dir, "country_sheet")
    )


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_itineraries")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_documents")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files as they arrive, limiting the bytes read per micro-batch."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    # Treat subfolders as partitions only if they are named after columns in the table's schema.
    partitions = Location(spark, f"{data_dir}/{name}.parquet").glob(
        f"{{{','.join(TABLE_SCHEMAS[name].names)}}}=*"
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    if partitions:
        return reader.parquet(f"{data_dir}/{name}.parquet")
    # The file source accepts a single file only through a glob pattern, hence the braces.
    return reader.parquet(
        f"{glob_literal(str(data_dir))}/{{{name}.parquet}}", recursiveFileLookup=True
    )
