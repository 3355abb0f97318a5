"""Write runs to the lake, the table queried by searches and reports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from legwork.operators.lake import to_lake_schema
from legwork.schemas import TABLE_SCHEMAS
from legwork.sinks.fixed_folder import SnapshotFolder
from legwork.storage import Location, glob_literal


def _get_max_row_id(lake: Location) -> int:
    if not lake.glob("run=*"):
        return 0
    df = lake.spark.read.schema(TABLE_SCHEMAS["lake_itineraries"]).parquet(
        glob_literal(lake.uri)
    )
    return df.agg(F.max("row_id")).first()[0] or 0


def _unique_row_index(df: DataFrame) -> Column:
    """Return a unique row index without a shuffle, interleaving partitions to keep gaps small."""
    partition_offset = pmod(monotonically_increasing_id(), 2**33)
    return partition_offset * df.rdd.getNumPartitions() + spark_partition_id()


def _compute_fingerprint(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum."""
    return df.agg(count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38)"))).first()


def write_run(
    df: DataFrame,
    folder: str,
    run_name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Overwrite ``run=<run_name>`` with materialized lake rows, assigning row ids above the current maximum.

    The partition is hidden until it is complete. If it already contains the same rows, the write is skipped so
    that ids stay stable and streaming readers don't reprocess them. ``transform`` may filter rows and drop
    columns. It runs after ids are assigned, so it can shuffle and its result need not be materialized.
    """
    lake = Location(df.sparkSession, folder)
    if lake.glob("*.parquet"):
        # Spark would read only the partition folders and silently ignore these files.
        raise ValueError(
            f"{lake.uri} holds files outside any run folder, so no run can be added to it"
        )
    run = SnapshotFolder(lake.spark, lake.uri, f"run={run_name}")
    new_df = transform(df)
    if not (
        run.exists()
        and _compute_fingerprint(run.read().select(*new_df.columns))
        == _compute_fingerprint(new_df)
    ):
        indexed_df = df.withColumn(
            "row_id", _get_max_row_id(lake) + 1 + _unique_row_index(df)
        )
        run.replace(transform(indexed_df).select("row_id", *new_df.columns))


def add_run(itineraries: DataFrame, folder: str, run_name: str) -> None:
    """Publish a run's materialized itineraries as strings, overwriting any previous attempt's output."""
    write_run(to_lake_schema(itineraries), folder, run_name)
