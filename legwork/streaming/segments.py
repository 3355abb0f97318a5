"""Streaming metrics and itinerary assembly for staged segments, tolerating out-of-order and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, window

from legwork.functions.text import all_non_empty
from legwork.operators.groups import Groups
from legwork.operators.itineraries import aggregate_legs
from legwork.operators.lookups import lookup
from legwork.operators.segments import (
    TIMESTAMP_COLUMNS,
    clean_segments,
    has_valid_times,
    timed,
)
from legwork.schemas import ITINERARY_KEY, ROUTE
from legwork.sinks.versions import KeyedTable, workbook_partition_expr
from legwork.storage import Location, glob_literal
from legwork.streaming.counting import update_distinct_counts
from legwork.streaming.runner import process_available

HOUR_KEY = ["window_start", "flight_type", "query_type"]
_QUARTER_DAY_PARTITION_EXPR = "unix_seconds(window_start) div 21600"


def update_hourly_counts(segments: DataFrame, folder: str) -> DataFrame:
    """Maintain total and invalid segment counts per UTC staging hour, flight type and query type."""
    hourly = segments.withColumn("window_start", window("staged_at", "1 hour")["start"])
    conditions = {
        "segments": lit(True),
        "empty_origins": ~all_non_empty("origin"),
        "unreadable_times": ~has_valid_times(),
    }
    return update_distinct_counts(
        hourly, folder, HOUR_KEY, _QUARTER_DAY_PARTITION_EXPR, "segment_id", conditions
    )


def update_itineraries(segments: DataFrame, folder: str) -> DataFrame:
    """Maintain one row per itinerary, updating it whenever a leg arrives, however late.

    Legs are appended to a table rather than held in streaming state, where an itinerary would be a single
    unbounded value. Each micro-batch re-aggregates the affected itineraries from their deduplicated
    legs, so duplicate legs and replayed micro-batches have no effect. Legs and itineraries share the
    same workbook partitioning, and only partitions that received new legs are read.
    """
    spark = segments.sparkSession
    table = KeyedTable(
        spark, f"{folder}/table", ITINERARY_KEY, workbook_partition_expr(spark)
    )
    legs_folder = Location(spark, f"{folder}/legs")
    output_cols = [
        "legs",
        "flights",
        "origin_iata",
        "destination_iata",
        *TIMESTAMP_COLUMNS,
    ]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        valid_legs = timed(clean_segments(batch_df)).select(
            *ITINERARY_KEY, "segment_id", *ROUTE, "flight_no", *TIMESTAMP_COLUMNS
        )
        valid_legs.withColumn("part", expr(table.part)).write.parquet(
            legs_folder.uri, "append", partitionBy="part"
        )
        partitions = [
            legs_folder / f"part={partition_id}"
            for partition_id in table.parts_of(batch_df)
        ]
        paths = [
            glob_literal(partition.uri)
            for partition in partitions
            if partition.exists()
        ]
        legs = spark.read.schema(valid_legs.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        if table.exists():
            legs = legs.join(
                lookup(batch_df.select(*ITINERARY_KEY).distinct()),
                ITINERARY_KEY,
                "left_semi",
            )
        groups = Groups(legs, ITINERARY_KEY)
        table.upsert(
            aggregate_legs(groups.colocated(legs).distinct(), groups, output_cols)
        )

    process_available(segments, folder, process_batch)
    return table.read()
