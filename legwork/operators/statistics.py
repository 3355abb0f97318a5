"""Statistics on the staged segments before any cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lead,
    lit,
    row_number,
    try_divide,
)

from legwork.flight_types import type_description
from legwork.functions.columns import (
    alias_columns,
    coalesce_zero,
    named_struct,
    explode_records,
)
from legwork.operators.ranking import top_per_group
from legwork.schemas import ITINERARY_KEY, ROUTE

SEARCH_TYPE_KEY = ["flight_type", "query_type"]
TOP_ROUTES = 3
TOP_BATCHES = 3
TOP_FLIGHT_TYPES = 5

_DISTINCT_COUNTS = {
    "solution_ids": "solution_id",
    "batch_numbers": "batch_number",
    "origins": "origin",
    "destinations": "destination",
}


def _explode_rollup_levels() -> Column:
    """Explode each row into one per rollup level, with the keys that the level ignores set to null."""
    null_string = lit(None).cast("string")
    return explode_records(
        named_struct(
            level=lit("overall"), flight_type=null_string, query_type=null_string
        ),
        named_struct(
            level=lit("flight_type"), flight_type="flight_type", query_type=null_string
        ),
        named_struct(
            level=lit("query_type"), flight_type="flight_type", query_type="query_type"
        ),
    )


def flight_statistics(segments: DataFrame) -> DataFrame:
    """Compute exact counts overall, per flight type, and per flight type and query type.

    A rollup with five distinct counts would expand every segment into eighteen rows. Instead, values are
    deduplicated at the finest grain first. Itineraries never span groups, so their counts are summed.
    """
    level_key = ["level", *SEARCH_TYPE_KEY]
    additive_counts = (
        segments.groupBy(*ITINERARY_KEY)
        .count()
        .groupBy(*SEARCH_TYPE_KEY)
        .agg(*alias_columns(segments=F.sum("count"), itineraries=count("*")))
        .select(_explode_rollup_levels(), "segments", "itineraries")
    )
    measure_structs = [
        named_struct(measure=lit(name), value=col(column).cast("string"))
        for name, column in _DISTINCT_COUNTS.items()
    ]
    distinct_values = (
        segments.select(*SEARCH_TYPE_KEY, explode_records(*measure_structs))
        .distinct()
        .select(_explode_rollup_levels(), "measure", "value")
        .distinct()
    )
    default_total_row = segments.sparkSession.range(0, 1, 1, 1).select(
        lit("overall").alias("level")
    )
    totals = (
        additive_counts.unionByName(distinct_values, allowMissingColumns=True)
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy(*level_key)
        .agg(
            *alias_columns(
                segments=coalesce_zero(F.sum("segments")),
                itineraries=coalesce_zero(F.sum("itineraries")),
            ),
            *[
                count_if(col("measure") == name).alias(name)
                for name in _DISTINCT_COUNTS
            ],
        )
    )
    return totals.select(
        *level_key,
        type_description("flight_type").alias("description"),
        "segments",
        "itineraries",
        *_DISTINCT_COUNTS,
        try_divide("segments", "itineraries").alias("avg_segments"),
    )


def batch_sizes(segments: DataFrame) -> DataFrame:
    """Rank batches by segment count per search type, flagging the largest when there is more than one batch."""
    size_window = Window.partitionBy(*SEARCH_TYPE_KEY).orderBy(
        desc("segments"), "batch_number"
    )
    has_multiple_batches = (col("rank") > 1) | lead("segments").over(
        size_window
    ).isNotNull()
    return (
        segments.groupBy(*SEARCH_TYPE_KEY, "batch_number")
        .agg(count("*").alias("segments"))
        .withColumn("rank", row_number().over(size_window))
        .withColumn("is_top", (col("rank") <= TOP_BATCHES) & has_multiple_batches)
    )


def busiest_routes(segments: DataFrame, top_n: int = TOP_ROUTES) -> DataFrame:
    """Return the top routes by segment count for each flight type and query type."""
    route_counts = (
        segments.dropna(subset=ROUTE)
        .groupBy(*SEARCH_TYPE_KEY, *ROUTE)
        .agg(count("*").alias("segments"))
    )
    top_routes = top_per_group(
        route_counts, SEARCH_TYPE_KEY, [desc("segments"), *ROUTE], top_n
    )
    return top_routes.select(*SEARCH_TYPE_KEY, "rank", *ROUTE, "segments")


def null_counts(df: DataFrame) -> DataFrame:
    """Count nulls in a single pass, returning each column with nulls as ``item`` and its count as ``row_count``."""
    counts = df.agg(*[count_if(col(name).isNull()).alias(name) for name in df.columns])
    return counts.unpivot([], df.columns, "item", "row_count").where(
        col("row_count") > 0
    )


def profile_segments(segments: DataFrame) -> DataFrame:
    """Report the most frequent flight types and the columns with nulls, ranking each section by row count."""
    sort_order = [desc("row_count"), "item"]
    flight_types = segments.groupBy(col("flight_type").alias("item")).agg(
        count("*").alias("row_count")
    )
    top_flight_types = (
        flight_types.orderBy(*sort_order)
        .limit(TOP_FLIGHT_TYPES)
        .withColumn("section", lit("flight_type"))
    )
    sections = top_flight_types.unionByName(
        null_counts(segments).withColumn("section", lit("nulls"))
    )
    rank = row_number().over(Window.partitionBy("section").orderBy(*sort_order))
    return sections.select("section", "item", "row_count", rank.alias("rank"))
