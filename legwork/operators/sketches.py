"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from math import isqrt

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    date_add,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from legwork.functions.columns import (
    ColumnOrName,
    alias_columns,
    coalesce_zero,
    with_columns_evaluated_once,
)
from legwork.functions.text import all_non_empty, number, all_present
from legwork.operators.lake import run_day
from legwork.operators.lookups import measure
from legwork.operators.timetable import FLIGHT_KEY
from legwork.schemas import COUNTRY_PAIR, ITINERARY_KEY, OFFER_KEY, ROUTE
from legwork.session import get_parallelism

# A theta sketch keeps the 2**14 smallest hashes: 128 KB at most, exact below that many values and
# with a standard error of 0.8% above. Row order and duplicates don't affect its contents.
SKETCH_LOG_SIZE = 14
# A KLL sketch is exact up to this many values, with a rank error below 0.1% beyond that.
QUANTILE_SKETCH_SIZE = 4000
QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
HEAVY_HITTER_ONE_IN = 1000
COUNTERS_PER_HEAVY_HITTER = 64
WEEK_DAYS = 7
DAY_KEY = ["destination_country", "run_day"]


def _group_for_partial_merge(df: DataFrame, *keys: ColumnOrName) -> GroupedData:
    """Group by a salted key for a two-stage merge. One task could not hold a group's sketches from every file split."""
    return df.groupBy(
        *keys,
        (spark_partition_id() % isqrt(4 * get_parallelism(df.sparkSession))).alias(
            "share"
        )
    )


def _distinct_sketch(columns: list[str]) -> Column:
    """Build a theta sketch of the distinct value combinations, ignoring any that contain a null."""
    all_non_null = least(*[col(name).isNotNull() for name in columns])
    return theta_sketch_agg(
        when(all_non_null, xxhash64(*columns)), lit(SKETCH_LOG_SIZE)
    )


def _merged_estimate(sketch: Column) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch, lit(SKETCH_LOG_SIZE)))


def distinct_estimates(segments: DataFrame) -> DataFrame:
    """Estimate distinct itineraries, flights and routes per flight type and overall (null ``flight_type``)."""
    metric_keys = {
        "itineraries": ITINERARY_KEY,
        "flights": [*FLIGHT_KEY, "departure_time"],
        "routes": ROUTE,
    }
    sketches = _group_for_partial_merge(segments, "flight_type").agg(
        count("*").alias("segments"),
        *[
            _distinct_sketch(columns).alias(name)
            for name, columns in metric_keys.items()
        ]
    )
    default_total_row = segments.sparkSession.range(0, 1, 1, 1).select(
        col("id").alias("segments")
    )
    return (
        sketches.withColumn("flight_type", explode(array("flight_type", lit(None))))
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("flight_type")
        .agg(
            F.sum("segments").alias("segments"),
            *[_merged_estimate(col(name)).alias(name) for name in metric_keys]
        )
    )


def duration_quantiles(lake: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 travel times for each country pair."""
    durations = with_columns_evaluated_once(
        lake.where(all_present(*COUNTRY_PAIR)), hours=number("duration")
    ).where(col("hours") > 0)
    quantiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(probability))
        for name, probability in QUANTILES.items()
    }
    return (
        _group_for_partial_merge(durations, *COUNTRY_PAIR)
        .agg(kll_sketch_agg_double("hours", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(*COUNTRY_PAIR)
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            *COUNTRY_PAIR,
            *alias_columns(itineraries=kll_sketch_get_n_double("sketch"), **quantiles)
        )
    )


def find_heavy_hitter_flights(
    segments: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return the flights that account for at least ``1 / one_in`` of the segments, with their counts.

    The first pass counts segments in a fixed number of hash buckets. A heavy hitter's bucket always meets the threshold,
    and at most ``one_in`` buckets can. The second pass broadcasts those buckets and counts only their flights.
    """
    bucket = pmod(xxhash64(*FLIGHT_KEY), lit(COUNTERS_PER_HEAVY_HITTER * one_in)).alias(
        "counter"
    )
    flight_segments = segments.where(all_non_empty(*FLIGHT_KEY)).select(
        *FLIGHT_KEY, bucket
    )
    segment_count = count("*").alias("segments")
    bucket_counts = measure(
        flight_segments.groupBy("counter").agg(segment_count),
        total=coalesce_zero(F.sum("segments")),
    )
    meets_threshold = col("segments") * one_in >= bucket_counts.aggregates["total"]
    candidates = flight_segments.join(
        broadcast(bucket_counts.rows.where(meets_threshold)), "counter", "left_semi"
    )
    return candidates.groupBy(*FLIGHT_KEY).agg(segment_count).where(meets_threshold)


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches into one per country and day. The merge is idempotent."""
    return sketches.groupBy(*DAY_KEY).agg(
        theta_union_agg("sketch", lit(SKETCH_LOG_SIZE)).alias("sketch")
    )


def daily_offer_sketches(lake: DataFrame) -> DataFrame:
    """Build one ``sketch`` of the distinct offers per destination country and run day."""
    grouped_offers = _group_for_partial_merge(
        lake.where(all_present("destination_country", *OFFER_KEY)),
        "destination_country",
        run_day(),
    )
    return merge_daily_sketches(
        grouped_offers.agg(_distinct_sketch(OFFER_KEY).alias("sketch"))
    )


def estimate_weekly_offers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct offers per day and trailing seven-day window, using only the daily sketches."""
    is_same_day = col("days_later") == 0
    estimates = alias_columns(
        day_offers=_merged_estimate(when(is_same_day, col("sketch"))),
        week_offers=_merged_estimate(col("sketch")),
        has_run=bool_or(is_same_day),
    )
    return (
        daily_sketches.withColumn("days_later", explode(lit(list(range(WEEK_DAYS)))))
        .groupBy(
            "destination_country", date_add("run_day", "days_later").alias("run_day")
        )
        .agg(*estimates)
        .where("has_run")
        .drop("has_run")
    )
