"""Jobs that compute estimates from bounded-size sketches or from models trained on the data."""

from pyspark.sql import DataFrame, SparkSession

from legwork.models import aircraft_width, flight_time, traffic_clusters, unusual
from legwork.operators import sketches
from legwork.sinks.versions import KeyedTable
from legwork.sources.tables import read_lake, read_segments, read_table
from legwork.storage import checkpoint, resolve_output_folder

# Models are trained on legs that depart before this cutoff and evaluated on the later ones.
TRAIN_BEFORE = "2026-03-20 00:00Z"


def approx_flight_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct itineraries, flights and routes per flight type and overall in a single pass."""
    return sketches.distinct_estimates(read_segments(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 travel times for each country pair."""
    return sketches.duration_quantiles(read_lake(spark, data_dir))


def approx_heavy_flights(
    spark: SparkSession, data_dir: str, one_in: int = sketches.HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find the flights used by the most itineraries (heavy hitters) without counting every flight."""
    return sketches.find_heavy_hitter_flights(read_segments(spark, data_dir), one_in)


def approx_weekly_itineraries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing-week distinct offers per destination country from stored daily sketches.

    New sketches are merged with the stored ones, even for the same day, so the lake only needs the new runs.
    """
    sketch_dir = resolve_output_folder(spark, output_dir, "offer-sketches")
    sketch_table = KeyedTable(spark, sketch_dir, sketches.DAY_KEY, "unix_date(run_day)")
    daily_sketches = sketches.daily_offer_sketches(read_lake(spark, data_dir))
    if sketch_table.exists():
        daily_sketches = checkpoint(daily_sketches)
        daily_sketches = sketches.merge_daily_sketches(
            daily_sketches.unionByName(sketch_table.read(near=daily_sketches))
        )
    sketch_table.upsert(daily_sketches)
    return sketches.estimate_weekly_offers(sketch_table.read())


def flight_time_model(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict each leg's flight time from coordinates and aircraft, as a fallback for wrong or unparseable arrivals."""
    airport_entries = read_table(spark, data_dir, "airport_entries")
    return flight_time.predict_flight_times(
        read_segments(spark, data_dir), airport_entries, train_before
    )


def aircraft_width_model(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict each leg's aircraft body width, as a fallback when the response omits it."""
    return aircraft_width.predict_widths(read_segments(spark, data_dir), train_before)


def airport_traffic_clusters(
    spark: SparkSession, data_dir: str, clusters: int = traffic_clusters.NUM_CLUSTERS
) -> DataFrame:
    """Cluster airports by the time-of-day distribution of their departures."""
    return traffic_clusters.cluster_airports(read_segments(spark, data_dir), clusters)


def unusual_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each published itinerary from its legs, airlines, detour and duration."""
    return unusual.score_itineraries(read_lake(spark, data_dir))
