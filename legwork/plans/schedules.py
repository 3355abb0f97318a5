"""Flight, airline and airport statistics derived from the staged segments."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import connections, nearby, onward, timetable
from legwork.sources.tables import read_segments, read_table


def flight_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate segments into one timetable row per flight, resolving conflicts by the most frequent value."""
    return timetable.build_timetable(read_segments(spark, data_dir))


def layover_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute layover duration statistics and airline change counts per transfer airport."""
    return connections.layovers(read_segments(spark, data_dir))


def onward_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flight, count the onward flights departing 1 to 24 hours after arrival and their destinations."""
    return onward.compute_onward_connections(read_segments(spark, data_dir))


def airport_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per airport and UTC day, including the peak over a rolling 60-minute window."""
    return timetable.daily_movements(read_segments(spark, data_dir))


def airline_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's share and wide-body flight count per route, plus the route's concentration (HHI)."""
    return timetable.route_shares(read_segments(spark, data_dir))


def airline_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of airlines that frequently appear in the same itinerary."""
    return connections.frequent_airline_sets(read_segments(spark, data_dir))


def nearest_alternate_airports(
    spark: SparkSession, data_dir: str, count: int = 3, radius_km: float = 300.0
) -> DataFrame:
    """For each airport, find the nearest alternate airports within ``radius_km`` that have departures."""
    airport_entries = read_table(spark, data_dir, "airport_entries")
    return nearby.find_nearest_alternates(
        airport_entries, read_segments(spark, data_dir), count, radius_km
    )
