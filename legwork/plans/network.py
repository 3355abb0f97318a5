"""Graph analysis jobs on the route network built from the flight segments."""

from pyspark.sql import DataFrame, SparkSession

from legwork.network import closure, components, importance, paths
from legwork.sources.tables import read_segments

MAIN_HUB = "QXH"
READY_AT = "2026-03-16 00:00Z"


def reach_from_hub(
    spark: SparkSession, data_dir: str, hub: str = MAIN_HUB
) -> DataFrame:
    """Find every airport reachable from the hub, with the minimum leg count and minimum flight time."""
    return paths.find_reachable_airports(read_segments(spark, data_dir), hub)


def earliest_arrivals(
    spark: SparkSession, data_dir: str, hub: str = MAIN_HUB, ready_at: str = READY_AT
) -> DataFrame:
    """Find the earliest arrival at each airport for a shipment ready at the hub, allowing an hour per transfer."""
    return paths.earliest_arrivals(read_segments(spark, data_dir), hub, ready_at)


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each flight type's route network."""
    return components.connected_airports(read_segments(spark, data_dir))


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank, weighting each edge by its segment count."""
    return importance.page_rank(read_segments(spark, data_dir))


def hub_closure_impact(
    spark: SparkSession, data_dir: str, hub: str = MAIN_HUB
) -> DataFrame:
    """Compare the number of legs each served airport pair needs with and without the hub."""
    return closure.closure_impact(read_segments(spark, data_dir), hub)
