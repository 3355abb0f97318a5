"""Connected components of the airport graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode

from legwork.network.links import filter_valid_links
from legwork.network.stars import connected_components
from legwork.operators.salting import with_group_aggregates
from legwork.schemas import ROUTE


def connected_airports(segments: DataFrame) -> DataFrame:
    """Return each linked airport with its component's lowest airport code and size, per flight type."""
    components = connected_components(
        filter_valid_links(segments), ROUTE, per=["flight_type"]
    )
    members = components.withColumn(
        "node", explode(array("node", "component"))
    ).distinct()
    members_with_size = with_group_aggregates(
        members, ["flight_type", "component"], ["node"], component_size=count("*")
    )
    return members_with_size.select(
        "flight_type", col("node").alias("airport"), "component", "component_size"
    )
