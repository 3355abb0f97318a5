"""Connected components using the large-star/small-star algorithm.

Edges are rewired until every component is a star centred on its minimum node. The number of iterations
is logarithmic in the component's size, regardless of its diameter (Kiveris et al., Connected Components
in MapReduce and Beyond, 2014).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, struct

from legwork.functions.columns import alias_columns, named_struct, explode_records
from legwork.operators.salting import with_group_aggregates
from legwork.storage import WorkFolder


def _with_min_neighbour(edges: DataFrame, per: Sequence[str]) -> DataFrame:
    """Add ``lowest``, the minimum of each edge's ``node`` and all of that node's neighbours."""
    return with_group_aggregates(
        edges, [*per, "node"], ["neighbour"], lowest=least(F.min("neighbour"), "node")
    )


def _contract_stars(edges: DataFrame, per: Sequence[str]) -> DataFrame:
    """Apply one large-star and one small-star step to edges directed from ``node`` to a smaller ``neighbour``."""
    node = col("node")
    neighbour = col("neighbour")
    symmetric_edges = edges.select(
        *per,
        explode_records(
            struct(node, neighbour), named_struct(node=neighbour, neighbour=node)
        )
    )
    ascending_edges = _with_min_neighbour(symmetric_edges, per).where(neighbour > node)
    large_star_edges = ascending_edges.select(
        *per, *alias_columns(node=neighbour, neighbour="lowest")
    )
    small_star_expr = explode_records(
        named_struct(node=node, neighbour="lowest"),
        named_struct(node=neighbour, neighbour="lowest"),
    )
    return (
        _with_min_neighbour(large_star_edges, per)
        .select(*per, small_star_expr)
        .where(node != neighbour)
        .distinct()
    )


def _is_star_forest(edges: DataFrame, per: Sequence[str]) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = explode_records(
        named_struct(node="node", is_leaf=lit(True)),
        named_struct(node="neighbour", is_leaf=lit(False)),
    )
    is_inner = bool_or("is_leaf") & (count("*") > 1)
    return (
        not edges.select(*per, endpoints)
        .groupBy(*per, "node")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .count()
    )


def connected_components(
    edges: DataFrame, endpoint_cols: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest reachable node.

    ``endpoint_cols`` names an edge's two columns, and each ``per`` group is a separate graph. The minimum node of each
    component is omitted from the result. Each iteration is written to shared storage and the previous one is deleted.
    """
    descending_edges = edges.select(
        *per,
        *alias_columns(node=greatest(*endpoint_cols), neighbour=least(*endpoint_cols))
    )
    folder = WorkFolder(edges.sparkSession, "stars")
    current_edges = folder.store(descending_edges.where("node != neighbour").distinct())
    while not _is_star_forest(current_edges, per):
        previous_folder = folder
        folder = WorkFolder(edges.sparkSession, "stars")
        current_edges = folder.store(_contract_stars(current_edges, per))
        previous_folder.remove()
    return current_edges.withColumnRenamed("neighbour", "component")
