"""Airport positions and nearest neighbours."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from legwork.functions import geo
from legwork.functions.columns import coalesce_zero, with_columns_evaluated_once
from legwork.operators.ranking import first_per_group, top_per_group
from legwork.storage import checkpoint

_AXES = ["x", "y", "z"]
_CELL = ["level", *_AXES]
# Each level halves the cell width; the finest is about ten metres for a search radius of 300 km.
_FINEST_LEVEL = 15


def airport_positions(airport_entries: DataFrame) -> DataFrame:
    """Return the first valid ``position`` for each airport code, by ``entry_id``."""
    distinct_entries = airport_entries.groupBy("code", "latitude", "longitude").agg(
        F.min("entry_id").alias("entry_id")
    )
    positions = with_columns_evaluated_once(
        distinct_entries, position=geo.position("latitude", "longitude")
    )
    valid_positions = positions.select("code", "entry_id", "position").dropna()
    return first_per_group(valid_positions, ["code"], ["entry_id"]).drop("entry_id")


def _with_grid_cell(points: DataFrame, radius_km: float) -> DataFrame:
    """Add the 3D grid cell containing ``position``; at ``level`` 0 the cell width equals the search radius."""
    cell_width_km = radius_km / F.pow(lit(2.0), "level")
    return points.withColumns(
        {
            axis: floor(coordinate_km / cell_width_km)
            for axis, coordinate_km in geo.cartesian_km("position").items()
        }
    )


def _neighbour_coordinate(axis: str) -> Column:
    return col(axis) + col("step")[_AXES.index(axis)]


def _find_nearest_candidates(
    query_points: DataFrame, candidates: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Find the ``k`` nearest candidates within the radius of each distinct ``position``.

    Each query point is compared with the candidates in its own and adjacent grid cells. Dense areas
    use a finer grid: if the point's cell contains at least ``k`` candidates, the nearest lie within
    that cell's diagonal, which the next coarser level covers. The result is exact.
    """
    all_levels = explode(sequence(lit(0), lit(_FINEST_LEVEL)))
    indexed_candidates = _with_grid_cell(
        candidates.withColumn("level", all_levels), radius_km
    ).withColumnRenamed("position", "at")
    dense_cells = indexed_candidates.groupBy(*_CELL).count().where(col("count") >= k)
    finest_dense_level = coalesce_zero(
        F.max(when(col("count").isNotNull(), col("level")))
    )
    search_levels = (
        _with_grid_cell(query_points.withColumn("level", all_levels), radius_km)
        .join(dense_cells, _CELL, "left")
        .groupBy("position")
        .agg(greatest(finest_dense_level - 1, lit(0)).alias("level"))
    )
    neighbour_offsets = lit(
        [list(offset) for offset in product((-1, 0, 1), repeat=len(_AXES))]
    )
    candidates_in_radius = (
        _with_grid_cell(search_levels, radius_km)
        .withColumn("step", explode(neighbour_offsets))
        .withColumns({axis: _neighbour_coordinate(axis) for axis in _AXES})
        .join(indexed_candidates, _CELL)
        .withColumn("distance_km", geo.distance_km("position", "at"))
        .where(col("distance_km") <= radius_km)
    )
    return top_per_group(
        candidates_in_radius, ["position"], ["distance_km", "alternate"], k
    ).drop("rank")


def find_nearest_alternates(
    airport_entries: DataFrame, segments: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """For each airport, find the ``k`` nearest other airports within the radius that have departing segments.

    Airports with identical positions share one search. Ties are broken by ascending code, so only
    the first ``k + 1`` active airports at a position can be selected as alternates.
    """
    departure_counts = segments.groupBy(col("origin").alias("code")).agg(
        count_distinct("segment_id").alias("departing_segments")
    )
    airports = checkpoint(
        airport_positions(airport_entries).join(departure_counts, "code", "left")
    )
    active_airports = airports.dropna(subset="departing_segments").withColumnRenamed(
        "code", "alternate"
    )
    k_including_self = k + 1
    candidates = top_per_group(
        active_airports, ["position"], ["alternate"], k_including_self
    ).drop("rank")
    nearest = _find_nearest_candidates(
        airports.select("position"), candidates, k_including_self, radius_km
    )
    alternates = airports.select(col("code").alias("airport"), "position").join(
        nearest, "position"
    )
    alternates = alternates.where(col("airport") != col("alternate"))
    ranked = top_per_group(alternates, ["airport"], ["distance_km", "alternate"], k)
    return ranked.select(
        "airport", "rank", "alternate", "distance_km", "departing_segments"
    )
