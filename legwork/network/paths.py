"""Single-source shortest paths by leg count, flight time and scheduled arrival time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    pmod,
    shiftleft,
    shiftright,
    timestamp_seconds,
    unix_seconds,
    when,
)

from legwork.functions import times
from legwork.functions.columns import alias_columns, named_struct
from legwork.network.links import Links, filter_valid_links
from legwork.operators.segments import TIMESTAMP_COLUMNS
from legwork.operators.timetable import MIN_TRANSFER_SECONDS, select_valid_legs
from legwork.schemas import ROUTE

_STEPS_PER_CHECK = 4
_LEG_BITS = 24


def _single_row_df(df: DataFrame, **columns: Column) -> DataFrame:
    return df.sparkSession.range(0, 1, 1, 1).select(*alias_columns(**columns))


def _relax(
    edges: DataFrame,
    start: DataFrame,
    onward: dict[str, Column],
    usable: Column | None = None,
) -> DataFrame:
    """Relax edges until every airport's costs converge (Bellman-Ford).

    ``onward`` maps each cost column to its candidate value at an edge's destination. Only airports that
    improved in the previous iteration propagate their costs.
    """
    is_self_loop = col("stays")
    previous_costs = {cost: F.min(when(is_self_loop, col(cost))) for cost in onward}
    best_costs = {
        cost: F.min(when(is_self_loop, col(cost)).otherwise(candidate))
        for cost, candidate in onward.items()
    }
    improved = ~named_struct(**best_costs).eqNullSafe(named_struct(**previous_costs))
    graph = Links(edges, also=start)
    send_condition = col("improved") if usable is None else col("improved") & usable
    step = graph.step(alias_columns(**best_costs, improved=improved), send_condition)

    costs = start.withColumn("improved", lit(True))
    while True:
        costs, metrics = graph.run(
            costs, step, _STEPS_PER_CHECK, moving=count_if("improved")
        )
        if not metrics["moving"]:
            return costs.drop("improved")


def find_reachable_airports(segments: DataFrame, hub: str) -> DataFrame:
    """Return every airport reachable from ``hub`` with its minimum leg count and minimum flight time."""
    valid_legs = select_valid_legs(filter_valid_links(segments), *ROUTE)
    edges = valid_legs.groupBy(*ROUTE).agg(
        F.min(times.seconds_between(*TIMESTAMP_COLUMNS)).alias("seconds")
    )
    initial_costs = _single_row_df(
        segments,
        airport=lit(hub),
        fewest_legs=lit(0),
        least_seconds=lit(0).cast("long"),
    )
    cost_updates = {
        "fewest_legs": col("fewest_legs") + 1,
        "least_seconds": col("least_seconds") + col("seconds"),
    }
    return _relax(edges, initial_costs, cost_updates)


def earliest_arrivals(segments: DataFrame, hub: str, ready_at: str) -> DataFrame:
    """Return the earliest arrival per airport for a shipment ready at ``hub`` at the zoned timestamp ``ready_at``.

    Iteration k finds the earliest arrivals using at most k flights, so the last iteration to improve an
    airport gives the fewest flights needed for that arrival. ``journey`` packs the arrival time in epoch
    seconds (high bits) and the leg count (low bits) into one integer, so aggregating its minimum needs no sort.
    """
    ready_ts = times.parse_zoned_timestamp(lit(ready_at))
    candidate_segments = filter_valid_links(segments).where(col("destination") != hub)
    eligible_legs = select_valid_legs(candidate_segments, *ROUTE).where(
        col("departure_at") >= ready_ts
    )
    flights = eligible_legs.groupBy(*ROUTE, "departure_at").agg(
        F.min("arrival_at").alias("arrival_at")
    )

    arrival_seconds = shiftright("journey", _LEG_BITS)
    leg_count = pmod("journey", 2**_LEG_BITS)
    initial_arrival_seconds = unix_seconds(ready_ts) - MIN_TRANSFER_SECONDS
    journeys = _relax(
        flights,
        start=_single_row_df(
            segments,
            airport=lit(hub),
            journey=shiftleft(initial_arrival_seconds, _LEG_BITS),
        ),
        onward={
            "journey": shiftleft(unix_seconds("arrival_at"), _LEG_BITS) + leg_count + 1
        },
        usable=unix_seconds("departure_at") >= arrival_seconds + MIN_TRANSFER_SECONDS,
    )
    arrival_cols = alias_columns(
        arrival_at=timestamp_seconds(arrival_seconds), legs=leg_count.cast("int")
    )
    return journeys.where(col("airport") != hub).select("airport", *arrival_cols)
