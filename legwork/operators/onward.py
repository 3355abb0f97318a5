"""Count onward connections using a sweep line over each airport's daily events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    last,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from legwork.functions import times
from legwork.functions.columns import (
    alias_columns,
    coalesce_zero,
    named_struct,
    explode_records,
)
from legwork.operators.segments import TIMESTAMP_COLUMNS
from legwork.operators.timetable import (
    FLIGHT_KEY,
    MIN_TRANSFER_SECONDS,
    select_valid_legs,
)
from legwork.storage import checkpoint

MAX_TRANSFER_SECONDS = times.DAY


def _build_transfer_events(flights: DataFrame) -> DataFrame:
    """Aggregate departure and query events by ``airport``, ``other`` airport, ``day`` and ``second``.

    A query event (``is_asked``) occurs at arrival plus the minimum transfer time, with the flight's origin
    as ``other``. A departure is replicated to every day whose queries could connect to it, at most two.
    """
    departure_second = unix_seconds("departure_at")
    query_second = unix_seconds("arrival_at") + MIN_TRANSFER_SECONDS
    days = sequence(
        times.epoch_day(
            departure_second - (MAX_TRANSFER_SECONDS - MIN_TRANSFER_SECONDS)
        ),
        times.epoch_day(departure_second),
    )
    departure_columns = alias_columns(
        airport="origin",
        other="destination",
        day=explode(days),
        second=departure_second,
    )
    query_columns = alias_columns(
        airport="destination",
        other="origin",
        day=times.epoch_day(query_second),
        second=query_second,
    )
    return (
        flights.select(*departure_columns, lit(True).alias("departs"))
        .unionByName(flights.select(*query_columns, lit(False).alias("departs")))
        .groupBy("airport", "other", "day", "second")
        .agg(
            *alias_columns(
                departures=count_if("departs"), is_asked=bool_or(~col("departs"))
            )
        )
    )


def _window_entry_second() -> Column:
    """Return the last second before a departure enters the transfer window."""
    return col("second") - (MAX_TRANSFER_SECONDS - MIN_TRANSFER_SECONDS) - 1


def _with_route_window_counts(events: DataFrame) -> DataFrame:
    """Add each route's departure count within the transfer window (``in_reach``) and its ``previous`` departure time."""
    descending_window = Window.partitionBy("airport", "other", "day").orderBy(
        desc("second")
    )
    ascending_window = Window.partitionBy("airport", "other", "day").orderBy("second")

    def count_departures_from(offset_seconds: int) -> Column:
        return coalesce_zero(
            F.sum("departures").over(
                descending_window.rangeBetween(
                    Window.unboundedPreceding, -offset_seconds
                )
            )
        )

    departure_second = when(col("departures") > 0, col("second"))
    return events.withColumns(
        {
            "in_reach": count_departures_from(0)
            - count_departures_from(MAX_TRANSFER_SECONDS - MIN_TRANSFER_SECONDS + 1),
            "previous": F.max(departure_second).over(
                ascending_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )


def _count_reachable_per_airport(events: DataFrame) -> DataFrame:
    """Count reachable flights and destinations and find the next departure for each airport and query time.

    Sweeping backwards in time, a departure is added at its departure time and removed when it leaves the
    transfer window. It counts for its destination until then, or until an earlier departure there replaces it.
    """
    zero = lit(0).cast("long")
    departure_count = col("departures")
    departure_indicator = (departure_count > 0).cast("long")

    def build_delta(
        second: Column,
        flight_delta: Column,
        destination_delta: Column,
        is_event_time: bool = False,
    ) -> Column:
        destination = when((departure_count > 0) & lit(is_event_time), col("other"))
        is_query = col("is_asked") & lit(is_event_time)
        return named_struct(
            second=second,
            flights=flight_delta,
            destinations=destination_delta,
            bound_for=destination,
            is_asked=is_query,
        )

    deltas = explode_records(
        build_delta(
            col("second"), departure_count, departure_indicator, is_event_time=True
        ),
        build_delta(_window_entry_second(), -departure_count, zero),
        build_delta(
            greatest(_window_entry_second(), "previous"), zero, -departure_indicator
        ),
    )
    # The minimum and maximum are equal if and only if all departures in that second share a destination.
    departure_summary = named_struct(
        second="second", lowest=F.min("bound_for"), highest=F.max("bound_for")
    )
    per_second_aggregates = alias_columns(
        flights=F.sum("flights"),
        destinations=F.sum("destinations"),
        leaving=when(count("bound_for") > 0, departure_summary),
        is_asked=bool_or("is_asked"),
    )
    descending_window = Window.partitionBy("airport", "day").orderBy(desc("second"))
    current_and_later_window = descending_window.rowsBetween(
        Window.unboundedPreceding, 0
    )
    later_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    destination = col("leaving.lowest")
    next_destination_differs = (col("then.lowest") != destination) | (
        col("then.highest") != destination
    )
    reachability_columns = alias_columns(
        flights=F.sum("flights").over(current_and_later_window),
        destinations=F.sum("destinations").over(current_and_later_window),
        next=coalesce("leaving", "then"),
        next_elsewhere=F.min(when(next_destination_differs, col("then.second"))).over(
            current_and_later_window
        ),
    )
    return (
        events.select("airport", "day", deltas)
        .where(col("is_asked") | (col("flights") != 0) | (col("destinations") != 0))
        .groupBy("airport", "day", "second")
        .agg(*per_second_aggregates)
        .withColumn("then", last("leaving", ignorenulls=True).over(later_window))
        .select("airport", "second", "is_asked", *reachability_columns)
        .where("is_asked")
        .drop("is_asked")
    )


def compute_onward_connections(segments: DataFrame) -> DataFrame:
    """Summarise each flight's onward connections, excluding direct returns to its origin.

    Avoids joining arrivals to departures, which would be quadratic at a hub. Running counts give the
    departures within the transfer window at each airport, and return flights are then subtracted.
    """
    flights = checkpoint(select_valid_legs(segments, *FLIGHT_KEY).distinct())
    events = checkpoint(_with_route_window_counts(_build_transfer_events(flights)))
    return_flight_counts = events.where("is_asked").select(
        "airport", "other", "second", "in_reach"
    )

    onward_count = col("flights") - col("in_reach")
    next_is_return = (col("next.lowest") == col("origin")) & (
        col("next.highest") == col("origin")
    )
    first_onward_second = when(next_is_return, col("next_elsewhere")).otherwise(
        col("next.second")
    )
    onward_columns = alias_columns(
        onward_flights=onward_count,
        onward_destinations=col("destinations") - (col("in_reach") > 0).cast("long"),
        first_onward_at=when(onward_count > 0, timestamp_seconds(first_onward_second)),
    )
    query_columns = alias_columns(
        airport="destination",
        other="origin",
        second=unix_seconds("arrival_at") + MIN_TRANSFER_SECONDS,
    )
    return (
        flights.select("*", *query_columns)
        .join(return_flight_counts, ["airport", "other", "second"])
        .join(_count_reachable_per_airport(events), ["airport", "second"])
        .select(*FLIGHT_KEY, *TIMESTAMP_COLUMNS, *onward_columns)
    )
