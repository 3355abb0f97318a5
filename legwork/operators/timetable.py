"""Flight-level aggregations of segments. The same flight appears in many itineraries and workbooks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    unix_seconds,
    when,
)

from legwork.functions import times
from legwork.functions.columns import (
    alias_columns,
    coalesce_zero,
    named_struct,
    explode_records,
    with_columns_evaluated_once,
)
from legwork.functions.text import all_non_empty
from legwork.operators.segments import (
    TIMESTAMP_COLUMNS,
    TIME_STRING_COLUMNS,
    deduplicate_segments,
    timed,
    with_timestamps,
)
from legwork.schemas import ROUTE

FLIGHT_KEY = ["flight_no", *ROUTE]
MIN_TRANSFER_SECONDS = times.HOUR


def select_valid_legs(segments: DataFrame, *code_columns: str) -> DataFrame:
    """Select the code columns and both timestamps where all are populated and arrival is after departure."""
    valid_segments = timed(segments.where(all_non_empty(*code_columns))).where(
        col("arrival_at") > col("departure_at")
    )
    return valid_segments.select(*code_columns, *TIMESTAMP_COLUMNS)


def build_timetable(segments: DataFrame) -> DataFrame:
    """Return one row per flight and departure, with its most frequent arrival time and aircraft.

    Each observation is exploded into one row per attribute, so a single aggregation counts all three.
    """
    departure_key = [*FLIGHT_KEY, "departure_at"]
    attribute_types = {
        "arrival_at": "timestamp_ltz",
        "aircraft": "string",
        "workbook_id": "long",
    }
    attribute_structs = [
        named_struct(
            **{
                name: col(name) if name == attribute else lit(None).cast(data_type)
                for name, data_type in attribute_types.items()
            }
        )
        for attribute in attribute_types
    ]

    def get_most_frequent(name: str, is_valid: Column) -> Column:
        return F.min(
            when(is_valid, named_struct(fewer_votes=-col("count"), answer=name))
        )["answer"]

    aggregations = alias_columns(
        arrival_at=get_most_frequent("arrival_at", col("arrival_at").isNotNull()),
        arrival_versions=count("arrival_at"),
        aircraft=get_most_frequent("aircraft", all_non_empty("aircraft")),
        sightings=F.sum(when(col("arrival_at").isNotNull(), col("count"))),
        workbooks=count("workbook_id"),
    )
    observations = deduplicate_segments(
        segments.where(all_non_empty(*FLIGHT_KEY)),
        *FLIGHT_KEY,
        *TIME_STRING_COLUMNS,
        "aircraft",
        "workbook_id"
    )
    value_counts = (
        timed(observations)
        .select(*departure_key, explode_records(*attribute_structs))
        .groupBy(*departure_key, *attribute_types)
        .count()
    )
    return value_counts.groupBy(*departure_key).agg(*aggregations)


def daily_movements(segments: DataFrame) -> DataFrame:
    """Count departures and arrivals per airport and UTC day, with the peak over a sliding 60-minute window.

    Movements are pre-aggregated per second, so even a hub's window partition has at most 86,400 rows.
    """
    movements = explode_records(
        named_struct(
            airport="origin", second=unix_seconds("departure_at"), departs=lit(True)
        ),
        named_struct(
            airport="destination", second=unix_seconds("arrival_at"), departs=lit(False)
        ),
    )
    day_window = Window.partitionBy("airport", "utc_day").orderBy("second")

    def count_cumulative_movements(seconds_ago: int) -> Column:
        cumulative_window = day_window.rangeBetween(
            Window.unboundedPreceding, -seconds_ago
        )
        return coalesce_zero(
            F.sum(col("departures") + col("arrivals")).over(cumulative_window)
        )

    return (
        with_timestamps(segments.where(all_non_empty(*FLIGHT_KEY)))
        .select(*FLIGHT_KEY, movements)
        .dropna(subset="second")
        .distinct()
        .groupBy("airport", "second")
        .agg(
            *alias_columns(
                departures=count_if("departs"), arrivals=count_if(~col("departs"))
            )
        )
        .withColumn("utc_day", date_from_unix_date(times.epoch_day("second")))
        .withColumn(
            "past_hour",
            count_cumulative_movements(0) - count_cumulative_movements(times.HOUR),
        )
        .groupBy("airport", "utc_day")
        .agg(
            *alias_columns(
                departures=F.sum("departures"),
                arrivals=F.sum("arrivals"),
                peak_hour_movements=F.max("past_hour"),
            )
        )
    )


def route_shares(segments: DataFrame) -> DataFrame:
    """Compute each airline's flight count and share per route, and the route's Herfindahl index."""
    route_airline_key = [*ROUTE, "airline_code"]
    route_window = Window.partitionBy(*ROUTE)
    valid_segments = segments.where(all_non_empty(*route_airline_key, "flight_no"))
    return (
        with_columns_evaluated_once(
            valid_segments, departure_at=times.parse_zoned_timestamp("departure_time")
        )
        .dropna(subset="departure_at")
        .groupBy(*route_airline_key, "flight_no", "departure_at")
        .agg(bool_or(col("width") == "W").alias("is_wide"))
        .groupBy(*route_airline_key)
        .agg(*alias_columns(flights=count("*"), wide_flights=count_if("is_wide")))
        .withColumn("share", col("flights") / F.sum("flights").over(route_window))
        .withColumn("concentration", F.sum(col("share") ** 2).over(route_window))
    )
