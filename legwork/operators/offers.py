"""Analytical queries over offers in the lake, by country, airline and route."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    getbit,
    least,
    lit,
    posexplode_outer,
    shiftright,
    try_divide,
    when,
)

from legwork.functions import geo, times
from legwork.functions.columns import (
    alias_columns,
    coalesce_zero,
    named_struct,
    explode_records,
    with_columns_evaluated_once,
)
from legwork.functions.text import (
    distinct_list_items,
    number,
    all_present,
    split_list,
    whole_number,
)
from legwork.operators import lake as lake_rows
from legwork.operators.groups import Groups
from legwork.operators.lookups import lookup, measure
from legwork.operators.ranking import (
    exact_medians,
    first_per_group,
    top_per_group,
    value_counts,
)
from legwork.operators.search import ROUTE_COLUMNS
from legwork.schemas import AIRPORT_PAIR, COUNTRY_PAIR, STOPS

FLIGHT_TYPE_ROUTE_KEY = ["flight_type", *AIRPORT_PAIR]
OUTLIER_MIN_ROWS = 10
OUTLIER_DEVIATIONS = 5


def filter_by_country_pair(lake: DataFrame, origin: str, destination: str) -> DataFrame:
    return lake.where(
        (col("origin_country") == origin) & (col("destination_country") == destination)
    )


def route_counts(lake: DataFrame) -> DataFrame:
    """Count published rows per country pair."""
    return lake.groupBy(*COUNTRY_PAIR).agg(count("*").alias("route_count"))


def get_flight_details(lake: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``row_id``, with parsed durations and timestamps."""
    typed_columns = alias_columns(
        duration_hours=number("duration"),
        departure_dt=times.parse_zoned_timestamp("departure_dt"),
        arrival_dt=times.parse_zoned_timestamp("arrival_dt"),
    )
    return (
        lake.orderBy("row_id")
        .limit(limit)
        .select("row_id", *ROUTE_COLUMNS, *typed_columns)
    )


def summarise_airline_durations(lake: DataFrame, leg_count_threshold: int) -> DataFrame:
    """Summarise itinerary durations for each airline that flies more than ``leg_count_threshold`` legs."""
    aggregates = alias_columns(
        flight_count=count("*"),
        avg_duration_hours=avg("hours"),
        min_duration_hours=F.min("hours"),
        max_duration_hours=F.max("hours"),
    )
    return (
        with_columns_evaluated_once(lake, hours=number("duration"))
        .dropna(subset="hours")
        .select(explode(split_list("airline_names")).alias("airline"), "hours")
        .groupBy("airline")
        .agg(*aggregates)
        .where(col("flight_count") > leg_count_threshold)
        .orderBy(desc("avg_duration_hours"), "airline")
    )


def summarise_country_pairs(lake: DataFrame) -> DataFrame:
    """Summarise total and direct itineraries, airlines and travel times per country pair.

    To use a single scan, each row is exploded by airline and only its first copy counts as an itinerary.
    """
    is_first_copy = coalesce_zero("copy") == 0
    hours = when(is_first_copy & (col("hours") > 0), col("hours"))
    airline_aggregates = alias_columns(
        itineraries=count_if(is_first_copy),
        direct=count_if(is_first_copy & (col("num_stops") == "1")),
        least=F.min(hours),
        total=F.sum(hours),
        timed=count(hours),
    )
    country_pair_aggregates = alias_columns(
        itineraries=F.sum("itineraries"),
        direct_itineraries=F.sum("direct"),
        airlines=count("airline"),
        min_hours=F.min("least"),
        avg_hours=try_divide(F.sum("total"), F.sum("timed")),
    )
    return (
        lake.where(all_present(*COUNTRY_PAIR))
        .withColumn("hours", number("duration"))
        .select(
            "*",
            posexplode_outer(distinct_list_items("airline_codes")).alias(
                "copy", "airline"
            ),
        )
        .groupBy(*COUNTRY_PAIR, "airline")
        .agg(*airline_aggregates)
        .groupBy(*COUNTRY_PAIR)
        .agg(*country_pair_aggregates)
    )


def fastest_options(lake: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` fastest distinct flight combinations per flight type and airport pair."""
    parsed = with_columns_evaluated_once(
        lake.where(all_present(*FLIGHT_TYPE_ROUTE_KEY, "flights")),
        duration_hours=number("duration"),
    )
    output_columns = ["row_id", "flights", "departure_dt", "duration_hours"]
    sort_columns = ["duration_hours", "row_id"]
    valid_rows = parsed.where(col("duration_hours") > 0).select(
        *FLIGHT_TYPE_ROUTE_KEY, *output_columns
    )
    options = first_per_group(
        valid_rows, [*FLIGHT_TYPE_ROUTE_KEY, "flights"], sort_columns
    )
    return top_per_group(options, FLIGHT_TYPE_ROUTE_KEY, sort_columns, limit).select(
        *FLIGHT_TYPE_ROUTE_KEY, "rank", *output_columns
    )


def _dominance_groups(max_stops: int) -> Column:
    """Explode an option into groups where it can dominate (``rival``), be dominated (``judged``), or both.

    One group compares options with equal stops. Unequal stop counts share a binary prefix up to their
    highest differing bit, so there is one more group per bit, where options with a 0 can dominate those
    with a 1. This compares an option against all with equal or fewer stops in a logarithmic number of groups.
    """
    num_stops = col("num_stops")
    groups = [
        named_struct(
            bit=lit(-1), shared_bits=num_stops, rival=lit(True), judged=lit(True)
        )
    ]
    for bit in range(max_stops.bit_length()):
        is_set = getbit(num_stops, lit(bit)) == 1
        groups.append(
            named_struct(
                bit=lit(bit),
                shared_bits=shiftright(num_stops, bit + 1),
                rival=~is_set,
                judged=is_set,
            )
        )
    return explode_records(*groups)


def find_pareto_optimal_options(lake: DataFrame) -> DataFrame:
    """Find each route's Pareto-optimal options by later departure, earlier arrival and fewer legs.

    Avoids pairwise comparison: in descending departure order, an option is dominated if a preceding
    ``rival`` row arrives no later. The running minimum arrival is computed within each day and then
    across days, so a busy route is distributed over many tasks.
    """
    option_key = [*FLIGHT_TYPE_ROUTE_KEY, "departure_at", "arrival_at", "num_stops"]
    rows_with_route = lake.where(all_present(*FLIGHT_TYPE_ROUTE_KEY))
    parsed = lake_rows.with_timestamps(rows_with_route).withColumn(
        "num_stops", whole_number("num_stops")
    )
    valid_rows = parsed.where(
        col("num_stops").isNotNull() & (col("arrival_at") > col("departure_at"))
    )
    option_counts = valid_rows.groupBy(*option_key).agg(
        *alias_columns(itineraries=count("*"), row_id=F.min("row_id"))
    )
    earliest_arrivals = first_per_group(
        option_counts,
        [*FLIGHT_TYPE_ROUTE_KEY, "departure_at", "num_stops"],
        ["arrival_at"],
    )
    options = measure(earliest_arrivals, most_stops=coalesce_zero(F.max("num_stops")))

    group_key = [*FLIGHT_TYPE_ROUTE_KEY, "bit", "shared_bits"]
    group_members = options.rows.withColumn("day", times.utc_day("departure_at"))
    group_members = group_members.select(
        "*", _dominance_groups(options.aggregates["most_stops"])
    )
    dominator_arrival = when(col("rival"), col("arrival_at"))
    later_days_window = (
        Window.partitionBy(*group_key)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_day_min_arrivals = (
        group_members.groupBy(*group_key, "day")
        .agg(F.min(dominator_arrival).alias("best_of_day"))
        .select(
            *group_key,
            "day",
            F.min("best_of_day").over(later_days_window).alias("best_later"),
        )
    )
    same_day_window = Window.partitionBy(*group_key, "day").orderBy(
        desc("departure_at"), "arrival_at", "num_stops"
    )
    min_dominator_arrival = least(
        F.min(dominator_arrival).over(
            same_day_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "best_later",
    )
    dominated = (
        group_members.join(later_day_min_arrivals, [*group_key, "day"])
        .withColumn("best_rival", min_dominator_arrival)
        .where(col("judged") & (col("best_rival") <= col("arrival_at")))
    )
    return options.rows.join(dominated.select("row_id"), "row_id", "left_anti").select(
        *option_key, "itineraries", "row_id"
    )


def compute_detours(lake: DataFrame) -> DataFrame:
    """Compute the itinerary share and detour ratio of each first transfer airport within an airport pair."""
    iata_columns = [f"{stop}_iata" for stop in STOPS]
    rows_with_positions = with_columns_evaluated_once(
        lake.where(all_present(*iata_columns)),
        **{stop: geo.stop_position(stop) for stop in STOPS},
    )
    valid_rows = rows_with_positions.dropna(subset=STOPS).select(
        "row_id", *iata_columns, *STOPS
    )
    metrics = alias_columns(
        via_share=col("itineraries")
        / F.sum("itineraries").over(Window.partitionBy(*AIRPORT_PAIR)),
        direct_km=geo.distance_km("origin", "destination"),
        via_km=geo.distance_km("origin", "via") + geo.distance_km("via", "destination"),
    )
    return (
        first_per_group(valid_rows, iata_columns, ["row_id"], itineraries=count("*"))
        .select(*iata_columns, "itineraries", *metrics)
        .withColumn(
            "detour", when(col("direct_km") >= 1, col("via_km") / col("direct_km"))
        )
    )


def find_duration_outliers(lake: DataFrame) -> DataFrame:
    """Find rows whose duration is over ``OUTLIER_DEVIATIONS`` median absolute deviations from the route's exact median."""
    durations = with_columns_evaluated_once(
        lake.where(all_present(*AIRPORT_PAIR)), seconds=number("duration_dt")
    ).dropna(subset="seconds")
    duration_counts = value_counts(durations, AIRPORT_PAIR, "seconds")
    route_groups = Groups(duration_counts, AIRPORT_PAIR)
    medians = exact_medians(duration_counts, route_groups, "seconds").where(
        col("total_rows") >= OUTLIER_MIN_ROWS
    )
    medians = lookup(
        medians.select(*AIRPORT_PAIR, col("median").alias("median_seconds"))
    )

    deviation = F.abs(col("seconds") - col("median_seconds"))
    deviations = duration_counts.join(medians, AIRPORT_PAIR).withColumn(
        "deviation", deviation
    )
    route_stats = exact_medians(deviations, route_groups, "deviation").where(
        col("median") > 0
    )
    route_stats = route_stats.select(
        *AIRPORT_PAIR, col("median").alias("mad_seconds")
    ).join(medians, AIRPORT_PAIR)
    return (
        durations.join(lookup(route_stats), AIRPORT_PAIR)
        .where(deviation > OUTLIER_DEVIATIONS * col("mad_seconds"))
        .select("row_id", *AIRPORT_PAIR, "seconds", "median_seconds", "mad_seconds")
    )
