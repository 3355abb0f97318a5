"""Read and validate the lake, which stores the published itineraries of all runs as strings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    transform,
    when,
)

from legwork.functions import times
from legwork.functions.columns import (
    alias_columns,
    percent,
    with_columns_evaluated_once,
)
from legwork.functions.text import (
    NULL_SENTINEL,
    list_length,
    null_if_missing,
    number,
    all_present,
    split_list,
    whole_number,
)
from legwork.operators.lookups import lookup
from legwork.schemas import COUNTRY_PAIR, PUBLISHED_COLUMNS, REPORTING_TYPES, RUN_KEY

DURATION_TOLERANCE_HOURS = 0.015


def _filter_latest_runs(lake: DataFrame, *group_columns: Column) -> DataFrame:
    """Keep the latest runs, selected from two narrow columns so a large workbook's wide rows stay distributed."""
    latest_runs = lake.groupBy("workbook_id", *group_columns).agg(
        F.max("updated").alias("updated")
    )
    return lake.join(lookup(latest_runs.select(*RUN_KEY)), RUN_KEY, "left_semi").select(
        *lake.columns
    )


def newest_runs(lake: DataFrame) -> DataFrame:
    """Return the rows of each workbook's latest run."""
    return _filter_latest_runs(lake)


def get_latest_daily_runs(lake: DataFrame) -> DataFrame:
    """Return the rows of the latest run per workbook and day."""
    return _filter_latest_runs(lake, run_day())


def run_day() -> Column:
    return times.extract_local_date("updated").alias("run_day")


def split_by_date_range(lake: DataFrame, max_splits: int) -> list[DataFrame]:
    """Split the lake into at most ``max_splits`` ranges of whole run days, using filters that push down to the scan."""
    first_day, last_day = lake.agg(F.min(run_day()), F.max(run_day())).first()
    num_days = (last_day - first_day).days + 1 if first_day else 1
    day_offsets = sorted(
        {num_days * index // max_splits for index in range(1, max_splits)} - {0}
    )
    splits = []
    for offset in day_offsets:
        boundary_date = (first_day + timedelta(days=offset)).isoformat()
        splits.append(lake.where(col("updated") < boundary_date))
        lake = lake.where(col("updated") >= boundary_date)
    return [*splits, lake]


def _format_as_string(name: str, dtype: str) -> Column:
    as_string = col(name).cast("string")
    if dtype != "double":
        return as_string
    # Casting values of ten million or more produces scientific notation, which lake readers don't parse as numeric.
    plain_decimal = call_function("format_number", col(name), lit("0.0###############"))
    return when(as_string.contains("E"), plain_decimal).otherwise(as_string)


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast all columns to strings and replace nulls with the sentinel that readers of the latest dataset expect."""
    return df.select(
        *[
            coalesce(_format_as_string(name, dtype), lit(NULL_SENTINEL)).alias(name)
            for name, dtype in df.dtypes
        ]
    )


def to_lake_schema(itineraries: DataFrame) -> DataFrame:
    """Convert a run's itineraries to the lake schema, excluding ``row_id``."""
    return cast_to_strings(itineraries).select(
        col("workbook_id").cast("long"), *PUBLISHED_COLUMNS
    )


def to_reporting_schema(df: DataFrame) -> DataFrame:
    """Cast published rows, from the lake or directly from a run, to the reporting table's types.

    IDs and other unpublished columns are left unchanged.
    """
    formatted_columns = {
        name: _format_as_string(name, dtype)
        for name, dtype in df.dtypes
        if name in REPORTING_TYPES
    }
    parsers = {"int": whole_number, "double": number}
    numeric_columns = {
        name: parsers[dtype](formatted_columns[name])
        for name, dtype in REPORTING_TYPES.items()
        if dtype in parsers
    }
    string_columns = [name for name in REPORTING_TYPES if name not in numeric_columns]
    # Use one array transform: an expression per column generates a method too large for the JVM to compile.
    string_values = transform(
        array(*[formatted_columns[name] for name in string_columns]), null_if_missing
    )
    typed_columns = {
        **numeric_columns,
        **{name: col("_cells")[index] for index, name in enumerate(string_columns)},
    }
    return (
        df.withColumn("_cells", string_values).withColumns(typed_columns).drop("_cells")
    )


def with_timestamps(lake: DataFrame) -> DataFrame:
    """Add ``departure_at`` and ``arrival_at``, null where the string is not a valid zoned timestamp."""
    return with_columns_evaluated_once(
        lake,
        departure_at=times.parse_zoned_timestamp("departure_dt"),
        arrival_at=times.parse_zoned_timestamp("arrival_dt"),
    )


def typed_view(lake: DataFrame) -> DataFrame:
    """Parse the columns analysts use into numbers, timestamps and arrays, with nulls for missing values."""
    local_date = when(
        col("departure_at").isNotNull(), times.extract_local_date("departure_dt")
    )
    columns = alias_columns(
        flight_type=null_if_missing("flight_type"),
        flights=split_list(null_if_missing("flights")),
        num_stops=whole_number("num_stops"),
        origin_iata=null_if_missing("origin_iata"),
        origin_iso_country_code=null_if_missing("origin_iso_country_code"),
        origin_latitude=number("origin_latitude"),
        origin_longitude=number("origin_longitude"),
        via_iata=null_if_missing("via_iata"),
        destination_iata=null_if_missing("destination_iata"),
        destination_country=null_if_missing("destination_country"),
        destination_latitude=number("destination_latitude"),
        destination_longitude=number("destination_longitude"),
        airline_names=split_list(null_if_missing("airline_names")),
        departure_at="departure_at",
        arrival_at="arrival_at",
        departure_local_date=local_date,
        duration_dt=number("duration_dt"),
        duration=number("duration"),
        updated_at=times.parse_utc_timestamp("updated"),
    )
    return with_timestamps(lake).select("row_id", "workbook_id", *columns)


def stop_shares(lake: DataFrame) -> DataFrame:
    """Count itineraries by run and number of legs, with their percentage of the run total."""
    num_stops = whole_number("num_stops").alias("num_stops")
    itinerary_counts = lake.groupBy(*RUN_KEY, num_stops).agg(
        count("*").alias("itineraries")
    )
    return itinerary_counts.withColumn(
        "pct",
        percent("itineraries", F.sum("itineraries").over(Window.partitionBy(*RUN_KEY))),
    )


def summarise_run_durations(lake: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum duration per run, ignoring non-numeric values."""
    aggregates = alias_columns(
        itineraries=count("*"),
        with_duration=count("hours"),
        avg_hours=avg("hours"),
        min_hours=F.min("hours"),
        max_hours=F.max("hours"),
    )
    return (
        lake.withColumn("hours", number("duration")).groupBy(*RUN_KEY).agg(*aggregates)
    )


def find_inconsistencies(lake: DataFrame) -> DataFrame:
    """Return one row per published row and failed check (``problem``): 'stops', 'lists', 'times', 'duration' or 'country'."""
    leg_count = col("legs")
    duration_seconds = times.seconds_between("departure_at", "arrival_at")
    duration_matches = (
        F.abs(number("duration") - duration_seconds / times.HOUR)
        <= DURATION_TOLERANCE_HOURS
    )
    list_columns = ["airline_codes", "airline_names", "aircrafts", "widths"]
    checks = {
        "stops": whole_number("num_stops") == leg_count,
        "lists": least(*[list_length(name) == leg_count for name in list_columns]),
        "times": duration_seconds > 0,
        "duration": duration_seconds.isNull() | duration_matches,
        "country": all_present(*COUNTRY_PAIR),
    }
    failed_checks = array(
        *[
            when(~is_valid.eqNullSafe(True), check_name)
            for check_name, is_valid in checks.items()
        ]
    )
    return (
        with_timestamps(lake)
        .withColumn("legs", list_length("flights"))
        .select("row_id", "workbook_id", explode(failed_checks).alias("problem"))
        .dropna(subset="problem")
    )
