"""Clean staged segments and enrich them with the airport and carrier dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from legwork.functions import times
from legwork.functions.columns import alias_columns, with_columns_evaluated_once
from legwork.operators.dimensions import Dimensions
from legwork.schemas import AIRPORT_DETAILS, ITINERARY_KEY, LEG_COLUMNS, ROUTE

TIME_STRING_COLUMNS = ["departure_time", "arrival_time"]
TIMESTAMP_COLUMNS = ["departure_at", "arrival_at"]
ENRICHMENT_COLUMNS = [
    *[f"{endpoint}_{detail}" for endpoint in ROUTE for detail in AIRPORT_DETAILS],
    "airline_name",
]


def has_blank_origin() -> Column:
    """Check for an empty origin, which marks an unparseable leg. A null origin only means unknown."""
    return col("origin").eqNullSafe("")


def has_valid_times() -> Column:
    return times.is_zoned_timestamp("departure_time") & times.is_zoned_timestamp(
        "arrival_time"
    )


def clean_segments(segments: DataFrame) -> DataFrame:
    return segments.where(~has_blank_origin())


def deduplicate_segments(segments: DataFrame, *columns: str) -> DataFrame:
    """Return one row per segment with ``segment_id`` and the given columns.

    Rows with the same id are exact duplicates, so grouping by all columns is equivalent to grouping by
    the id, and it runs as a hash aggregate that needs no sort.
    """
    return segments.select("segment_id", *columns).distinct()


def with_timestamps(segments: DataFrame) -> DataFrame:
    """Add ``departure_at`` and ``arrival_at``, null where the string is not a valid zoned timestamp."""
    return with_columns_evaluated_once(
        segments,
        **{
            name: times.parse_zoned_timestamp(source)
            for name, source in zip(TIMESTAMP_COLUMNS, TIME_STRING_COLUMNS)
        },
    )


def timed(segments: DataFrame) -> DataFrame:
    """Add the departure and arrival timestamps and drop segments where either cannot be parsed."""
    return with_timestamps(segments).dropna(subset=TIMESTAMP_COLUMNS)


def find_invalid_time_segments(segments: DataFrame) -> DataFrame:
    """Return the segments that :func:`timed` drops, with the first invalid time column as ``reason``."""
    reason = when(times.is_zoned_timestamp("departure_time"), "arrival_time").otherwise(
        "departure_time"
    )
    return segments.where(~has_valid_times()).withColumn("reason", reason)


def time_details(segments: DataFrame) -> DataFrame:
    """Return each segment's timestamps, UTC offsets, normalised time strings and duration in seconds."""

    def build_time_columns(event: str) -> list[Column]:
        is_parsed = col(f"{event}_at").isNotNull()
        return [
            col(f"{event}_at"),
            when(is_parsed, times.offset_minutes(f"{event}_time")).alias(
                f"{event}_offset"
            ),
            when(is_parsed, times.normalise_zoned_timestamp(f"{event}_time")).alias(
                f"{event}_dt"
            ),
        ]

    return with_timestamps(deduplicate_segments(segments, *TIME_STRING_COLUMNS)).select(
        "segment_id",
        *build_time_columns("departure"),
        *build_time_columns("arrival"),
        times.seconds_between(*TIMESTAMP_COLUMNS).alias("seconds"),
    )


def _prefix_airport_columns(endpoint: str, dimensions: Dimensions) -> DataFrame:
    airports = dimensions.airports.lookup.select(
        "code", "name", "country", "latitude", "longitude"
    )
    return airports.toDF(
        endpoint, *[f"{endpoint}_{detail}" for detail in AIRPORT_DETAILS]
    )


def enrich_segments(segments: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Clean the segments and add timestamps, both airports' details and the airline name.

    These are inner joins: a segment with an unknown code is dropped, and one whose code matches several
    dimension rows appears once per match.
    """
    airlines = dimensions.carriers.lookup.select(
        *alias_columns(airline_code="code", airline_name="name")
    )
    return (
        timed(clean_segments(segments))
        .join(_prefix_airport_columns("origin", dimensions), "origin")
        .join(_prefix_airport_columns("destination", dimensions), "destination")
        .join(airlines, "airline_code")
        .select(
            "segment_id",
            *ITINERARY_KEY,
            *LEG_COLUMNS,
            *TIMESTAMP_COLUMNS,
            *ENRICHMENT_COLUMNS,
        )
    )
