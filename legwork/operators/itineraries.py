"""Aggregate flight legs into itineraries."""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    nullif,
    size,
    struct,
    to_json,
    xxhash64,
)

from legwork.functions import times
from legwork.functions.columns import alias_columns
from legwork.operators.dimensions import Dimensions
from legwork.operators.groups import (
    OrderedAggregate,
    Groups,
    counted,
    distinct,
    first,
    joined,
    last,
)
from legwork.operators.lookups import MeasuredCheckpoint, lookup, measure
from legwork.operators.segments import (
    ENRICHMENT_COLUMNS,
    TIMESTAMP_COLUMNS,
    TIME_STRING_COLUMNS,
    clean_segments,
    enrich_segments,
    timed,
)
from legwork.schemas import (
    AIRPORT_DETAILS,
    BATCH_KEY,
    COUNTRY_PAIR,
    ITINERARY_COLUMNS,
    ITINERARY_KEY,
    PLACEHOLDER_COLUMNS,
    POOLED_KEY,
    ROUTE,
)
from legwork.storage import checkpoint

TRAVEL_ORDER = ["departure_at", "segment_id"]
ENDS = ["origin_iata", "via_iata", "destination_iata"]

# Columns that must match on every leg for two itineraries to be duplicates.
_CONTENT = ["flight_no", *ROUTE, *TIME_STRING_COLUMNS]
_FINGERPRINT_PARTS = 2

_LISTS = {
    "flights": "flight_no",
    "airline_codes": "airline_code",
    "airline_names": "airline_name",
    "aircrafts": "aircraft",
    "widths": "width",
}

# Itinerary columns aggregated from legs. 'via' is the first leg's destination, and ``num_stops`` is
# the published name for the number of flights, so a direct flight has 1.
_FOLDS: dict[str, OrderedAggregate] = {
    "flight_type": first("flight_type"),
    "merged_itineraries": distinct("batch"),
    "legs": counted("segment_id"),
    "num_stops": counted("flight_no"),
    **{name: joined(field) for name, field in _LISTS.items()},
    "origin_iata": first("origin"),
    "via_iata": first("destination"),
    "destination_iata": last("destination"),
    **{f"origin_{detail}": first(f"origin_{detail}") for detail in AIRPORT_DETAILS},
    **{f"via_{detail}": first(f"destination_{detail}") for detail in AIRPORT_DETAILS},
    **{
        f"destination_{detail}": last(f"destination_{detail}")
        for detail in AIRPORT_DETAILS
    },
    "departure_at": first("departure_at"),
    "arrival_at": last("arrival_at"),
    "departure_dt": first("departure_time"),
    "arrival_dt": last("arrival_time"),
}


def _derived_columns() -> Mapping[str, Column]:
    """Return the column expressions applied after aggregation."""
    duration_seconds = times.seconds_between(*TIMESTAMP_COLUMNS)
    return {
        **{name: coalesce(name, lit("")) for name in _LISTS},
        **{
            name: times.normalise_zoned_timestamp(name)
            for name in ("departure_dt", "arrival_dt")
        },
        "merged_itineraries": size("merged_itineraries").cast("long"),
        "via_iata": nullif("via_iata", "destination_iata"),
        "duration_dt": duration_seconds.cast("double"),
        "duration": times.hours(duration_seconds),
    }


def aggregate_legs(
    legs: DataFrame,
    groups: Groups,
    columns: Sequence[str],
    order: Sequence[str] = tuple(TRAVEL_ORDER),
) -> DataFrame:
    """Aggregate timestamped legs into one row per group, with the group key and the given itinerary columns."""
    columns = [name for name in columns if name not in groups.key]
    aggregates = {
        name: _FOLDS[name]
        for name in (*columns, "destination_iata", *TIMESTAMP_COLUMNS)
        if name in _FOLDS
    }
    derived_columns = _derived_columns()
    output_columns = alias_columns(
        **{name: derived_columns.get(name, name) for name in columns}
    )
    return groups.fold(legs, order, aggregates).select(*groups.key, *output_columns)


def roll_up(segments: DataFrame) -> DataFrame:
    """Build itineraries from staged segments only, so legs with unknown airports or carriers are not dropped."""
    list_columns = ["flights", "airline_codes", "aircrafts", "widths"]
    columns = [
        "legs",
        "num_stops",
        *list_columns,
        *ENDS,
        *TIMESTAMP_COLUMNS,
        "duration_dt",
        "duration",
    ]
    groups = Groups(segments, ITINERARY_KEY)
    return aggregate_legs(
        timed(groups.colocated(clean_segments(segments))), groups, columns
    )


def roll_up_pooled(segments: DataFrame) -> DataFrame:
    """Aggregate to one row per workbook and solution number, merging unrelated itineraries across batches."""
    groups = Groups(segments, POOLED_KEY)
    legs = timed(groups.colocated(clean_segments(segments))).withColumn(
        "batch", to_json(struct(*BATCH_KEY))
    )
    columns = [
        "merged_itineraries",
        "flight_type",
        "num_stops",
        "flights",
        *ENDS,
        "duration",
    ]
    return aggregate_legs(legs, groups, columns)


def roll_up_enriched(
    segments: DataFrame, groups: Groups, dimensions: Dimensions
) -> DataFrame:
    """Build itineraries with airport details, airline names, local times and durations.

    On a direct flight only ``via_iata`` is null; the other 'via' columns describe the destination.
    """
    if dimensions.are_small:
        # Broadcast joins preserve this partitioning, so shuffle before names and coordinates widen the rows.
        segments = groups.colocated(segments)
    columns = [
        "flight_type",
        *[name for name in ITINERARY_COLUMNS if name not in COUNTRY_PAIR],
    ]
    order = [
        *TRAVEL_ORDER,
        *[name for name in BATCH_KEY if name not in groups.key],
        *ENRICHMENT_COLUMNS,
    ]
    return aggregate_legs(enrich_segments(segments, dimensions), groups, columns, order)


def with_country_names(itineraries: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Inner join origin and destination country names; duplicate codes fan out and unmatched rows are dropped."""
    for endpoint in ROUTE:
        join_key = f"{endpoint}_iso_country_code"
        itineraries = itineraries.join(
            dimensions.countries.lookup.toDF(join_key, f"{endpoint}_country"), join_key
        )
    return itineraries


def finalise_itineraries(
    itineraries: DataFrame, key: Sequence[str], run_time: str
) -> DataFrame:
    """Put itineraries with country names in the published column order and set ``updated`` to ``run_time``."""
    id_columns = dict.fromkeys([*key, "flight_type"])
    return itineraries.select(
        *id_columns, *ITINERARY_COLUMNS, lit(run_time).alias("updated")
    )


def build_published_itineraries(
    segments: DataFrame, groups: Groups, dimensions: Dimensions, run_time: str
) -> DataFrame:
    """Run the full processing phase, from staged segments to itineraries stamped with ``run_time``."""
    return finalise_itineraries(
        with_country_names(roll_up_enriched(segments, groups, dimensions), dimensions),
        groups.key,
        run_time,
    )


def with_placeholders(itineraries: DataFrame) -> DataFrame:
    """Add missing placeholder columns as null strings, keeping ``updated`` last."""
    missing_columns = [
        name for name in PLACEHOLDER_COLUMNS if name not in itineraries.columns
    ]
    null_columns = alias_columns(
        **dict.fromkeys(missing_columns, lit(None).cast("string"))
    )
    return itineraries.select(
        *itineraries.drop("updated").columns, *null_columns, "updated"
    )


def get_itinerary_endpoints(segments: DataFrame) -> DataFrame:
    """Return each itinerary's first origin and last destination, in response order (``segment_id``)."""
    endpoints = alias_columns(
        origin=min_by("origin", "segment_id"),
        destination=max_by("destination", "segment_id"),
    )
    return segments.groupBy(*ITINERARY_KEY).agg(*endpoints)


def _leg_hash(part: int) -> Column:
    # xxhash64 skips nulls, so include a null flag for each column.
    return xxhash64(
        lit(part), "position", *_CONTENT, *[col(name).isNull() for name in _CONTENT]
    )


def _find_duplicate_candidates(legs: DataFrame, parts: int) -> MeasuredCheckpoint:
    """Find itineraries sharing a fingerprint (``likeness``): workbook, flight type and ``parts`` XORs of leg hashes."""
    checksums = {f"sum_{part}": bit_xor(_leg_hash(part)) for part in range(parts)}
    fingerprint = struct("workbook_id", "flight_type", *alias_columns(**checksums))
    fingerprinted = checkpoint(
        legs.groupBy(*ITINERARY_KEY).agg(
            *alias_columns(likeness=fingerprint, starts_at=F.min("segment_id"))
        )
    )
    fingerprint_counts = fingerprinted.groupBy("likeness").agg(
        *alias_columns(copies=F.count("*"), first_segment_id=F.min("starts_at"))
    )
    return measure(
        fingerprinted.join(
            lookup(fingerprint_counts.where(col("copies") > 1)), "likeness"
        )
    )


def find_duplicate_itineraries(segments: DataFrame) -> DataFrame:
    """Find itineraries with identical legs within the same workbook and flight type.

    Each leg is hashed with its position and the hashes are XORed into a fingerprint, so legs are never collected.
    Each duplicate group is aggregated to one row before being joined back, so even a huge group is never compared
    pairwise or held by one task. Groups are then verified against the actual values: each leg's count must equal
    the group size. On a hash collision, the search is retried with a longer fingerprint.
    """
    legs = segments.select(*ITINERARY_KEY, "segment_id", *_CONTENT)
    order = ["segment_id", *_CONTENT]
    groups = Groups(legs, ITINERARY_KEY)
    for parts in count(_FINGERPRINT_PARTS):
        candidates = _find_duplicate_candidates(groups.sequenced(legs, order), parts)
        candidate_legs = legs.join(
            candidates.lookup.select(*ITINERARY_KEY, "likeness", "copies"),
            ITINERARY_KEY,
        )
        leg_counts = (
            groups.sequenced(candidate_legs, order)
            .groupBy("likeness", "copies", "position", *_CONTENT)
            .count()
        )
        if not leg_counts.where("count != copies").count():
            is_first_occurrence = col("starts_at") == col("first_segment_id")
            return candidates.rows.select(
                *ITINERARY_KEY,
                "copies",
                "first_segment_id",
                is_first_occurrence.alias("is_kept"),
            )
