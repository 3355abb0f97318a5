"""Row count reconciliation: where rows are dropped or duplicated between staged segments and published itineraries."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    element_at,
    floor,
    greatest,
    inline,
    lit,
    rand,
    row_number,
    struct,
    when,
)

from legwork.functions import times
from legwork.functions.columns import (
    alias_columns,
    coalesce_zero,
    percent,
    named_struct,
    explode_records,
    with_columns_evaluated_once,
)
from legwork.functions.text import all_non_empty
from legwork.operators.dimensions import Dimensions, ReferenceEntries
from legwork.operators.groups import Groups, get_skew_sample_fraction
from legwork.operators.lookups import MeasuredCheckpoint
from legwork.operators.segments import (
    TIMESTAMP_COLUMNS,
    TIME_STRING_COLUMNS,
    clean_segments,
    has_blank_origin,
    has_valid_times,
)
from legwork.schemas import (
    AIRPORT_DETAILS,
    COUNTRY_PAIR,
    ITINERARY_COLUMNS,
    ITINERARY_KEY,
    ROUTE,
)
from legwork.storage import WorkFolder

# Columns added by each stage. The rollup replaces the schema with its grouping key and the columns listed for it.
STAGE_COLUMNS = {
    "clean": [],
    **{
        f"{endpoint}_airport": [f"{endpoint}_{detail}" for detail in AIRPORT_DETAILS]
        for endpoint in ROUTE
    },
    "carrier": ["airline_name"],
    "times": TIMESTAMP_COLUMNS,
    "rollup": [
        "flight_type",
        *[name for name in ITINERARY_COLUMNS if name not in COUNTRY_PAIR],
    ],
    **{name: [name] for name in COUNTRY_PAIR},
}

_ITINERARY = tuple(ITINERARY_KEY)
_LOOKUPS = ("origin_airport", "destination_airport", "carrier")


def with_stage_columns(
    counts: DataFrame, segment_columns: list[str], key: Sequence[str] = _ITINERARY
) -> DataFrame:
    """Add each stage's output ``column_count`` and ``added_columns`` to the result of :func:`stage_counts`."""
    input_cols, column_counts, added_cols = segment_columns, [], []
    for stage, stage_cols in STAGE_COLUMNS.items():
        output_cols = list(
            dict.fromkeys(
                [*key, *stage_cols] if stage == "rollup" else [*input_cols, *stage_cols]
            )
        )
        column_counts.append(len(output_cols))
        added_cols.append([name for name in output_cols if name not in input_cols])
        input_cols = output_cols
    per_stage = {"column_count": column_counts, "added_columns": added_cols}
    return counts.withColumns(
        {
            name: element_at(lit(values), col("step"))
            for name, values in per_stage.items()
        }
    )


def cleaning_summary(segments: DataFrame) -> DataFrame:
    """Count the rows removed by cleaning, and the input's distinct flight types and solution IDs, per workbook."""
    counts = {
        "rows_before": F.count("*"),
        "rows_removed": count_if(has_blank_origin()),
        "empty_origins": count_if(~all_non_empty("origin")),
    }
    distinct_counts = alias_columns(
        flight_types=count_distinct("flight_type"),
        solution_ids=count_distinct("solution_id"),
    )
    return (
        segments.groupBy("workbook_id", "flight_type", "solution_id")
        .agg(*alias_columns(**counts))
        .groupBy("workbook_id")
        .agg(*[F.sum(name).alias(name) for name in counts], *distinct_counts)
        .select(
            "workbook_id",
            "rows_before",
            "rows_removed",
            (col("rows_before") - col("rows_removed")).alias("rows_after"),
            percent("rows_removed", "rows_before").alias("pct_removed"),
            "empty_origins",
            "flight_types",
            "solution_ids",
        )
    )


def unresolved_codes(segments: DataFrame, entries: ReferenceEntries) -> DataFrame:
    """Return codes in cleaned segments that no reference entry resolves, with the cause and affected segment count.

    Each table is reduced to its distinct codes first to avoid skewed join keys.
    """
    code_references = explode_records(
        *[
            named_struct(role=lit(endpoint), kind=lit("airport"), code=endpoint)
            for endpoint in ROUTE
        ],
        named_struct(role=lit("carrier"), kind=lit("carrier"), code="airline_code"),
    )
    used_codes = (
        clean_segments(segments)
        .select(code_references)
        .groupBy("role", "kind", "code")
        .agg(F.count("*").alias("segments"))
    )
    known_cities = entries.city.select(
        *alias_columns(city="code", resolves=lit(True))
    ).distinct()
    known_airports = (
        entries.airport.select("code", "city")
        .distinct()
        .join(known_cities, "city", "left")
        .groupBy(*alias_columns(kind=lit("airport"), code="code"))
        .agg((F.count("resolves") > 0).alias("resolves"))
    )
    known_carriers = entries.carrier.select(
        *alias_columns(kind=lit("carrier"), code="code", resolves=lit(True))
    )
    cause = when(col("resolves").isNull(), "unlisted").when(~col("resolves"), "no_city")
    return (
        used_codes.join(
            known_airports.unionByName(known_carriers.distinct()),
            ["kind", "code"],
            "left",
        )
        .select("role", "code", cause.alias("cause"), "segments")
        .dropna(subset="cause")
    )


def _with_match_counts(
    df: DataFrame,
    join_key: str,
    dimension: MeasuredCheckpoint,
    count_col: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Add ``count_col``, the number of ``dimension`` rows matching ``join_key``, and ``extra_aggs`` over those rows."""
    matches = dimension.rows.groupBy(col("code").alias(join_key)).agg(
        F.count("*").alias(count_col), *alias_columns(**extra_aggs)
    )
    return df.join(dimension.as_lookup(matches), join_key, "left").withColumn(
        count_col, coalesce_zero(count_col)
    )


def _stage_row_counts(fanout_by_stage: dict[str, Column]) -> dict[str, Column]:
    """Build output and dropped row count expressions for consecutive stages, given each stage's per-row fan-out."""
    row_counts, rows_in = {}, lit(1).cast("long")
    for stage, fanout in fanout_by_stage.items():
        row_counts[f"{stage}_lost"] = when(fanout == 0, rows_in).otherwise(0)
        row_counts[f"{stage}_out"] = rows_in = rows_in * fanout
    return row_counts


def _with_lookup_matches(
    segments: DataFrame, dimensions: Dimensions, times_are_valid: Column
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the segments with lookup match counts, and row count expressions for the stages before the rollup.

    Each stage's fan-out is computed per row, without running the stages themselves.
    """
    # The rollup orders duplicates of a leg by airport name.
    name_and_country = when(col("country").isNotNull(), struct("name", "country"))
    first_country = F.min(name_and_country)["country"]
    last_country = F.max(name_and_country)["country"]
    matched = _with_match_counts(
        segments, "origin", dimensions.airports, "origin_airport", start=first_country
    )
    matched = _with_match_counts(
        matched,
        "destination",
        dimensions.airports,
        "destination_airport",
        end=last_country,
    )
    matched = _with_match_counts(
        matched, "airline_code", dimensions.carriers, "carrier"
    )
    fanout_by_stage = {
        "clean": (~has_blank_origin()).cast("int"),
        **{stage: col(stage) for stage in _LOOKUPS},
        "times": times_are_valid.cast("int"),
    }
    return matched, _stage_row_counts(fanout_by_stage)


def _endpoint_value(agg_func: Callable[[Column], Column], field: str) -> Column:
    """Return the first (``min``) or last (``max``) non-null ``field``, in travel order, among legs that reach the rollup."""
    is_rolled_up = (col("copies") > 0) & col(field).isNotNull()
    return agg_func(when(is_rolled_up, struct("departure_at", "segment_id", field)))[
        field
    ]


def _trace_itineraries(
    segments: DataFrame,
    dimensions: Dimensions,
    key: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return each itinerary's ``staged`` row count, pre-rollup stage counts, and match counts for both countries.

    Of the rollup's columns, only the first and last country are computed, along with any ``extra_aggs``.
    """
    departure = when(
        times.is_zoned_timestamp("arrival_time"),
        times.parse_zoned_timestamp("departure_time"),
    )
    parsed = with_columns_evaluated_once(segments, departure_at=departure)
    matched, row_counts = _with_lookup_matches(
        parsed, dimensions, col("departure_at").isNotNull()
    )
    totals = {name: F.sum(count) for name, count in row_counts.items()}
    agg_exprs = alias_columns(
        staged=F.count("*"),
        **totals,
        start=_endpoint_value(F.min, "start"),
        end=_endpoint_value(F.max, "end"),
        **extra_aggs,
    )
    itineraries = (
        matched.withColumn("copies", row_counts["times_out"])
        .groupBy(*key)
        .agg(*agg_exprs)
    )
    itineraries = _with_match_counts(
        itineraries, "start", dimensions.countries, "origin_country"
    )
    return _with_match_counts(
        itineraries, "end", dimensions.countries, "destination_country"
    )


def _stage_report(row_counts: DataFrame) -> DataFrame:
    stages, rows_in_col = [], "staged"
    for step, stage in enumerate(STAGE_COLUMNS, 1):
        source_cols = {
            "rows_in": rows_in_col,
            "rows_out": f"{stage}_out",
            "rows_lost": f"{stage}_lost",
        }
        totals = {
            name: coalesce_zero(F.sum(column)) for name, column in source_cols.items()
        }
        stages.append(named_struct(step=lit(step), stage=lit(stage), **totals))
        rows_in_col = f"{stage}_out"
    report = (
        row_counts.withColumn("rollup_lost", lit(0))
        .agg(array(*stages).alias("stages"))
        .select(inline("stages"))
    )
    return report.withColumn(
        "pct_change", percent(col("rows_out") - col("rows_in"), "rows_in")
    )


def stage_counts(
    segments: DataFrame, dimensions: Dimensions, key: Sequence[str] = _ITINERARY
) -> DataFrame:
    """Count each stage's input, output and dropped rows in a single pass, without building itineraries."""
    is_itinerary = (col("times_out") > 0).cast("int")
    itinerary_row_counts = _stage_row_counts(
        {"rollup": is_itinerary, **{stage: col(stage) for stage in COUNTRY_PAIR}}
    )
    return _stage_report(
        _trace_itineraries(segments, dimensions, key).withColumns(itinerary_row_counts)
    )


def _skew_sample_count(segments: DataFrame, fanout: Column) -> Column:
    """Return the number of times a segment is sampled for skew detection, given its fan-out."""
    return floor(rand(0) + fanout * get_skew_sample_fraction(segments))


def enriched_groups(
    segments: DataFrame, dimensions: Dimensions, key: Sequence[str]
) -> Groups:
    """Estimate the groups for ``key`` after enrichment, where join fan-out can turn a few legs into a hot group.

    Only the key and code columns are read, so legs with unparseable timestamps are still counted.
    """
    matched, row_counts = _with_lookup_matches(segments, dimensions, lit(True))
    sample_counts = matched.select(
        *key, _skew_sample_count(segments, row_counts["times_out"]).alias("witnesses")
    )
    return Groups(sample_counts.where("witnesses > 0"), key, witnesses="witnesses")


class Audit:
    """Collects audit metrics during a run, at the cost of one extra pass over the segments and no shuffle.

    The pass counts rows at each stage before the rollup. It stores only the dropped segments (``lost``), used for
    diagnostics, and a sample weighted by enrichment fan-out, used to detect hot ``groups``.
    """

    def __init__(
        self,
        segments: DataFrame,
        dimensions: Dimensions,
        key: Sequence[str],
        work_folder: WorkFolder,
    ):
        self._dimensions = dimensions
        self._of_segments = Observation()
        self._of_itineraries = Observation()
        validated = with_columns_evaluated_once(segments, is_timed=has_valid_times())
        matched, row_counts = _with_lookup_matches(
            validated, dimensions, col("is_timed")
        )
        totals = alias_columns(
            staged=F.count("*"),
            **{name: F.sum(count) for name, count in row_counts.items()},
        )
        sample_count = _skew_sample_count(segments, row_counts["times_out"])
        flagged = matched.observe(self._of_segments, *totals).select(
            *segments.columns,
            *alias_columns(
                is_lost=row_counts["times_out"] == 0, witnesses=sample_count
            ),
        )
        audit_rows = work_folder.store(flagged.where("is_lost or witnesses > 0"))
        self.lost = audit_rows.where("is_lost").select(*segments.columns)
        self.groups = Groups(audit_rows, key, witnesses="witnesses")

    def with_country_names(self, itineraries: DataFrame) -> DataFrame:
        """Add both country names with inner join semantics, observing row counts when the result is written."""
        countries = self._dimensions.countries
        numbered = countries.rows.withColumn(
            "nth", row_number().over(Window.partitionBy("code").orderBy("name"))
        )
        for endpoint in ROUTE:
            country_names = numbered.toDF(
                f"{endpoint}_iso_country_code", f"{endpoint}_country", f"nth_{endpoint}"
            )
            itineraries = itineraries.join(
                countries.as_lookup(country_names),
                f"{endpoint}_iso_country_code",
                "left",
            )
        has_origin, has_destination = (
            col(f"nth_{endpoint}").isNotNull() for endpoint in ROUTE
        )
        is_first_origin_row, is_first_destination_row = (
            coalesce_zero(f"nth_{endpoint}") <= 1 for endpoint in ROUTE
        )
        conditions = {
            "rollup_out": is_first_origin_row & is_first_destination_row,
            "origin_country_lost": ~has_origin & is_first_destination_row,
            "origin_country_out": has_origin & is_first_destination_row,
            "destination_country_lost": has_origin & ~has_destination,
            "destination_country_out": has_origin & has_destination,
        }
        observed = itineraries.observe(
            self._of_itineraries,
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
        return observed.where(has_origin & has_destination)

    def stage_counts(self) -> DataFrame:
        """Return the same report as :func:`stage_counts`. Write the result of :meth:`with_country_names` first."""
        metrics = {
            name: lit(count or 0)
            for name, count in (
                self._of_segments.get | self._of_itineraries.get
            ).items()
        }
        return _stage_report(
            self.lost.sparkSession.range(0, 1, 1, 1).select(*alias_columns(**metrics))
        )


def find_inconsistent_itineraries(
    segments: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return itineraries that have dropped or duplicated legs, or are not published exactly once.

    Duplicate input rows are counted first and every later step is an aggregation, so legs are never collected into an array.
    """
    required_cols = [
        *ITINERARY_KEY,
        "segment_id",
        *ROUTE,
        "airline_code",
        *TIME_STRING_COLUMNS,
    ]
    fanout = col("copies")
    leg_counts = {
        "found_legs": F.count("*"),
        "lost_legs": count_if(fanout == 0),
        "extra_legs": F.sum(greatest(fanout * col("count") - 1, lit(0))),
    }
    endpoint_aggs = {"origin": F.min, "destination": F.max}
    source_endpoints = {
        f"found_{name}": agg_func(struct("segment_id", name))[name]
        for name, agg_func in endpoint_aggs.items()
    }
    published_endpoints = {
        f"published_{name}": _endpoint_value(agg_func, name)
        for name, agg_func in endpoint_aggs.items()
    }
    published_count = col("origin_country") * col("destination_country")
    return (
        _trace_itineraries(
            segments.groupBy(*required_cols).count(),
            dimensions,
            ITINERARY_KEY,
            **leg_counts,
            **source_endpoints,
            **published_endpoints,
        )
        .withColumns(
            {
                "published_rows": published_count,
                **{
                    name: when(published_count > 0, col(name))
                    for name in published_endpoints
                },
            }
        )
        .where("lost_legs > 0 or extra_legs > 0 or published_rows != 1")
        .select(
            *ITINERARY_KEY,
            *leg_counts,
            "published_rows",
            *source_endpoints,
            *published_endpoints,
        )
    )


def transformation_summary(segments: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count each workbook's enriched segments, and its itineraries before and after the country joins."""
    agg_exprs = alias_columns(
        segments=F.sum("times_out"),
        itineraries_before=F.count("*"),
        avg_segments=F.sum("times_out") / F.count("*"),
        itineraries_after=F.sum(col("origin_country") * col("destination_country")),
    )
    itineraries = _trace_itineraries(segments, dimensions, ITINERARY_KEY).where(
        col("times_out") > 0
    )
    return itineraries.groupBy("workbook_id").agg(*agg_exprs)
