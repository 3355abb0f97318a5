"""Jobs that build itineraries from staged segments and reference entries."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import accounting, dimensions, itineraries
from legwork.operators import segments as segment_steps
from legwork.operators.accounting import Audit
from legwork.operators.dimensions import Dimensions, ReferenceEntries
from legwork.schemas import ITINERARY_KEY, PLACEHOLDER_COLUMNS, POOLED_KEY
from legwork.session import run_concurrently
from legwork.sinks.reports import write_findings, write_report
from legwork.sinks.versions import DataSet
from legwork.sources.tables import (
    read_dimensions,
    read_entries,
    read_segments,
    read_table,
)
from legwork.storage import WorkFolder, resolve_output_folder

PROCESSING_TIME = "2026-03-15 23:00:00"


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cities by code, keeping the first entry."""
    return dimensions.build_city_dimension(read_table(spark, data_dir, "city_entries"))


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct airport records, each with its city's country."""
    return dimensions.airports(
        *(
            read_table(spark, data_dir, name)
            for name in ("airport_entries", "city_entries")
        )
    )


def carrier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct carrier records with their occurrence counts."""
    return dimensions.carriers(read_table(spark, data_dir, "carrier_entries"))


def duplicate_dictionary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reference codes. Those with conflicting records cause fan-out when joined to segments."""
    return dimensions.find_duplicate_codes(read_entries(spark, data_dir))


def segment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each segment's local times into timestamps and UTC offsets; unparseable values become null."""
    return segment_steps.time_details(read_segments(spark, data_dir))


def unreadable_time_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned segments that enrichment rejects, with the first unparseable time column as ``reason``."""
    return segment_steps.find_invalid_time_segments(
        segment_steps.clean_segments(read_segments(spark, data_dir))
    )


def _quarantine_invalid_times(segments: DataFrame, folder: str) -> None:
    write_findings(
        segment_steps.find_invalid_time_segments(
            segment_steps.clean_segments(segments)
        ),
        f"{folder}/quarantine/unreadable_times",
    )


def enriched_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich cleaned segments with airport details, airline name and timestamps; quarantine unparseable times."""
    segments = read_segments(spark, data_dir)
    dims, _ = run_concurrently(
        spark,
        lambda: Dimensions.build(read_entries(spark, data_dir)),
        lambda: _quarantine_invalid_times(
            segments, resolve_output_folder(spark, output_dir, "enrichment")
        ),
    )
    return segment_steps.enrich_segments(segments, dims)


def itinerary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up staged legs into itineraries without dimension joins, so unknown airports and carriers drop no rows."""
    return itineraries.roll_up(read_segments(spark, data_dir))


def pooled_solution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy roll-up by solution ID, with the number of unrelated itineraries merged into each row."""
    return itineraries.roll_up_pooled(read_segments(spark, data_dir))


def process(
    segments: DataFrame,
    entries: ReferenceEntries,
    country_sheet: DataFrame,
    run_time: str,
    folder: str,
    pooled: bool = False,
) -> DataFrame:
    """Write the itineraries, with placeholder columns, and the data loss reports; return the written itineraries.

    The segments are read twice, for the audit and for the roll-up, and shuffled once. With ``pooled``,
    all legs that share a workbook and solution ID are aggregated into one row.
    """
    spark = segments.sparkSession
    group_key = POOLED_KEY if pooled else ITINERARY_KEY
    entries, output = dimensions.deduplicate_entries(entries), DataSet(
        spark, f"{folder}/itineraries"
    )
    dims = Dimensions.build(entries, country_sheet)

    def write_itineraries(audit: Audit) -> None:
        enriched_itineraries = audit.with_country_names(
            itineraries.roll_up_enriched(segments, audit.groups, dims)
        )
        output.replace(
            itineraries.with_placeholders(
                itineraries.finalise_itineraries(
                    enriched_itineraries, group_key, run_time
                )
            )
        )
        stage_report = accounting.with_stage_columns(
            audit.stage_counts(), segments.columns, group_key
        )
        write_report(stage_report, f"{folder}/reports/stages")

    with WorkFolder(spark, "audit") as work_folder:
        audit = Audit(segments, dims, group_key, work_folder)
        run_concurrently(
            spark,
            lambda: write_itineraries(audit),
            lambda: write_findings(
                accounting.unresolved_codes(audit.lost, entries),
                f"{folder}/reports/unknown_codes",
            ),
            lambda: _quarantine_invalid_times(audit.lost, folder),
        )
    return output.read()


def process_staged_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: str = PROCESSING_TIME,
) -> DataFrame:
    """Run the processing phase: clean, enrich and roll up the staged segments, then add countries and durations."""
    written_itineraries = process(
        read_segments(spark, data_dir),
        read_entries(spark, data_dir),
        read_table(spark, data_dir, "country_sheet"),
        run_time,
        resolve_output_folder(spark, output_dir, "processing"),
    )
    return written_itineraries.drop(*PLACEHOLDER_COLUMNS)


def pooled_published_itineraries(
    spark: SparkSession, data_dir: str, run_time: str = PROCESSING_TIME
) -> DataFrame:
    """Build full published rows with the legacy roll-up, one per solution ID, to reconcile legacy datasets."""
    segments = read_segments(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    groups = accounting.enriched_groups(segments, dims, POOLED_KEY)
    return itineraries.build_published_itineraries(segments, groups, dims, run_time)
