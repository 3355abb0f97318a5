"""Statistics and data-quality reports on staged segments and published runs."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import accounting, connections, itineraries, lake, statistics
from legwork.sinks.versions import DataSet
from legwork.sources.tables import (
    read_dimensions,
    read_entries,
    read_lake,
    read_segments,
    read_table,
)
from legwork.storage import resolve_output_folder


def flight_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segments, itineraries, batches and airports overall, by flight type, and by flight and query type."""
    return statistics.flight_statistics(read_segments(spark, data_dir))


def batch_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search type's segment distribution by batch number, flagging the three largest batches."""
    return statistics.batch_sizes(read_segments(spark, data_dir))


def top_routes(
    spark: SparkSession, data_dir: str, count: int = statistics.TOP_ROUTES
) -> DataFrame:
    """Return the top routes by segment count for each flight type and query type."""
    return statistics.busiest_routes(read_segments(spark, data_dir), count)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw segments: the most frequent flight types and the columns that contain nulls."""
    return statistics.profile_segments(read_segments(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the segments removed during cleaning for each workbook."""
    return accounting.cleaning_summary(read_segments(spark, data_dir))


def unknown_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport and carrier codes whose segments are dropped because no reference entry matches."""
    return accounting.unresolved_codes(
        read_segments(spark, data_dir), read_entries(spark, data_dir)
    )


def processing_stage_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows dropped and duplicated at each processing stage. The stored report also lists each stage's columns."""
    segments = read_segments(spark, data_dir)
    counts = accounting.stage_counts(segments, read_dimensions(spark, data_dir))
    report = DataSet(spark, resolve_output_folder(spark, output_dir, "stages"))
    report.replace(accounting.with_stage_columns(counts, segments.columns))
    return report.read().select(*counts.columns)


def transformation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the transformation of each workbook's enriched segments into published itineraries."""
    segments = read_segments(spark, data_dir)
    return accounting.transformation_summary(segments, read_dimensions(spark, data_dir))


def damaged_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source itineraries that processing silently drops, duplicates or changes into a different trip."""
    return accounting.find_inconsistent_itineraries(
        read_segments(spark, data_dir), read_dimensions(spark, data_dir)
    )


def twice_found_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate itineraries within a workbook, e.g. when both query types request the same airport pair."""
    return itineraries.find_duplicate_itineraries(read_segments(spark, data_dir))


def requested_pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request counts and search results for each airport pair configured in a workbook."""
    return connections.pair_coverage(
        read_table(spark, data_dir, "role_sheet"), read_segments(spark, data_dir)
    )


def itinerary_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itineraries with too many stops, a connection below the minimum time, or disconnected legs."""
    segments = read_segments(spark, data_dir)
    return connections.rule_violations(
        segments, read_table(spark, data_dir, "parameter_sheet")
    )


def stops_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of itineraries by leg count for each published run."""
    return lake.stop_shares(read_lake(spark, data_dir))


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum duration for each published run."""
    return lake.summarise_run_durations(read_lake(spark, data_dir))


def lake_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published rows with invalid or inconsistent stops, lists, times, duration or countries."""
    return lake.find_inconsistencies(read_lake(spark, data_dir))
