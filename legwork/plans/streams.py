"""Incremental jobs. Each processes the available input files and stops; rerunning with the same
``output_dir`` resumes where the previous run ended."""

from pyspark.sql import DataFrame, SparkSession

from legwork.sources.tables import read_lake, stream_table
from legwork.storage import resolve_output_folder
from legwork.streaming import airports, documents, lake, segments


def stream_result_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse new result documents and update the staged segments. A retry replaces the earlier version."""
    current_segments = documents.CurrentSegments(
        spark, resolve_output_folder(spark, output_dir, "current-segments")
    )
    return current_segments.follow(stream_table(spark, data_dir, "result_documents"))


def stream_lake_discovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest newly published rows and maintain route counts for each workbook's latest run."""
    lake_stream = stream_table(spark, data_dir, "lake_itineraries")
    return lake.update_route_counts(
        lake_stream, resolve_output_folder(spark, output_dir, "route-counts")
    )


def stream_segment_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count staged segments per hourly window, with separate counts for missing origins and unparseable times."""
    segment_stream = stream_table(spark, data_dir, "staged_segments")
    return segments.update_hourly_counts(
        segment_stream, resolve_output_folder(spark, output_dir, "hourly-counts")
    )


def stream_itinerary_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble itineraries across micro-batches, handling late and duplicate legs."""
    segment_stream = stream_table(spark, data_dir, "staged_segments")
    return segments.update_itineraries(
        segment_stream, resolve_output_folder(spark, output_dir, "assembly")
    )


def stream_airport_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the airport table from airport and city entries, regardless of arrival order."""
    entry_streams = [
        stream_table(spark, data_dir, name)
        for name in ("airport_entries", "city_entries")
    ]
    return airports.update_airports(
        *entry_streams, resolve_output_folder(spark, output_dir, "airports")
    )


def stream_search_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily search counts per country pair, along with the pair's published itinerary count."""
    call_stream = stream_table(spark, data_dir, "search_calls")
    return lake.update_search_demand(
        call_stream,
        read_lake(spark, data_dir),
        resolve_output_folder(spark, output_dir, "demand"),
    )
