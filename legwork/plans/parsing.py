"""Reading the saved answers."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import dimensions, parsing
from legwork.sinks.staging import StagingTables
from legwork.sources.result_files import read_responses
from legwork.sources.tables import read_documents, read_table
from legwork.storage import WorkFolder, resolve_output_folder


def result_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """An inventory of the saved answers: the batch each name stands for, sizes, and which copies are current."""
    return parsing.file_inventory(read_table(spark, data_dir, "result_documents"))


def document_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the XML elements of each well-formed response in document order, with their associated solution."""
    return parsing.extract_elements(read_documents(spark, data_dir))


def dictionary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the carrier, city, airport and aircraft entries from the responses, one row per occurrence."""
    return parsing.extract_entries(
        parsing.scan_documents(read_documents(spark, data_dir), "entries")
    )


def aircraft_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct aircraft records in the responses, with their occurrence counts."""
    return dimensions.aircraft(dictionary_rows(spark, data_dir))


def document_parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's parse status and its solution, segment and rejected segment counts."""
    return parsing.parse_counts(
        parsing.scan_documents(read_documents(spark, data_dir), "sightings")
    )


def parse_and_stage_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    xml_dir: str | None = None,
    workbook_id: int = 0,
) -> DataFrame:
    """Parse the saved answers, stage their valid segments by batch, quarantine the rest, and read them back.

    The answers are the table ``result_documents``, or the XML files below ``xml_dir`` if that is given.
    Files outside any workbook's folder are staged under ``workbook_id``.
    """
    documents = read_responses(spark, data_dir, xml_dir, workbook_id)
    staging = StagingTables(spark, resolve_output_folder(spark, output_dir, "staging"))
    with WorkFolder(spark, "scanned") as work_folder:
        staging.stage(work_folder.store(parsing.scan_documents(documents, "sightings")))
    return staging.segments.read()


def quarantined_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the segments rejected during parsing to the quarantine table and return them with rejection reasons."""
    quarantine = StagingTables(
        spark, resolve_output_folder(spark, output_dir, "staging")
    ).rejected_segments
    quarantine.replace(
        parsing.rejected_segments(
            parsing.scan_documents(read_documents(spark, data_dir), "sightings")
        )
    )
    return quarantine.read().drop("workbook_id")


def reference_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the derived aircraft, carrier, city, airport and country tables."""
    return dimensions.table_sizes(
        dictionary_rows(spark, data_dir), read_table(spark, data_dir, "country_sheet")
    )
