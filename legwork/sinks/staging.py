"""Staging tables: parsed segments partitioned by batch, plus quarantined segments and documents."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import parsing
from legwork.session import run_concurrently
from legwork.sinks.versions import KeyedTable, workbook_partition_expr

BATCH_PARTITION_COLUMNS = ["flight_type", "query_type", "batch_number"]


class StagingTables:
    """Three tables keyed by document, so that restaging a document replaces all of its existing rows."""

    def __init__(
        self, spark: SparkSession, folder: str, quarantine_dir: str | None = None
    ):
        quarantine_dir = quarantine_dir or f"{folder}/quarantine"
        self.spark = spark
        part_expr = workbook_partition_expr(spark)
        self.segments = KeyedTable(
            spark,
            f"{folder}/segments",
            parsing.DOCUMENT_KEY,
            part_expr,
            BATCH_PARTITION_COLUMNS,
        )
        self.rejected_segments = KeyedTable(
            spark, f"{quarantine_dir}/segments", parsing.DOCUMENT_KEY, part_expr
        )
        self.unusable_documents = KeyedTable(
            spark, f"{quarantine_dir}/documents", parsing.DOCUMENT_KEY, part_expr
        )

    def stage(self, scanned_df: DataFrame) -> None:
        """Stage documents scanned for segments. ``scanned_df`` is read three times, so materialize it first."""
        run_concurrently(
            self.spark,
            lambda: self.segments.upsert(
                parsing.valid_segments(scanned_df), clear=scanned_df
            ),
            lambda: self.rejected_segments.upsert(
                parsing.rejected_segments(scanned_df), clear=scanned_df
            ),
            lambda: self.unusable_documents.upsert(
                parsing.unusable_documents(scanned_df), clear=scanned_df
            ),
        )
