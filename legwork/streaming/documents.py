"""Incremental parsing of response documents into staged segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from legwork.operators import parsing
from legwork.operators.parsing import FILE_KEY
from legwork.session import run_concurrently
from legwork.sinks.versions import KeyedTable, workbook_partition_expr
from legwork.storage import WorkFolder, store
from legwork.streaming.runner import process_available


class CurrentSegments:
    """Maintains the segments and quarantine records for the latest version of each response file."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        partition_expr = workbook_partition_expr(spark)
        self.files = KeyedTable(spark, f"{folder}/files", FILE_KEY, partition_expr)
        self.segments = KeyedTable(
            spark, f"{folder}/segments", FILE_KEY, partition_expr
        )
        self.unusable_documents = KeyedTable(
            spark, f"{folder}/quarantine/documents", FILE_KEY, partition_expr
        )

    def follow(self, documents: DataFrame) -> DataFrame:
        """Ingest the stream's unprocessed documents and return the current segments."""
        process_available(documents, self.folder, self._apply)
        return self.segments.read().drop("file_name")

    def _newer_copies(self, documents: DataFrame) -> DataFrame:
        latest_docs = parsing.get_latest_documents(documents).drop("attempts")
        if not self.files.exists():
            return latest_docs
        version = struct("fetched_at", "doc_id")
        stored_versions = self.files.read().select(*FILE_KEY, version.alias("known"))
        is_newer = col("known").isNull() | (version > col("known"))
        return (
            latest_docs.join(stored_versions, FILE_KEY, "left")
            .where(is_newer)
            .drop("known")
        )

    def _apply(self, documents: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch's new document versions and upsert the results.

        Document bodies are never kept in state: ``files`` only tracks the current version, and is written last.
        """
        work_folder = WorkFolder(self.spark, "landed")
        updates = store(self._newer_copies(documents), f"{work_folder.uri}/copies")
        scanned = store(
            parsing.scan_documents(documents, "sightings", only=updates),
            f"{work_folder.uri}/scanned",
        )
        run_concurrently(
            self.spark,
            lambda: self.segments.upsert(
                parsing.valid_segments(scanned, "file_name"),
                clear=updates,
                revision=batch_id,
            ),
            lambda: self.unusable_documents.upsert(
                parsing.unusable_documents(scanned), clear=updates, revision=batch_id
            ),
        )
        self.files.upsert(updates, revision=batch_id)
        work_folder.remove()
