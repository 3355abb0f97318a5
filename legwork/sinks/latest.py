"""The latest snapshot: plain Parquet with string columns at ``<output>/latest``, queryable by a fixed table name."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators.lake import cast_to_strings
from legwork.sinks import catalog
from legwork.sinks.catalog import TableName
from legwork.sinks.fixed_folder import SnapshotFolder


class LatestSnapshot(SnapshotFolder):
    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir, "latest")
        self.table = TableName.for_output(spark, output_dir, "latest")

    def register(self) -> None:
        catalog.register(self.spark, self.location.uri, self.table)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the snapshot with ``df`` cast to strings, and refresh the catalog table if it is registered."""
        super().replace(cast_to_strings(df))
        if self.spark.catalog.tableExists(str(self.table)):
            self.register()
