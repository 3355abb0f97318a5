"""Snapshot output at a fixed path, for consumers that read the path directly."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from legwork.storage import Location, WorkFolder, glob_literal

SUPERSEDED_FOLDER = "_superseded"


class SnapshotFolder:
    """The folder ``<parent>/<name>``, containing only the current snapshot. Supports one writer at a time.

    A new snapshot is written to a hidden folder and renamed into place, so an interrupted write leaves the
    previous one readable. A crash between the two renames is recovered when the folder is next opened.
    The previous snapshot is deleted if this instance wrote it; otherwise it is kept in ``_superseded``
    for a retention policy to clean up.
    """

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.spark = spark
        self._name = name
        self._parent = Location(spark, parent)
        self.location, self._ready = self._parent / name, self._parent / "_ready" / name
        self._holds_own_content = False
        if self._ready.exists():
            self._take_address()

    def exists(self) -> bool:
        return self.location.exists()

    def fill(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a new staging path, then replace the snapshot with its output."""
        with WorkFolder(self.spark, "_draft", self._parent) as staging_dir:
            write_fn((staging_dir / "content").uri)
            (staging_dir / "content").rename(self._ready)
        self._take_address()
        self._holds_own_content = True

    def replace(self, df: DataFrame) -> None:
        self.fill(lambda folder: df.write.parquet(folder, compression="snappy"))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(glob_literal(self.location.uri))

    def _take_address(self) -> None:
        superseded_dir = WorkFolder(
            self.spark, self._name, self._parent / SUPERSEDED_FOLDER
        )
        if self.exists():
            self.location.rename(superseded_dir)
        self._ready.rename(self.location)
        if self._holds_own_content:
            superseded_dir.remove()
