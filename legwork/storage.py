"""Shared storage for intermediate results, so that completed work survives executor loss."""

import re
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if there is none.

    A local session falls back to a temporary folder; any other session must configure one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="legwork-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


class Location:
    """A file or folder on any Hadoop file system the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match ``pattern``."""
        glob_path = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{glob_literal(self.uri)}/{pattern}"
        )
        return [
            status.getPath().toString()
            for status in self._files.globStatus(glob_path) or []
        ]

    def rename(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not exist yet."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class WorkFolder(Location):
    """A uniquely named scratch folder in shared storage. It is the only location type that supports deletion.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, label: str, parent: Location | None = None):
        parent_uri = parent.uri if parent else f"{get_shared_folder(spark)}/legwork"
        super().__init__(spark, f"{parent_uri}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet. The result is readable for as long as this folder exists."""
        return store(df, f"{self.uri}/{uuid.uuid4().hex}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self.remove()


def glob_literal(path: str) -> str:
    """Escape the characters that a Hadoop glob pattern would treat as wildcards."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def resolve_output_folder(spark: SparkSession, chosen: str | None, label: str) -> str:
    """Return the URI of ``chosen``, defaulting to a new folder in shared storage."""
    return (Location(spark, chosen) if chosen else WorkFolder(spark, label)).uri


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a folder that doesn't exist yet, and read it back.

    Prefer this to a checkpoint for wide DataFrames with several consumers, as it allows column pruning.
    """
    spark = df.sparkSession
    folder = resolve_output_folder(spark, folder, "rows")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(glob_literal(folder))
