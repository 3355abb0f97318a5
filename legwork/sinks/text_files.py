"""Write one named file per row, directly from Spark tasks."""

import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from legwork.functions.file_names import workbook_file_path, request_file_name
from legwork.session import get_parallelism
from legwork.storage import Location


class TaskFolder:
    """Executor-side access to a folder. Unlike Spark's writers, it lets the caller choose file names."""

    def __init__(self, uri: str):
        if uri.startswith("file:"):
            self._files = fs.LocalFileSystem()
            self._root = "/" + uri.removeprefix("file:").lstrip("/")
        else:
            self._files, self._root = fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )

    def size_if_newer(self, name: str, marker_name: str) -> int | None:
        """Return the size of file ``name`` if it exists and is newer than file ``marker_name``, otherwise None."""
        file, marker = self._files.get_file_info(
            [posixpath.join(self._root, path) for path in (name, marker_name)]
        )
        return file.size if file.is_file and file.mtime_ns > marker.mtime_ns else None

    def walk(self, shard_id: int, num_shards: int) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the relative path and metadata of each non-hidden file in one hash shard of the top-level entries."""
        for entry in self._files.get_file_info(fs.FileSelector(self._root)):
            if zlib.crc32(entry.base_name.encode()) % num_shards == shard_id:
                files = (
                    [entry]
                    if entry.is_file
                    else self._files.get_file_info(
                        fs.FileSelector(entry.path, recursive=True)
                    )
                )
                for file in files:
                    path = posixpath.relpath(file.path, self._root)
                    if file.is_file and not any(
                        name.startswith((".", "_")) for name in path.split("/")
                    ):
                        yield path, file

    def open(self, name: str) -> pa.NativeFile:
        return self._files.open_input_file(posixpath.join(self._root, name))

    def write(self, name: str, content: bytes) -> None:
        with self.create(name) as stream:
            stream.write(content)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temp file and rename it, so that a failed or retried task never exposes a partial file."""
        target_path = posixpath.join(self._root, name)
        folder = posixpath.dirname(target_path)
        temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.draft")
        self._files.create_dir(folder)
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._files.move(temp_path, target_path)


def write_text_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` as UTF-8 to its relative ``path``; return the number of files."""
    spark = files.sparkSession
    uri = Location(spark, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = TaskFolder(uri)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                target.write(path.as_py(), content.as_py())
            yield pa.record_batch({"files": [batch.num_rows]})

    # Per-file overhead dominates when writing small files, so repartition across all cores.
    repartitioned_df = files.select("path", col("content").cast("binary")).repartition(
        get_parallelism(spark), "path"
    )
    return (
        repartitioned_df.mapInArrow(write_partition, "files long")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def write_request_files(requests: DataFrame, folder: str) -> int:
    """Write each request's XML into its workbook's subfolder; return the number of files."""
    files = requests.select(
        workbook_file_path(request_file_name()).alias("path"),
        col("request_xml").alias("content"),
    )
    return write_text_files(files, folder)
