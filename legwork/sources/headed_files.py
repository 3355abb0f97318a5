"""Read the legacy job's CSV and Parquet files, which contain one run each and use dashboard headers.

Columns and their order vary by file, and a corrupt file must not fail the whole read. Spark's readers apply one
schema to an entire folder, so each task decodes its files with Arrow instead.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.csv as csv
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, substring_index

from legwork.operators.headings import HEADING_TO_COLUMN
from legwork.schemas import PUBLISHED_COLUMNS
from legwork.sinks.text_files import TaskFolder
from legwork.sources.whole_files import list_files
from legwork.storage import Location

_FILE_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "path": pa.string(),
        "source": pa.string(),
        "error": pa.string(),
    }
)
_ROWS_PER_BATCH = 4096
_FILES_PER_BATCH = 256

Headers = tuple[str, ...]


def _places(headings: Headers) -> dict[str, int]:
    """Map each published column found in ``headings`` to its index."""
    indices = {
        HEADING_TO_COLUMN.get(heading.lower()): index
        for index, heading in enumerate(headings)
    }
    return {name: index for name, index in indices.items() if name}


def _all_text(names: Headers) -> pa.Schema:
    return pa.schema([(name, pa.string()) for name in names])


class _FileDecoder:
    """Decodes files sequentially. Each CSV is first parsed with the previous CSV's schema."""

    def __init__(self):
        self._as_text = csv.ConvertOptions()
        self._places = lru_cache(_places)
        self._all_text = lru_cache(_all_text)

    def _csv(self, content: bytes) -> pa.Table:
        try:
            content.decode()
        except UnicodeDecodeError:
            raise ValueError("the text is not UTF-8") from None
        read_options = csv.ReadOptions(use_threads=False, block_size=len(content) + 1)
        parse_options = csv.ParseOptions(newlines_in_values=True)
        table = csv.read_csv(
            pa.BufferReader(content), read_options, parse_options, self._as_text
        )
        if table.schema == (string_schema := self._all_text(tuple(table.schema.names))):
            return table
        self._as_text = csv.ConvertOptions(column_types=string_schema)
        return csv.read_csv(
            pa.BufferReader(content), read_options, parse_options, self._as_text
        )

    def published_columns(
        self, file_format: str, content: bytes
    ) -> tuple[Headers, pa.Table]:
        """Return all of a file's headers and the columns matched by :func:`_places`, cast to strings."""
        if file_format == "parquet":
            table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
        elif file_format == "csv":
            table = self._csv(content)
        else:
            raise ValueError("neither CSV nor Parquet")
        indices = self._places(headings := tuple(table.schema.names))
        if len(table) and "updated" not in indices:
            raise ValueError("no column is headed 'Updated'")
        projected = table.select(list(indices.values()))
        string_schema = self._all_text(
            tuple(headings[index] for index in indices.values())
        )
        return headings, (
            projected
            if projected.schema == string_schema
            else projected.cast(string_schema)
        )


def _to_lake_batches(
    decoded: dict[Headers, list[tuple[dict, pa.Table]]],
) -> Iterator[pa.RecordBatch]:
    """Convert decoded files to record batches with the lake's columns.

    Files often have fewer rows than columns, so columns are renamed and null-filled once per distinct header.
    """
    for headings, group in decoded.items():
        files, tables = zip(*group)
        metadata = pa.Table.from_pylist(list(files), _FILE_SCHEMA).take(
            np.repeat(range(len(files)), list(map(len, tables)))
        )
        columns_by_name = dict(
            zip(_places(headings), pa.concat_tables(tables).combine_chunks().columns)
        )
        null_column = pa.nulls(len(metadata), pa.string())
        columns = [
            *metadata.columns,
            *(columns_by_name.get(name, null_column) for name in PUBLISHED_COLUMNS),
        ]
        yield from pa.table(
            columns, [*_FILE_SCHEMA.names, *PUBLISHED_COLUMNS]
        ).to_batches(_ROWS_PER_BATCH)


def read_files_with_headers(
    spark: SparkSession, folder: str, workbook_id: int | None = None
) -> DataFrame:
    """Read all files under ``folder`` using the lake's column names, adding their ``path`` and ``source`` format.

    Headers are matched case-insensitively and in any order; unrecognized columns, such as a row number, are
    dropped. A file that cannot be decoded produces a single row with ``error`` set.
    """
    root = Location(spark, folder).uri

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_dir = TaskFolder(root)
        decoder = _FileDecoder()
        buffer = defaultdict(list)
        buffer_size = 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            with source_dir.open(file["path"]) as stream:
                content = stream.read()
            try:
                headings, table = decoder.published_columns(file["source"], content)
            except (ValueError, OSError, pa.ArrowException) as exc:
                headings, table, file["error"] = (), pa.table({"": [None]}), str(exc)
            if len(table):
                buffer[headings].append((file, table))
                buffer_size += max(len(table), _ROWS_PER_BATCH // _FILES_PER_BATCH)
            if buffer_size >= _ROWS_PER_BATCH:
                yield from _to_lake_batches(buffer)
                buffer, buffer_size = defaultdict(list), 0
        yield from _to_lake_batches(buffer)

    extension = lower(substring_index("path", ".", -1))
    files = list_files(spark, root, workbook_id).select(
        "workbook_id", "path", extension.alias("source")
    )
    schema = ", ".join(
        [
            "workbook_id long",
            *(
                f"{name} string"
                for name in [*_FILE_SCHEMA.names[1:], *PUBLISHED_COLUMNS]
            ),
        ]
    )
    return files.mapInArrow(decode_partition, schema)
