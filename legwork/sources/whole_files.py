"""Whole-file source that assigns each file in a folder to a workbook."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    raise_error,
    substr,
)

from legwork.functions.columns import alias_columns, coalesce_zero
from legwork.functions.file_names import extract_workbook_id
from legwork.operators.lookups import measure
from legwork.session import get_parallelism
from legwork.sinks.text_files import TaskFolder
from legwork.storage import Location, checkpoint, glob_literal

_BYTES_PER_TASK = 128 << 20
_OPEN_COST_BYTES = 16 << 10
_FILES_PER_BATCH = 10_000


def _list_visible_files(spark: SparkSession, root: str) -> DataFrame:
    """List non-hidden files in parallel, sharding the root folder's entries across tasks."""
    num_tasks = get_parallelism(spark)
    file_info_type = pa.struct(
        {"path": pa.string(), "modified": pa.timestamp("us", "UTC"), "size": pa.int64()}
    )

    def list_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            file_infos = (
                (path, file.mtime, file.size)
                for path, file in TaskFolder(root).walk(shard, num_tasks)
            )
            while chunk := list(islice(file_infos, _FILES_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, file_info_type))

    return spark.range(0, num_tasks, 1, num_tasks).mapInArrow(
        list_shards, "path string, modified timestamp, size long"
    )


def _list_empty_files(spark: SparkSession, root: str) -> DataFrame:
    """List zero-byte files, which Spark's readers skip."""
    return checkpoint(_list_visible_files(spark, root).where("size = 0").drop("size"))


def _resolve_workbook_id(root: str, workbook_id: int | None) -> Column:
    missing_id_error = raise_error(
        format_string(
            "%s is in no workbook's folder, and no workbook_id was given", "path"
        )
    )
    fallback = missing_id_error if workbook_id is None else lit(workbook_id)
    return coalesce(
        extract_workbook_id(concat(lit(f"{root}/"), "path")), fallback.cast("long")
    )


def list_files(
    spark: SparkSession, folder: str, workbook_id: int | None = None
) -> DataFrame:
    """List the same files as :func:`read_whole_files`, with ``size`` instead of ``content``.

    Partitions are sized so that one task can read their files. Unlike Spark's file index, the listing is
    never collected to the driver, so it scales to millions of files.
    """
    root = Location(spark, folder).uri
    complete_files = _list_visible_files(spark, root).where(
        ~col("path").endswith("._COPYING_")
    )
    files = measure(
        complete_files, cost=coalesce_zero(F.sum(col("size") + _OPEN_COST_BYTES))
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        -(-files.aggregates["cost"] // _BYTES_PER_TASK),
    )
    sorted_files = files.rows.repartitionByRange(
        num_partitions, "path"
    ).sortWithinPartitions("path")
    return sorted_files.withColumn(
        "workbook_id", _resolve_workbook_id(root, workbook_id)
    )


def read_whole_files(
    spark: SparkSession, folder: str, workbook_id: int | None = None
) -> DataFrame:
    """Read each non-hidden file as ``path`` (relative to ``folder``), ``modified`` and ``content`` (null if empty).

    The workbook ID comes from an ancestor ``workbook_id=<id>`` folder, falling back to the ``workbook_id``
    argument. If neither is available, the job fails rather than dropping the file.
    """
    root = Location(spark, folder).uri
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(glob_literal(root))
    )
    non_empty = files.select(
        *alias_columns(
            path=substr("path", lit(len(root) + 2)), modified="modificationTime"
        ),
        "content",
    )
    workbook_col = _resolve_workbook_id(root, workbook_id)
    return non_empty.unionByName(
        _list_empty_files(spark, root), allowMissingColumns=True
    ).withColumn("workbook_id", workbook_col)
