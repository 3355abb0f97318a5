"""Sharding along a Hilbert curve over metadata, so that a filter on any dimension can skip most files.

Uses only DataFrame operations. Full rows are shuffled once, into the runs in which they are written. Run boundaries
are computed from exact counts over a narrow projection, so no window spans more than one run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from legwork.functions.columns import (
    ColumnOrName,
    alias_columns,
    coalesce_zero,
    named_struct,
)
from legwork.llm.corpus import temp_column_name
from legwork.llm.hilbert import hilbert_index
from legwork.session import get_parallelism, run_concurrently
from legwork.storage import WorkFolder, glob_literal

# Per-row overhead added to the text size, so that a run of empty texts is bounded too.
_ROW_BYTES = 64
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def text_size(text_col: str = "text") -> Column:
    """Return the size of a text in UTF-8 bytes, including its separator."""
    return coalesce_zero(octet_length(text_col)).cast("long") + 1


def _long_array_literal(values: Sequence[int]) -> Column:
    return from_json(lit(str(list(values))), "array<long>")


def _binary_search_floor(bounds: Column, num_bounds: int, value: Column) -> Column:
    """Return the index of the last of ``num_bounds`` ascending bounds that is less than or equal to ``value``."""

    def search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(bounds, index + stride) <= target, index + stride
            ).otherwise(index)

        strides = [
            1 << power for power in reversed(range(max(num_bounds, 1).bit_length()))
        ]
        return aggregate(lit(strides), lit(0), advance)

    return transform(array(value), search)[0]


@dataclass(frozen=True)
class _Ranges:
    """Consecutive value ranges, each with its lower bound, quantile index and number of preceding rows."""

    lows: Column
    quantiles: list[int]
    rows_before: list[int]

    def index_of(self, value: Column) -> Column:
        return _binary_search_floor(self.lows, len(self.quantiles), value)


def _compute_quantile_ranges(
    rows: DataFrame, value: Column, weight: Column, num_ranges: int
) -> _Ranges:
    """Split struct values into up to ``num_ranges`` ranges of equal weight, exactly and without a global window.

    Equal values are aggregated before any shuffle and stay in one range. Only one row per task and per range is
    collected to the driver.
    """
    num_partitions = get_parallelism(rows.sparkSession)
    weighted_df = rows.select(*alias_columns(value=value, weight=weight))
    counts_df = weighted_df.groupBy("value").agg(
        *alias_columns(rows=count("*"), weight=F.sum("weight"))
    )
    with WorkFolder(rows.sparkSession, "ranges") as folder:
        partitioned_df = folder.store(
            counts_df.repartitionByRange(num_partitions, "value").withColumn(
                "task", spark_partition_id()
            )
        )
        task_totals = {
            row.task: row
            for row in partitioned_df.groupBy("task")
            .agg(F.sum("rows"), F.sum("weight"))
            .collect()
        }
        task_window = Window.partitionBy("task").orderBy("value")
        prefix_sums = {}
        grand_totals = {}
        for name in ("rows", "weight"):
            *offsets, grand_totals[name] = accumulate(
                (
                    task_totals[task][f"sum({name})"] if task in task_totals else 0
                    for task in range(max(task_totals, default=0) + 1)
                ),
                initial=0,
            )
            prefix_sums[name] = (
                get(_long_array_literal(offsets), "task")
                + F.sum(name).over(task_window)
                - col(name)
            )
        quantile = call_function(
            "div",
            prefix_sums["weight"].cast("decimal(38)") * num_ranges,
            lit(grand_totals["weight"] or 1),
        )
        boundaries = (
            partitioned_df.select(
                "value", *alias_columns(quantile=quantile, rows=prefix_sums["rows"])
            )
            .groupBy("quantile")
            .agg(
                to_json(F.min("value"), _TIMESTAMP_FORMAT_OPTIONS).alias("low"),
                F.min("rows").alias("rows"),
            )
            .collect()
        )
    boundaries.sort()
    lower_bounds = lit(f"[{','.join(row.low for row in boundaries)}]")
    lower_bounds = from_json(
        lower_bounds,
        ArrayType(partitioned_df.schema["value"].dataType),
        _TIMESTAMP_FORMAT_OPTIONS,
    )
    return _Ranges(
        lower_bounds,
        [row.quantile for row in boundaries],
        [row.rows for row in boundaries],
    )


def _quantise(rows: DataFrame, dimension: ColumnOrName, bits: int) -> Column:
    """Map each value to one of ``2 ** bits`` quantiles, which spreads skewed and string dimensions over the grid."""
    value = named_struct(value=dimension)
    ranges = _compute_quantile_ranges(rows, value, lit(1), 2**bits)
    return get(_long_array_literal(ranges.quantiles), ranges.index_of(value))


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[ColumnOrName],
    *,
    shards: int = 8,
    balance: Literal["rows", "bytes"] = "rows",
    bits: int = 8,
    run_bytes: int = 256 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Order all rows along the Hilbert curve over ``dimensions`` and split them into shards, and shards into runs.

    Adds ``curve_index``, ``shard``, ``run`` (up to about ``run_bytes``, processed by one task) and ``slot``, the row's
    zero-based position in its shard. When balanced by ``rows``, shard row counts differ by at most one, and a run may
    cross a shard boundary. When balanced by ``bytes``, each shard is within one document, including its duplicates,
    of an equal share.

    Nulls sort first in a dimension, and a null text counts only its separator's size. Within a grid cell, rows are
    ordered by the hashes of text and id, so identical texts are adjacent and even a heavily skewed cell splits evenly.
    Duplicate rows are kept and get consecutive slots. With fewer rows than shards, some shards are empty.
    """
    if balance not in ("rows", "bytes"):
        raise ValueError("Shards are balanced by 'rows' or by 'bytes'.")
    spark = docs.sparkSession
    text_bytes = text_size(text_col)
    (row_count, total_bytes), *coordinates = run_concurrently(
        spark,
        docs.agg(count("*"), coalesce_zero(F.sum(text_bytes))).first,
        *(partial(_quantise, docs, dimension, bits) for dimension in dimensions),
    )
    key_col = temp_column_name()
    run_col = temp_column_name()
    rank_col = temp_column_name()
    sort_key = named_struct(
        curve=hilbert_index(coordinates, bits),
        text=xxhash64(text_col),
        id=xxhash64(id_col),
    )
    keyed_df = docs.withColumn(key_col, sort_key)

    # The curve clusters long texts, so runs are split by bytes even when shards are balanced by rows.
    runs_per_shard = -(
        -max(
            get_parallelism(spark), (total_bytes + row_count * _ROW_BYTES) // run_bytes
        )
        // shards
    )
    runs = _compute_quantile_ranges(
        keyed_df,
        col(key_col),
        text_bytes if balance == "bytes" else text_bytes + _ROW_BYTES,
        runs_per_shard * shards,
    )
    if balance == "rows":
        shard_offsets = [-(-shard * row_count // shards) for shard in range(shards)]
    else:
        run_starts = list(zip(runs.quantiles, runs.rows_before))
        shard_offsets = [
            next(
                (
                    offset
                    for quantile, offset in run_starts
                    if quantile >= shard * runs_per_shard
                ),
                row_count,
            )
            for shard in range(shards)
        ]

    index_in_run = row_number().over(Window.partitionBy(run_col).orderBy(key_col)) - 1
    shard = _binary_search_floor(
        _long_array_literal(shard_offsets), shards, col(rank_col)
    )
    return (
        keyed_df.withColumn(run_col, runs.index_of(col(key_col)))
        .repartitionById(runs_per_shard * shards, run_col)
        .withColumn(
            rank_col, get(_long_array_literal(runs.rows_before), run_col) + index_in_run
        )
        .withColumns(
            {"curve_index": col(key_col)["curve"], "shard": shard, "run": col(run_col)}
        )
        .withColumn(
            "slot", col(rank_col) - get(_long_array_literal(shard_offsets), "shard")
        )
        .drop(key_col, run_col, rank_col)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new folder, one Parquet file per shard and run, and read it back.

    Each file covers a short range of the curve, so its column statistics let a reader skip it for most filters.
    """
    sharded_df.sortWithinPartitions("shard", "run", "slot").write.partitionBy(
        "shard", "run"
    ).parquet(folder)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        glob_literal(folder)
    )


def file_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build a data-skipping index: ``rows`` and each dimension's ``min`` and ``max`` per shard and run."""
    bounds = (
        named_struct(min=F.min(name), max=F.max(name)).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard", "run").agg(count("*").alias("rows"), *bounds)
