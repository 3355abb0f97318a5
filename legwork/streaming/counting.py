"""Exact distinct ID counts over a stream with late and duplicate rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, pmod, shiftright, when

from legwork.functions.columns import bit_mask
from legwork.sinks.versions import KeyedTable
from legwork.storage import WorkFolder
from legwork.streaming.runner import process_available


def update_distinct_counts(
    stream: DataFrame,
    folder: str,
    key: Sequence[str],
    partition_expr: str,
    id_column: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Update and return a table of distinct ID counts per ``key``, with one count for each of ``conditions``.

    IDs must never be evicted by a watermark, so the state is kept compact as a bitmap: one bit per ID,
    64 consecutive IDs per ``word``. Bitmaps are merged before the shuffle, so any number of duplicates
    costs one row per task, and a hot key is spread over as many tasks as it has words. The bitmaps are
    the only state. They are partitioned by ``partition_expr``, a time bucket, and a micro-batch reads and
    writes only the affected partitions. Setting a bit is idempotent, so micro-batches are safe to replay.
    """
    spark = stream.sparkSession
    id_mask = bit_mask(pmod(id_column, 64))
    bitmaps = KeyedTable(spark, f"{folder}/words", [*key, "word"], partition_expr)
    table = KeyedTable(spark, f"{folder}/table", key, partition_expr)

    def merge_bitmaps(df: DataFrame) -> DataFrame:
        return df.groupBy(*bitmaps.key).agg(
            *[bit_or(name).alias(name) for name in conditions]
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with WorkFolder(spark, "marks") as work_folder:
            updates = work_folder.store(merge_bitmaps(batch_df))
            bitmaps.upsert(
                merge_bitmaps(updates.unionByName(bitmaps.read(near=updates)))
                if bitmaps.exists()
                else updates
            )
            count_cols = [F.sum(bit_count(name)).alias(name) for name in conditions]
            table.upsert(bitmaps.read(near=updates).groupBy(*key).agg(*count_cols))

    mask_cols = [
        when(condition, id_mask).otherwise(0).alias(name)
        for name, condition in conditions.items()
    ]
    process_available(
        stream.select(*key, shiftright(id_column, 6).alias("word"), *mask_cols),
        folder,
        process_batch,
    )
    return table.read()
