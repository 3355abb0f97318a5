"""First-row, top-N, rank and median operations for groups of any size.

None of these shuffles an entire large group to one task. Ranking has two stages: the sort column is split
into range buckets of similar size, which are counted, and rows are then sorted only within each bucket.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    min_by,
    percentile,
    row_number,
    struct,
)

from legwork.functions.columns import ColumnOrName, alias_columns, integer_divide
from legwork.operators.groups import Groups
from legwork.operators.lookups import lookup
from legwork.session import get_parallelism
from legwork.storage import checkpoint

_BUCKETS_PER_TASK = 4
_SAMPLES_PER_BUCKET = 50


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], **aggregates
) -> DataFrame:
    """Return the first row of each group by ``order_cols``, with any additional group aggregates."""
    value_cols = [name for name in df.columns if name not in group_cols]
    first_row = min_by(struct(*value_cols), struct(*order_cols)).alias("_first")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*group_cols)
        .agg(first_row, *agg_exprs)
        .select(*group_cols, "_first.*", *aggregates)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``rank``.

    Spark also applies the limit in each task before the shuffle, so a skewed group stays small.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def with_range_buckets(df: DataFrame, column: str) -> DataFrame:
    """Add ``slice``, an ascending range bucket of the non-null numeric ``column``, sized to fit in one task.

    Boundaries are estimated from a fixed-size sample per bucket, so their cost is independent of input size.
    """
    num_buckets = _BUCKETS_PER_TASK * get_parallelism(df.sparkSession)
    sample = df.select(column).sample(
        min(1.0, _SAMPLES_PER_BUCKET * num_buckets / (df.count() or 1)), seed=0
    )
    quantiles = sample.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    boundaries = sorted(
        {quantile + 0.0 for quantile in quantiles if math.isfinite(quantile)}
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=column, outputCol="slice"
    )
    return bucketizer.transform(df).withColumn("slice", col("slice").cast("int"))


def compute_bucket_rank_ranges(
    bucketed: DataFrame, group_cols: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return ``first_rank`` and ``last_rank`` per group and bucket, along with the group's ``total_rows``.

    ``weight_col`` names a column holding the number of rows that each row represents.
    """
    sizes = bucketed.groupBy(*group_cols, "slice").agg(
        (F.sum(weight_col) if weight_col else count("*")).alias("size")
    )
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    last_rank = F.sum("size").over(group_window)
    total = F.sum("size").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return sizes.select(
        *group_cols,
        "slice",
        (last_rank - col("size") + 1).alias("first_rank"),
        last_rank.alias("last_rank"),
        total.alias("total_rows"),
    )


def with_ranks(
    bucketed: DataFrame,
    rank_ranges: DataFrame,
    group_cols: Sequence[str],
    column: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Return rows from the buckets in ``rank_ranges``, with their in-group ``rank`` and the group's ``total_rows``.

    Pass only the ranges you need: rows in other buckets are dropped before the shuffle.
    A weighted row gets the last of the ranks it represents.
    """
    bucket_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank_in_bucket = (F.sum(weight_col) if weight_col else row_number()).over(
        bucket_window
    )
    return (
        bucketed.join(lookup(rank_ranges), [*group_cols, "slice"])
        .withColumn("rank", col("first_rank") - 1 + rank_in_bucket)
        .drop("slice", "first_rank", "last_rank")
    )


def value_counts(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Count the ``frequency`` of each value per group and checkpoint the result."""
    return checkpoint(
        df.groupBy(*group_cols, column).agg(count("*").alias("frequency"))
    )


def exact_medians(counts: DataFrame, groups: Groups, column: str) -> DataFrame:
    """Compute each group's ``total_rows`` and exact ``median`` from the output of :func:`value_counts`.

    Spark's built-in exact median holds all of a group's values in one task's memory, so it is used
    only for non-skewed groups.
    """
    agg_exprs = alias_columns(
        total_rows=F.sum("frequency"), median=percentile(column, 0.5, col("frequency"))
    )
    non_skewed_medians = (
        groups.ordinary_rows(counts).groupBy(*groups.key).agg(*agg_exprs)
    )
    if not groups.hot.count:
        return non_skewed_medians
    return non_skewed_medians.unionByName(
        _bucketed_medians(groups.hot_rows(counts), groups.key, column)
    )


def _bucketed_medians(
    counts: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Compute medians by sorting only the one or two buckets that contain each group's middle ranks."""
    lower_rank = integer_divide(col("total_rows") + 1, 2)
    upper_rank = integer_divide("total_rows", 2) + 1
    bucketed = with_range_buckets(
        counts.select(*group_cols, column, "frequency"), column
    )
    rank_ranges = compute_bucket_rank_ranges(bucketed, group_cols, "frequency")
    median_ranges = rank_ranges.where(
        (col("first_rank") <= upper_rank) & (col("last_rank") >= lower_rank)
    )
    return (
        with_ranks(bucketed, median_ranges, group_cols, column, "frequency")
        .where(
            (col("rank") - col("frequency") < upper_rank) & (col("rank") >= lower_rank)
        )
        .groupBy(*group_cols, "total_rows")
        .agg(avg(column).alias("median"))
    )
