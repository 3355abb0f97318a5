"""Skew-aware ordered aggregations and window operations on groups of any size, such as an itinerary's legs.

Regular groups are sorted whole in one shuffle. A *hot* (skewed) group is too large for that: its duplicate
rows are collapsed, the result is range-partitioned into task-sized chunks, and only one partial result
per chunk is merged. Both paths produce the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lead,
    lit,
    repeat,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from legwork.functions.columns import (
    first_non_null,
    last_non_null,
    alias_columns,
    coalesce_zero,
)
from legwork.functions.text import LIST_SEPARATOR
from legwork.operators.lookups import lookup, measure
from legwork.session import get_parallelism, get_task_count
from legwork.storage import checkpoint

GROUP_LIMIT_SETTING = "spark.legwork.group.maxRows"
DEFAULT_GROUP_LIMIT = 50_000

# Group sizes are estimated by sampling. This is the expected sample size for a group exactly at the limit.
_WITNESSES = 50


class OrderedAggregate(NamedTuple):
    """An order-sensitive aggregate of one field that can be merged from the partial results of consecutive chunks."""

    field: str
    of_values: Callable[[Column], Column]
    of_copies: Callable[[Column, Column], Column]
    of_pieces: Callable[[Column], Column]


def first(field: str) -> OrderedAggregate:
    """Build an aggregate that returns the first non-null value."""
    return OrderedAggregate(
        field, first_non_null, lambda value, _: value, first_non_null
    )


def last(field: str) -> OrderedAggregate:
    """Build an aggregate that returns the last non-null value."""
    return OrderedAggregate(field, last_non_null, lambda value, _: value, last_non_null)


def counted(field: str) -> OrderedAggregate:
    """Build an aggregate that counts non-null values."""
    return OrderedAggregate(
        field,
        lambda values: size(array_compact(values)).cast("long"),
        lambda value, frequency: coalesce_zero(when(value.isNotNull(), frequency)),
        lambda counts: aggregate(
            counts, lit(0).cast("long"), lambda acc, count: acc + count
        ),
    )


def distinct(field: str) -> OrderedAggregate:
    """Build an aggregate that collects distinct values into an array."""

    def union(arrays: Column) -> Column:
        return array_distinct(flatten(arrays))

    return OrderedAggregate(field, array_distinct, lambda value, _: array(value), union)


def joined(field: str) -> OrderedAggregate:
    """Build an aggregate that concatenates non-null values into a delimited string, or null if there are none."""

    def concat_values(values: Column) -> Column:
        return when(array_max(values).isNotNull(), array_join(values, LIST_SEPARATOR))

    def repeat_value(value: Column, frequency: Column) -> Column:
        return concat(value, repeat(concat(lit(LIST_SEPARATOR), value), frequency - 1))

    return OrderedAggregate(field, concat_values, repeat_value, concat_values)


def _aggregate_ordered(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, OrderedAggregate],
) -> DataFrame:
    fields = dict.fromkeys([*order, *(agg.field for agg in aggregates.values())])
    collected = rows.groupBy(*key).agg(
        sort_array(collect_list(struct(*fields))).alias("_rows")
    )
    agg_exprs = [
        agg.of_values(col(f"_rows.{agg.field}")).alias(name)
        for name, agg in aggregates.items()
    ]
    return collected.select(*key, *agg_exprs)


def _get_group_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )


def get_skew_sample_fraction(rows: DataFrame) -> float:
    """Return the fraction of rows to sample when detecting hot groups."""
    return min(1.0, _WITNESSES / _get_group_limit(rows))


class Groups:
    """Skew-aware grouping by a non-null key, for ``rows`` and any DataFrame derived from it.

    If ``rows`` is already a sample, ``witnesses`` names the column holding the number of times each row was sampled.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], witnesses: str | None = None
    ):
        fraction = get_skew_sample_fraction(rows)
        sample = rows if witnesses else rows.select(*key).sample(fraction, seed=0)
        group_sizes = sample.groupBy(*key).agg(
            F.sum(witnesses or lit(1)).alias("count")
        )
        is_hot = col("count") > fraction * _get_group_limit(rows)
        totals = alias_columns(
            drawn=coalesce_zero(F.sum("count")),
            hot=coalesce_zero(F.sum(when(is_hot, col("count")))),
        )
        observation = Observation()
        self.key = list(key)
        self.hot = measure(
            group_sizes.observe(observation, *totals).where(is_hot).select(*key)
        )
        self._estimated_rows = round(observation.get["drawn"] / fraction)
        self._estimated_hot_rows = round(observation.get["hot"] / fraction)

    def colocated(self, rows: DataFrame) -> DataFrame:
        """Repartition by key so that :meth:`fold` and the steps before it share one shuffle. No-op if any group is hot."""
        return rows if self.hot.count else rows.repartition(*self.key)

    def ordinary_rows(self, rows: DataFrame) -> DataFrame:
        return (
            rows.join(self.hot.lookup, self.key, "left_anti")
            if self.hot.count
            else rows
        )

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.hot.lookup, self.key, "left_semi")

    def _piece_count(self, spark: SparkSession) -> int:
        return max(
            get_parallelism(spark), get_task_count(spark, self._estimated_hot_rows)
        )

    def _hot_pieces(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Return the hot groups' distinct rows with a count (``_copies``) and a chunk ID (``_piece``) ascending with ``order``."""
        num_partitions = self._piece_count(rows.sparkSession)
        sort_cols = [*self.key, *order]
        # Salt with the input partition ID and pre-aggregate, so that a row's duplicates are not all shuffled to one task.
        salted = (
            self.hot_rows(rows)
            .withColumn("_source", spark_partition_id())
            .repartition(num_partitions, *sort_cols, "_source")
        )
        partial_counts = salted.groupBy(*salted.columns).agg(
            F.count("*").alias("_copies")
        )
        range_partitioned = partial_counts.repartitionByRange(
            num_partitions, *sort_cols
        ).withColumn("_piece", spark_partition_id())
        return checkpoint(
            range_partitioned.groupBy(*rows.columns, "_piece").agg(
                F.sum("_copies").alias("_copies")
            )
        )

    def fold(
        self,
        rows: DataFrame,
        order: Sequence[str],
        aggregates: Mapping[str, OrderedAggregate],
    ) -> DataFrame:
        """Return one row per group with a column per aggregate. Rows that tie on ``order`` must be duplicates."""
        regular_result = _aggregate_ordered(
            self.ordinary_rows(rows), self.key, order, aggregates
        )
        if not self.hot.count:
            return regular_result
        required_cols = dict.fromkeys(
            [*self.key, *order, *(agg.field for agg in aggregates.values())]
        )
        row_partials = self._hot_pieces(rows.select(*required_cols), order).select(
            *self.key,
            "_piece",
            struct(*order).alias("_place"),
            *[
                agg.of_copies(col(agg.field), col("_copies")).alias(name)
                for name, agg in aggregates.items()
            ],
        )
        merge_aggs = {
            name: agg._replace(field=name, of_values=agg.of_pieces)
            for name, agg in aggregates.items()
        }
        chunk_partials = _aggregate_ordered(
            row_partials, [*self.key, "_piece"], ["_place"], merge_aggs
        )
        return regular_result.unionByName(
            _aggregate_ordered(chunk_partials, self.key, ["_piece"], merge_aggs)
        )

    def sequenced(
        self, rows: DataFrame, order: Sequence[str], ahead: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate rows and add each row's 1-based ``position`` within its group.

        ``next`` is a struct of the following row's ``order`` and ``ahead`` columns, or null for a group's last row.
        """
        lead_struct = struct(*order, *ahead)

        def with_position_and_next(df: DataFrame, *key: str) -> DataFrame:
            window = Window.partitionBy(*key).orderBy(*order)
            return df.withColumns(
                {
                    "position": row_number().over(window),
                    "next": lead(lead_struct).over(window),
                }
            )

        # Deduplication and the window share one shuffle. Each holds all of a task's rows in memory.
        num_partitions = get_task_count(rows.sparkSession, self._estimated_rows)
        regular_result = with_position_and_next(
            self.ordinary_rows(rows).repartition(num_partitions, *self.key).distinct(),
            *self.key,
        )
        regular_result = regular_result.withColumn(
            "position", col("position").cast("long")
        )
        if not self.hot.count:
            return regular_result

        chunk_key = [*self.key, "_piece"]
        chunks = self._hot_pieces(rows, order).drop("_copies")
        group_window = Window.partitionBy(*self.key).orderBy("_piece")
        boundary_cols = alias_columns(
            _earlier=F.sum("size").over(group_window) - col("size"),
            _then=lead("head").over(group_window),
        )
        chunk_stats = chunks.groupBy(*chunk_key).agg(
            *alias_columns(size=F.count("*"), head=F.min(lead_struct))
        )
        hot_result = (
            with_position_and_next(
                chunks.repartitionById(self._piece_count(rows.sparkSession), "_piece"),
                *chunk_key,
            )
            .join(lookup(chunk_stats.select(*chunk_key, *boundary_cols)), chunk_key)
            .withColumns(
                {
                    "position": col("_earlier") + col("position"),
                    "next": coalesce("next", "_then"),
                }
            )
        )
        return regular_result.unionByName(
            hot_result.drop("_piece", "_earlier", "_then")
        )
