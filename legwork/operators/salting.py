"""Salting utilities for joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from legwork.functions.columns import alias_columns
from legwork.operators.groups import Groups
from legwork.operators.lookups import MeasuredCheckpoint, lookup
from legwork.session import get_parallelism


def salt(df: DataFrame, hash_cols: Sequence[str]) -> Column:
    """Hash ``hash_cols`` to a salt in ``[0, parallelism)``. It is deterministic, so task retries are safe."""
    return pmod(xxhash64(*hash_cols), lit(get_parallelism(df.sparkSession))).cast("int")


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_cols: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window function, without shuffling a whole group to one task.

    Rows are salted, and each group's aggregates are replicated only to the salts it uses. Keys must not be null.
    """
    salted = df.withColumn("salt", salt(df, hash_cols))
    aggregated = salted.groupBy(*group_cols).agg(
        collect_set("salt").alias("salt"), *alias_columns(**aggregates)
    )
    return salted.join(
        aggregated.withColumn("salt", explode("salt")), [*group_cols, "salt"]
    ).drop("salt")


def salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    hash_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt`` to both inputs. Hot-key rows are spread across all salts on the left and replicated on the right."""
    hot_keys = Groups(left, join_keys).hot.lookup.withColumn("salt", lit(True))
    is_hot = col("salt").isNotNull()
    max_salt = when(is_hot, get_parallelism(left.sparkSession) - 1).otherwise(0)
    salted = left.join(hot_keys, list(join_keys), "left").withColumn(
        "salt", when(is_hot, salt(left, hash_cols)).otherwise(0)
    )
    return salted, right.join(hot_keys, list(join_keys), "left").withColumn(
        "salt", explode(sequence(lit(0), max_salt))
    )


def salted_join(
    left: DataFrame,
    right: MeasuredCheckpoint,
    join_keys: Sequence[str],
    hash_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a skew-safe inner or left join: broadcast ``right`` if it is small, otherwise salt the hot keys of ``left``."""
    if right.is_small:
        return left.join(right.lookup, list(join_keys), how)
    salted, replicated = salt_join_inputs(left, right.rows, join_keys, hash_cols)
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")


class AdaptiveSalter:
    """Splits each ``key`` into salt buckets (the ``lane`` column), each with a total ``load`` of about ``capacity``.

    :meth:`deal` hashes workload rows into their key's buckets; :meth:`copy` replicates the other join side to each.
    """

    def __init__(self, workload: DataFrame, key: str, load: Column, capacity: int):
        self._key = key
        self._counts = lookup(
            workload.groupBy(key).agg(ceil(F.sum(load) / capacity).alias("lane"))
        )

    def deal(self, df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        return df.join(self._counts, self._key).withColumn(
            "lane", pmod(xxhash64(*hash_cols), "lane")
        )

    def copy(self, df: DataFrame) -> DataFrame:
        all_salts = explode(sequence(lit(0), col("lane") - 1))
        return df.join(self._counts, self._key).withColumn("lane", all_salts)
