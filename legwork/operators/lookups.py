"""Lookup tables for joins, broadcast only when their measured size is below the limit."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, to_json
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from legwork.functions.columns import alias_columns, coalesce_zero
from legwork.storage import checkpoint, store

BROADCAST_LIMIT_SETTING = "spark.legwork.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_BYTES_PER_FIELD = 12


def _estimate_row_bytes(schema: StructType) -> Column:
    row_bytes = lit(_BYTES_PER_FIELD * (len(schema) + 1)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce_zero(octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += coalesce_zero(octet_length(to_json(field.name)))
    return row_bytes


@dataclass(frozen=True)
class MeasuredCheckpoint:
    """A checkpointed DataFrame and the metrics observed while materialising it."""

    rows: DataFrame
    count: int
    is_small: bool
    aggregates: dict

    @property
    def lookup(self) -> DataFrame:
        """The checkpointed rows, with a broadcast hint if they are below the size limit."""
        return self.as_lookup(self.rows)

    def as_lookup(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if this checkpoint is small. It must derive from the checkpoint without adding rows."""
        return broadcast(df) if self.is_small else df


def measure(
    rows: DataFrame, *, as_table: bool = False, **aggregates: Column
) -> MeasuredCheckpoint:
    """Checkpoint ``rows``, computing the row count, estimated size and given aggregates in the same pass.

    A checkpoint inherits its plan's size estimate, which iterative self-joins repeatedly square
    until query planning stalls. In such loops, pass ``as_table`` to write a Parquet table instead.
    """
    broadcast_limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    total_bytes = coalesce_zero(F.sum(_estimate_row_bytes(rows.schema)))
    observation = Observation()
    observed = rows.observe(
        observation,
        *alias_columns(row_count=F.count("*"), size_in_bytes=total_bytes, **aggregates)
    )
    materialised = store(observed) if as_table else checkpoint(observed)
    metrics = observation.get
    return MeasuredCheckpoint(
        materialised,
        metrics["row_count"],
        metrics["size_in_bytes"] < broadcast_limit,
        metrics,
    )


def lookup(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` for a join to a much larger table.

    Below the broadcast limit the large table is never shuffled, so key skew doesn't matter.
    Otherwise both sides are shuffled and adaptive query execution can split skewed partitions,
    which it cannot do for an aggregate joined directly back on its own grouping key.
    """
    return measure(rows).lookup
