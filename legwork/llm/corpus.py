"""Shared operator utilities: tokenisation, deduplication by id, batched text UDFs and intermediate tables."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    max_by,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from legwork.functions.columns import ColumnOrName, as_column
from legwork.llm.ragged import slice_by_size
from legwork.session import settings
from legwork.storage import WorkFolder

# Words are separated by ASCII whitespace, exactly matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\v\f\r"

_LOW_MEMORY_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_or_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text).cast("string"), lit(""))


def to_utf8(text: ColumnOrName) -> Column:
    return text_or_empty(text).cast("binary")


def words(text: ColumnOrName) -> Column:
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def uniform(*keys: ColumnOrName) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id: the one with the greatest ``content_col`` value.

    The duplicate check reads and shuffles only the ids, so the usual case of no duplicates is cheap.
    """
    non_null_df = df.where(col(id_col).isNotNull())
    by_id = non_null_df.groupBy(col(id_col).alias("id"))
    if not by_id.count().where(col("count") > 1).count():
        return non_null_df
    row_struct = struct("*")
    return by_id.agg(
        max_by(row_struct, struct(content_col, to_json(row_struct))).alias("row")
    ).select("row.*")


def slice_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def apply_text_udf(
    df: DataFrame,
    text_col: str,
    batch_fn: Callable[[list[bytes]], dict],
    output_ddl: str,
    slice_bytes: int = 1 << 18,
) -> DataFrame:
    """Add the columns in ``output_ddl`` using ``batch_fn``, which maps a list of UTF-8 texts to a dict of columns.

    Only the text column is sent to Python. It is processed in slices of about ``slice_bytes``, so memory usage depends
    on the longest text rather than on Spark's batch size. No shuffle is needed.
    """
    schema = StructType.fromDDL(output_ddl)
    temp_col = temp_column_name()
    names = schema.names

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, slice_bytes):
                outputs = batch_fn(texts[batch_slice].to_pylist())
                yield pa.StructArray.from_arrays(
                    [outputs[name] for name in names], names
                )

    # Marked nondeterministic only so that a filter on the output doesn't evaluate the UDF a second time.
    udf_result = arrow_udf(process_batches, schema).asNondeterministic()(
        to_utf8(text_col)
    )
    return (
        df.withColumn(temp_col, udf_result)
        .withColumns({n: col(temp_col)[n] for n in names})
        .drop(temp_col)
    )


class ScratchTables(WorkFolder):
    """An operator's intermediate tables. Each is computed in small batches, and its shuffle files are then freed."""

    def store(self, df: DataFrame) -> DataFrame:
        with settings(self.spark, _LOW_MEMORY_SETTINGS):
            return super().store(df)
