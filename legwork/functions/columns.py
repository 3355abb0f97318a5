"""Helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    try_element_at,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def named_struct(**fields: ColumnOrName) -> Column:
    return struct(*alias_columns(**fields))


def explode_records(*structs: Column) -> Column:
    """Explode each input row into one row per struct, with the struct fields as columns."""
    return inline(array(*structs))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that a downstream filter does not recompute them.

    A filter after ``withColumns`` inlines the whole expression; a single-row generator evaluates it once.
    Predicates on existing columns are still pushed down to the scan.
    """
    return rows.select("*", explode_records(named_struct(**columns)))


def coalesce_zero(count: ColumnOrName) -> Column:
    return coalesce(as_column(count), lit(0))


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide using exact integer arithmetic, truncating towards zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def bit_mask(index: ColumnOrName) -> Column:
    """Return a 64-bit mask with only bit ``index`` set."""
    return call_function("shiftleft", lit(1).cast("long"), as_column(index).cast("int"))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(100.0 * as_column(part), total)


def _first_or_last_non_null(values: Column, index: int) -> Column:
    """Return the first (1) or last (-1) non-null element. ``array_compact`` is slow, so it is only a fallback."""
    return coalesce(
        try_element_at(values, lit(index)),
        try_element_at(array_compact(values), lit(index)),
    )


def first_non_null(values: Column) -> Column:
    return _first_or_last_non_null(values, 1)


def last_non_null(values: Column) -> Column:
    return _first_or_last_non_null(values, -1)
