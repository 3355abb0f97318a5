"""Strict parsers for string columns. Malformed input returns null instead of raising an error."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array_except, coalesce, lit, size, split, when

from legwork.functions.columns import ColumnOrName, as_column

# Sentinels that represent null in string-only datasets. Only NULL_SENTINEL is used on write.
NULL_SENTINEL = "None"
MISSING_SENTINELS = [NULL_SENTINEL, "nan", "NaT", ""]

LIST_SEPARATOR = "|"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
UNSIGNED_INT_PATTERN = r"[0-9]{1,9}"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def all_non_empty(*columns: ColumnOrName) -> Column:
    """Check that every value is non-null and non-empty."""
    return reduce(
        operator.and_,
        (text.isNotNull() & (text != "") for text in map(as_column, columns)),
    )


def all_present(*columns: ColumnOrName) -> Column:
    """Check that no value is null or a missing-value sentinel."""
    return reduce(
        operator.and_,
        (
            text.isNotNull() & ~text.isin(MISSING_SENTINELS)
            for text in map(as_column, columns)
        ),
    )


def null_if_missing(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(~text.isin(MISSING_SENTINELS), text)


def number(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a double. A cast alone would also accept 'nan', '1e3' and padded values."""
    return when(matches(text, NUMBER_PATTERN), as_column(text).try_cast("double"))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a string of one to nine digits as an int."""
    return when(matches(text, UNSIGNED_INT_PATTERN), as_column(text).try_cast("int"))


def split_list(text: ColumnOrName) -> Column:
    """Split a pipe-delimited per-leg list into an array, preserving empty items."""
    return split(text, f"\\{LIST_SEPARATOR}")


def list_length(text: ColumnOrName) -> Column:
    """Return the number of items in a per-leg list, or 0 if the list is missing."""
    return when(all_present(text), size(split_list(text))).otherwise(0)


def distinct_list_items(text: ColumnOrName) -> Column:
    """Return the distinct non-missing items in a per-leg list."""
    return array_except(split_list(coalesce(text, lit(""))), lit(MISSING_SENTINELS))
