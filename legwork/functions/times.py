"""Expressions for local timestamps with UTC offsets, all independent of the session time zone.

A *zoned timestamp* is ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm``, optional ``:ss``, then ``Z`` or an
offset of up to 18 hours. Spark timestamps do not store the offset, so the original string is kept alongside.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    substring,
    unix_micros,
    unix_seconds,
    when,
)

from legwork.functions.columns import ColumnOrName, as_column, integer_divide
from legwork.functions.text import matches

MINUTE = 60
HOUR = 3600
DAY = 86400

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
ZONED_TIMESTAMP_PATTERN = f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_OFFSET_PATTERN}"


def _pad_seconds(text: Column) -> Column:
    return when(substring(text, 17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )


def parse_zoned_timestamp(text: ColumnOrName) -> Column:
    """Parse a zoned timestamp string. Return null for malformed input or invalid dates."""
    text = as_column(text)
    return when(
        matches(text, ZONED_TIMESTAMP_PATTERN),
        _pad_seconds(text).try_cast("timestamp_ltz"),
    )


def is_zoned_timestamp(text: ColumnOrName) -> Column:
    """Check whether a string is a valid zoned timestamp, at a third of the cost of :func:`parse_zoned_timestamp`."""
    return extract_local_date(text).isNotNull() & matches(text, ZONED_TIMESTAMP_PATTERN)


def _extract_utc_offset(zoned_text: Column) -> Column:
    is_utc = zoned_text.endswith("Z") | zoned_text.endswith("-00:00")
    return when(is_utc, "+00:00").otherwise(substring(zoned_text, -6, 6))


def offset_minutes(zoned_text: ColumnOrName) -> Column:
    """Return the offset in minutes east of UTC. Assumes a valid zoned timestamp."""
    zoned_text = as_column(zoned_text)
    abs_minutes = substring(zoned_text, -5, 2).try_cast("int") * 60 + substring(
        zoned_text, -2, 2
    ).try_cast("int")
    return when(zoned_text.endswith("Z"), 0).otherwise(
        abs_minutes * when(substring(zoned_text, -6, 1) == "-", -1).otherwise(1)
    )


def normalise_zoned_timestamp(zoned_text: ColumnOrName) -> Column:
    """Reformat as ``yyyy-MM-dd HH:mm:ss+HH:mm``, preserving the offset. Assumes a valid zoned timestamp."""
    zoned_text = as_column(zoned_text)
    local_time = substring(_pad_seconds(zoned_text), 12, 8)
    return concat(
        substring(zoned_text, 1, 10),
        lit(" "),
        local_time,
        _extract_utc_offset(zoned_text),
    )


def extract_local_date(time_text: ColumnOrName) -> Column:
    return substring(time_text, 1, 10).try_cast("date")


def extract_local_hour(time_text: ColumnOrName) -> Column:
    return substring(time_text, 12, 2).try_cast("int")


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp."""
    return parse_zoned_timestamp(concat(text, lit("Z")))


def epoch_day(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to whole UTC days since the Unix epoch."""
    return floor(as_column(epoch_seconds) / DAY).cast("int")


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(epoch_day(unix_micros(timestamp) / 1e6))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_seconds(end) - unix_seconds(start)


def hours(seconds: ColumnOrName) -> Column:
    """Convert whole seconds to hours with two decimal places, rounding half away from zero.

    A hundredth of an hour is 36 seconds, so integer arithmetic rounds ties exactly.
    """
    seconds = as_column(seconds)
    return integer_divide(seconds + when(seconds < 0, -18).otherwise(18), 36) / 100
