"""Dashboard headings, such as 'Airline Name(s)', in place of column names and back.

Older data sets and the SQL written for them use these.
"""

import re

from pyspark.sql import DataFrame

from legwork.schemas import PUBLISHED_COLUMNS
from legwork.session import settings

# Headings capitalise each word of the column name, except for these per-word and per-column overrides.
_WORD_LABELS = {
    "iata": "IATA",
    "iso": "ISO",
    "dt": "DT",
    "pct": "%",
    "local": "(local)",
    "codes": "Code(s)",
    "names": "Name(s)",
    "aircrafts": "Aircraft(s)",
    "widths": "Width(s)",
}
_HEADING_OVERRIDES = {"duration": "duration", "transport_mode": "Mode"}

HEADINGS = {
    name: _HEADING_OVERRIDES.get(name)
    or " ".join(_WORD_LABELS.get(word, word.capitalize()) for word in name.split("_"))
    for name in PUBLISHED_COLUMNS
}
HEADING_TO_COLUMN = {heading.lower(): name for name, heading in HEADINGS.items()}

_ANSI_QUOTING_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def with_headings(published_df: DataFrame) -> DataFrame:
    """Rename the published columns to their headings, preserving predicate pushdown."""
    return published_df.withColumnsRenamed(HEADINGS)


def query_by_headings(published_df: DataFrame, sql: str, table_name: str) -> DataFrame:
    """Run SQL that refers to the published data as ``table_name`` and uses headings as double-quoted identifiers.

    By default Spark would parse these as string literals and silently match nothing. The data remains registered as
    a temporary view, with ``database.table`` named ``database_table``.
    """
    view_name = table_name.replace(".", "_")
    with_headings(published_df).createOrReplaceTempView(view_name)
    sql = re.sub(
        rf"\b(FROM|JOIN)\s+{re.escape(table_name)}\b",
        rf"\1 {view_name}",
        sql,
        flags=re.IGNORECASE,
    )
    with settings(published_df.sparkSession, _ANSI_QUOTING_CONF):
        return published_df.sparkSession.sql(sql)
