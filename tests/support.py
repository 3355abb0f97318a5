"""Helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from legwork.operators.lookups import BROADCAST_LIMIT_SETTING
from legwork.schemas import TABLE_SCHEMAS

NOON = datetime(2026, 3, 15, 12, tzinfo=UTC)
NO_BROADCAST = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Defaults for non-nullable columns that a test doesn't set.
_DEFAULTS = {
    "workbook_id": 1,
    "fetched_at": NOON,
    "staged_at": NOON,
    "called_at": NOON,
    "updated": "2026-03-01 00:00:00",
}
_TABLE_DEFAULTS = {
    "staged_segments": {
        "flight_type": "J",
        "query_type": "ORIGIN",
        "batch_number": 1,
        "solution_id": 1,
    },
    "result_documents": {"file_name": "resultsORIGIN-J-batch1.xml"},
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table in Arrow format; IDs start at 1 and omitted columns without a default are null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    defaults = {**_DEFAULTS, **_TABLE_DEFAULTS.get(name, {})}
    return pa.Table.from_pylist(
        [{schema.names[0]: n, **defaults, **row} for n, row in enumerate(rows, 1)],
        schema,
    )


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``data_dir``; tables that aren't provided are written empty."""
    for name in TABLE_SCHEMAS:
        append_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query on the tables it references in ``data_dir``, substituting any given in ``overrides``."""
    with duckdb.connect() as connection:
        for name in (
            path.stem for path in Path(data_dir).glob("*.parquet") if path.stem in sql
        ):
            connection.register(
                name,
                (
                    overrides[name]
                    if name in overrides
                    else pq.read_table(f"{data_dir}/{name}.parquet")
                ),
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    """Collect rows as dictionaries, converting timezone-aware timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return [{name: to_naive_utc(value) for name, value in row.items()} for row in rows]


def collect_sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sort_key(row: dict) -> tuple:
    non_float_values = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_float_values), [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert equal columns and rows, ignoring row order; floats use a tolerance because summation order can vary."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
