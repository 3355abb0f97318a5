"""Test that ordered group operations give the same results with and without splitting skewed groups."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from legwork.operators.accounting import enriched_groups
from legwork.operators.groups import (
    GROUP_LIMIT_SETTING,
    Groups,
    counted,
    distinct,
    first,
    joined,
    last,
)
from legwork.schemas import POOLED_KEY
from legwork.session import TASK_ROWS_SETTING, get_parallelism, settings
from legwork.sources.tables import read_dimensions, read_segments
from tests.support import collect_sorted_values, write_tables

SCHEMA = "key long, at long, value string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return shuffled rows for groups of varying size, including all-null, mostly null and all-duplicate groups."""
    rng = random.Random(4)
    values = [None, "", "a", "b", "c|d"]
    records = [
        (key, seq, rng.choice(values))
        for key, size in enumerate([1, 2, 5, 6, 300])
        for seq in range(size)
    ]
    records += rng.choices(records, k=100)
    records += [(10, seq, None) for seq in range(50)]
    records += [(11, seq, "" if seq in (90, 110) else None) for seq in range(200)]
    records += [(12, 0, "x")] * 400
    return rng.sample(records, len(records))


@pytest.fixture(params=[5, 10_000], ids=["some hot", "none hot"])
def limit(request, spark):
    with settings(spark, {GROUP_LIMIT_SETTING: str(request.param)}):
        yield request.param


def group_sorted_rows(rows) -> dict[int, list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: row[:2])
    return {
        key: list(group) for key, group in groupby(sorted_rows, key=lambda row: row[0])
    }


def test_ordered_aggregations(spark, rows, limit):
    expected = []
    for key, group in group_sorted_rows(rows).items():
        values = [value for _, _, value in group if value is not None]
        first_last_joined = (
            (values[0], values[-1], "|".join(values)) if values else (None, None, None)
        )
        expected.append(
            (
                key,
                *first_last_joined,
                len(values),
                len({value for _, _, value in group}),
            )
        )

    df = spark.createDataFrame(rows, SCHEMA)
    groups = Groups(df, ["key"])
    aggregations = {
        agg_fn.__name__: agg_fn("value")
        for agg_fn in (first, last, joined, counted, distinct)
    }
    aggregated_df = groups.fold(df, ["at"], aggregations)
    assert bool(groups.hot.count) == (limit == 5)
    assert (
        collect_sorted_values(
            aggregated_df.withColumn("distinct", F.size("distinct")), "*"
        )
        == expected
    )


def test_row_numbers_and_lead_values(spark, rows, limit):
    expected = []
    for group in group_sorted_rows(set(rows)).values():
        lead_values = [row[1:] for row in group[1:]] + [(None, None)]
        expected += [
            (*row, position, *lead)
            for position, (row, lead) in enumerate(zip(group, lead_values), 1)
        ]

    df = spark.createDataFrame(rows, SCHEMA)
    sequenced_df = Groups(df, ["key"]).sequenced(df, ["at"], ahead=["value"])
    flattened_df = sequenced_df.select(*df.columns, "position", "next.*").toDF(
        *"abcdef"
    )
    assert collect_sorted_values(flattened_df, "*") == expected


def test_skewed_group_sort_is_balanced_across_tasks(spark):
    num_rows = 600 * get_parallelism(spark)
    df = spark.createDataFrame([(1, seq, None) for seq in range(num_rows)], SCHEMA)
    with settings(spark, {TASK_ROWS_SETTING: "100", GROUP_LIMIT_SETTING: "50"}):
        sequenced_df = Groups(df, ["key"]).sequenced(df, ["at"])
    actual = collect_sorted_values(
        sequenced_df.withColumn("task", spark_partition_id()), "at", "position", "task"
    )
    assert [row[:2] for row in actual] == [(seq, seq + 1) for seq in range(num_rows)]
    assert max(Counter(task for *_, task in actual).values()) <= 200


def test_detects_hot_key_with_a_third_of_all_rows(spark):
    df = spark.range(600_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    )
    assert collect_sorted_values(Groups(df, ["key"]).hot.rows, "key") == [(-1,)]


def test_detects_hot_key_caused_by_enrichment_fan_out(spark, tmp_path):
    leg = {"destination": "ONE", "airline_code": "X"}
    airport_versions = [
        {"code": "MANY", "city": "C", "name": str(n)} for n in range(30)
    ]
    data_dir = write_tables(
        tmp_path,
        staged_segments=[
            {**leg, "origin": "ONE"},
            {**leg, "origin": "MANY", "solution_id": 2},
        ],
        airport_entries=[{"code": "ONE", "city": "C"}, *airport_versions],
        city_entries=[{"code": "C"}],
        carrier_entries=[{"code": "X"}],
    )
    with settings(spark, {GROUP_LIMIT_SETTING: "10"}):
        groups = enriched_groups(
            read_segments(spark, data_dir), read_dimensions(spark, data_dir), POOLED_KEY
        )
    assert collect_sorted_values(groups.hot.rows, "solution_id") == [(2,)]
