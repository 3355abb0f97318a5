"""Tests for Hilbert curve indexing, shard balancing, and file-level data skipping."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from legwork.llm.hilbert import hilbert_index
from legwork.llm.sharding import assign_shards, file_bounds, write_shards
from tests.llm.samples import EDGE_CASE_TEXTS, documents, add_conflicting_columns

DIMENSIONS = ["lang", "source", "n_chars"]


def assert_ordered_by_curve_index(rows: list):
    rows.sort(key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        slot for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert all(
        previous.curve_index <= current.curve_index
        for previous, current in pairwise(rows)
    )


def generate_varied_rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    return [
        (n, "é" * rng.randint(0, 300), rng.choice(["en", "de", None]), f"s{n % 7}")
        for n in range(count)
    ]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    cells = spark.createDataFrame(product(range(2**bits), repeat=dimensions))
    path = sorted(
        cells.select(
            hilbert_index([col(name) for name in cells.columns], bits), "*"
        ).collect()
    )
    assert [row[0] for row in path] == list(range(2 ** (bits * dimensions)))
    assert all(
        sum(abs(a - b) for a, b in zip(previous[1:], current[1:])) == 1
        for previous, current in pairwise(path)
    )


def test_balances_row_counts_with_skew_and_duplicate_rows(spark):
    rows = (
        generate_varied_rows(300)
        + [(n, "hot", "en", "s0") for n in range(1000, 1500)]
        + [(None, "same")] * 150
    )
    rows += enumerate(EDGE_CASE_TEXTS)
    docs = add_conflicting_columns(
        documents(spark, rows), "value weight rows task run slot"
    )
    result_rows = assign_shards(docs, DIMENSIONS).collect()
    assert_ordered_by_curve_index(result_rows)
    assert (
        sorted(Counter(row.shard for row in result_rows).values())
        == [120] * 6 + [121] * 2
    )
    assert Counter(row[:2] for row in result_rows) == Counter(row[:2] for row in rows)


def test_balances_shard_bytes_to_within_one_document(spark):
    result_rows = assign_shards(
        documents(spark, generate_varied_rows(500)),
        DIMENSIONS,
        shards=5,
        balance="bytes",
    ).collect()
    assert_ordered_by_curve_index(result_rows)
    shard_sizes = [
        sum(len(row.text.encode()) + 1 for row in result_rows if row.shard == shard)
        for shard in range(5)
    ]
    assert all(abs(size - sum(shard_sizes) / 5) <= 601 for size in shard_sizes)


def test_run_sizes_are_bounded_when_long_texts_are_clustered(spark):
    rows = [
        (n, "x" * (5000 + n if n % 10 == 0 else 10), "en", "s0") for n in range(400)
    ]
    result_rows = assign_shards(
        documents(spark, rows), ["n_chars"], run_bytes=20_000
    ).collect()
    assert_ordered_by_curve_index(result_rows)
    assert set(Counter(row.shard for row in result_rows).values()) == {50}
    run_sizes = [
        sum(len(row.text) for row in result_rows if row.run == run)
        for run in {row.run for row in result_rows}
    ]
    assert max(run_sizes) <= 20_000 + 5400


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid = spark.range(1024).selectExpr(
        "id as doc_id", "'text' as text", "id % 32 as x", "exp(id div 32) as y"
    )
    sharded_df = assign_shards(grid, ["x", "y"], shards=16)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    bounds = file_bounds(
        write_shards(sharded_df, str(tmp_path / "shards")), ["x", "y"]
    ).collect()
    assert len(bounds) == len(list(tmp_path.rglob("*.parquet")))
    for name in "xy":
        assert (
            sum(file[name].min <= 1 <= file[name].max for file in bounds)
            <= len(bounds) / 4
        )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    sharded_df = assign_shards(
        documents(spark, generate_varied_rows(count)), DIMENSIONS
    )
    result_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert len({row.shard for row in result_rows}) == count and all(
        row.slot == 0 for row in result_rows
    )
