"""Tests for mixture sampling against hand-computed quotas and a sequential scan of each leaf's epochs."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from legwork.llm.corpus import uniform
from legwork.llm.mixing import Level, sample_mixture
from legwork.session import settings
from tests.llm.samples import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import NO_BROADCAST, collect_sorted_values

SUPPLY = {
    ("a", "en", "big"): 5000,
    ("a", "en", "small"): 50,
    ("a", "de", "only"): 400,
    ("b", "en", "big"): 5000,
}
LEVELS = [
    Level("domain", {"a": 3, "b": 1, "c": 0}),
    Level("lang", {"en": 9, ("a", "en"): 2}),
    Level("source"),
]


@pytest.mark.parametrize(
    "budget, quotas",
    [
        (200, [50, 50, 50, 50]),
        # The small source's 200-token shortfall is reallocated entirely to its sibling.
        (1200, [500, 100, 300, 300]),
        # German also has a 200-token shortfall, which is reallocated within its domain.
        (4000, [2100, 100, 800, 1000]),
        # Domain "b" exceeds its weighted share only once domain "a" is exhausted.
        (16_000, [10_000, 100, 800, 5100]),
        (99_000, [10_000, 100, 800, 10_000]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, budget, quotas):
    leaves = [
        leaf
        for leaf, tokens in {**SUPPLY, ("c", "en", "big"): 100}.items()
        for _ in range(tokens // 10)
    ]
    rows = [(n, "word " * 10, *leaf) for n, leaf in enumerate(leaves)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "domain", "lang", "source"])
    counts_by_leaf = Counter(
        collect_sorted_values(
            sample_mixture(docs, LEVELS, budget=budget).rows, "domain", "lang", "source"
        )
    )
    assert {leaf: 10 * count for leaf, count in counts_by_leaf.items()} == dict(
        zip(SUPPLY, quotas)
    )


def test_samples_prefix_of_seeded_epoch_order_per_leaf(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randint(1, 9), "en", "hot" if n % 5 else "cold")
        for n in range(15_000)
    ]
    docs = documents(spark, rows)
    with settings(spark, NO_BROADCAST):
        mixture = sample_mixture(docs, [Level("source")], max_epochs=3, seed=7)
        selected = collect_sorted_values(mixture.rows, "doc_id", "epoch")

    sort_keys = [
        uniform(xxhash64("doc_id", "text", lit(7)), lit(epoch).cast("long"))
        for epoch in range(3)
    ]
    keyed_rows = docs.select("*", array(*sort_keys).alias("draws")).collect()
    expected = []
    for [source], quota in collect_sorted_values(mixture.plan, "leaf", "quota"):
        source_rows = [row for row in keyed_rows if row.source == source]
        for epoch, _, row in sorted(
            (epoch, row.draws[epoch], row) for epoch in range(3) for row in source_rows
        ):
            if quota > 0:
                expected.append((row.doc_id, epoch))
                quota -= len(row.text.split())
    assert selected == sorted(expected) and {epoch for _, epoch in expected} == {
        0,
        1,
        2,
    }


def test_handles_edge_case_rows_in_one_full_epoch(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id", "en", "s")] * 2
    docs = add_conflicting_columns(
        documents(spark, rows), "leaf key tokens epoch whole"
    )
    mixture = sample_mixture(
        docs, [Level("lang", {None: 2}), Level("source")], max_epochs=1
    )
    assert Counter(row[:2] for row in mixture.rows.collect()) == Counter(
        r[:2] for r in rows if (r[1] or "").strip()
    )
    assert mixture.rows.columns == [*docs.columns, "draw"]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert sample_mixture(documents(spark, []), [Level("source")]).rows.collect() == []
    with pytest.raises(ValueError):
        Level("source", {"a": -1})
