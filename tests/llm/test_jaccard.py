"""Tests for the Jaccard join against brute force and for the recall guarantee of its signatures."""

import random
from fractions import Fraction
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from legwork.llm import prefixes, queries
from legwork.llm.corpus import ScratchTables
from legwork.llm.jaccard import drop_near_duplicates, jaccard_join, shingle_sets
from legwork.llm.postings import compute_fingerprint_stats
from legwork.session import settings
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    prose,
    add_conflicting_columns,
)
from tests.support import NO_BROADCAST, collect_sorted_values


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Build a corpus of edge cases, small clusters, chained and templated texts, and large exact- and near-duplicate clusters."""
    rng, word_lists = random.Random(1), []
    for length in [3, 5, 6, 9, 14, 30, 64, 70, 130, 400, 5000]:
        base = prose(rng, length)
        word_lists += [
            edited(rng, base, rng.randint(0, 1 + length // 50)) for _ in range(5)
        ]
    chain = prose(rng, 400)
    cluster_base = prose(rng, 135)
    template = prose(rng, 60)
    duplicate = prose(rng, 40)
    word_lists += [chain[start : start + 100] for start in range(0, 300, 10)]
    word_lists += [edited(rng, cluster_base, rng.randint(0, 5)) for _ in range(400)]
    word_lists += [template + prose(rng, rng.choice([2, 9, 12, 20])) for _ in range(40)]
    word_lists += [duplicate] * 300 + [prose(rng, 50) for _ in range(30)]
    threshold_words = [f"w{n}" for n in range(25)]
    word_lists += [
        threshold_words[:20],
        threshold_words[:24],
        [word.upper() + "x" for word in threshold_words[:19]],
    ]
    all_texts = EDGE_CASE_TEXTS * 2 + [" ".join(words) for words in word_lists]
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(all_texts)), all_texts))


def test_components_match_brute_force_with_small_blocks(spark, texts):
    with settings(spark, NO_BROADCAST):
        result_df = jaccard_join(documents(spark, texts.items()), block_rows=32)
    assert collect_sorted_values(result_df, *result_df.columns) == [
        row[:3] for row in brute_force.jaccard_join(texts)
    ]


@pytest.mark.parametrize("n, threshold", [(5, Fraction(4, 5)), (2, Fraction(1, 2))])
def test_link_counts_match_brute_force(spark, texts, n, threshold):
    docs = documents(spark, texts.items())
    result_df = jaccard_join(
        docs, n=n, threshold=float(threshold), count_links=True, block_rows=128
    )
    assert collect_sorted_values(
        result_df, *result_df.columns
    ) == brute_force.jaccard_join(texts, n, threshold)


def test_component_report_counts_all_links(spark, texts, tmp_path):
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.near_duplicate_components(spark, str(tmp_path))
    assert collect_sorted_values(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force.jaccard_join(texts)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)])
def test_sets_at_threshold_share_signature_for_any_token_frequencies(threshold):
    rng = np.random.default_rng(0)
    for _ in range(1500):
        union_size = int(rng.integers(1, 300))
        frequencies = rng.choice([2, 40, 5000], union_size, p=rng.dirichlet([0.4] * 3))
        tokens = prefixes.add_frequency_levels(
            rng.integers(2**prefixes.HASH_BITS, size=union_size), frequencies
        )
        # Worst case for prefix filtering: the tokens unique to either set sort first.
        tokens = np.sort(tokens) if rng.random() < 0.5 else tokens
        diff_size = int(union_size * (1 - threshold))
        split_index = rng.integers(diff_size + 1)
        pair = (
            np.sort(np.append(unshared, tokens[diff_size:]))
            for unshared in (tokens[:split_index], tokens[split_index:diff_size])
        )
        assert set.intersection(
            *(
                set(prefixes.signatures(token_set, len(token_set), threshold))
                for token_set in pair
            )
        )


def test_single_shared_frequent_token_yields_no_candidates():
    rng = np.random.default_rng(0)
    first, second = (
        np.append(0, np.sort(rng.integers(2**prefixes.HASH_BITS, size=99)))
        for _ in range(2)
    )
    for frequency, is_candidate in [(2, True), (100, False), (10_000, False)]:
        token_sets = (
            prefixes.add_frequency_levels(hashes, frequency)
            for hashes in (first, second)
        )
        signatures = (
            prefixes.signatures(tokens, 100, Fraction(4, 5)) for tokens in token_sets
        )
        assert bool(set.intersection(*map(set, signatures))) == is_candidate


def test_hot_shingle_is_distributed_across_all_buckets(spark):
    texts = spark.range(3000).selectExpr(
        "id as doc_id", "binary(if(id % 4 = 0, concat('text ', id), 'hot')) as text"
    )
    with ScratchTables(spark, "test") as scratch:
        stats, _ = compute_fingerprint_stats(texts, partial(shingle_sets, n=5), scratch)
    bucket_sizes = [
        row[1]
        for row in stats.postings(texts).agg(F.sum(F.length("postings"))).collect()
    ]
    assert (
        len(stats.hot) == 1
        and max(bucket_sizes) < 1.5 * sum(bucket_sizes) / stats.buckets
    )


def test_deduplication_keeps_smallest_id_and_all_columns(spark):
    text = "alpha beta gamma delta epsilon zeta"
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (None, text),
        (7, "a"),
        (7, "b"),
        (8, None),
        (9, ""),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "id row count size tokens kind salt component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_values(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (3, text.upper()),
        (7, "b"),
        (8, None),
        (9, ""),
    ]


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
