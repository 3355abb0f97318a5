"""Tests for passage deduplication against brute force."""

import random

import numpy as np
import pytest

from legwork.llm import passages
from legwork.llm.automata import PhraseAutomaton
from legwork.llm.ragged import Ragged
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


def assert_matches_brute_force(spark, all_texts: list, width: int, **search_options):
    texts = dict(
        zip(
            random.Random(0).sample(range(-(10**15), 10**15), len(all_texts)), all_texts
        )
    )
    result_rows = passages.remove_recurring_passages(
        documents(spark, texts.items()), width=width, **search_options
    ).collect()
    expected_words = brute_force.deduplicate_passages(texts, width)
    assert {
        row.doc_id: brute_force.words(row.text) for row in result_rows
    } == expected_words
    for row in result_rows:
        assert (
            row.n_words
            == len(brute_force.words(texts[row.doc_id]))
            == row.n_removed + len(expected_words[row.doc_id])
        )
        assert row.n_removed or row.text == texts[row.doc_id]


def test_deduplicates_passages_with_varied_lengths_and_skew(spark):
    rng = random.Random(2)
    shared = [prose(rng, length) for length in (49, 50, 51, 120, 3000)]
    word_lists = [
        prose(rng, rng.randint(0, 60)) + passage + prose(rng, rng.randint(0, 60))
        for passage in shared * 3
    ]
    word_lists += [edited(rng, shared[-1], 25) for _ in range(4)] + [
        shared[3][10:90] + shared[1],
        prose(rng, 70) * 2,
    ]
    hot_passage = prose(rng, 55)
    word_lists += [prose(rng, 2) + hot_passage[rng.randint(0, 3) :] for _ in range(600)]
    with settings(spark, NO_BROADCAST):
        assert_matches_brute_force(
            spark,
            EDGE_CASE_TEXTS * 2 + [" ".join(words) for words in word_lists],
            50,
            shard_words=1000,
        )


def test_hot_passage_yields_one_span_per_document(spark):
    rng = random.Random(5)
    hot_passage = " ".join(prose(rng, 120))
    ids = rng.sample(range(10**6), 1500)
    spans = passages.find_recurring_spans(
        documents(spark, [(doc_id, f"own{doc_id} {hot_passage}") for doc_id in ids])
    )
    assert collect_sorted_values(spans, *spans.columns) == [
        (doc_id, 1, 121, min(ids)) for doc_id in sorted(ids)
    ]


def test_deduplicates_overlapping_passages_with_small_vocabulary(spark):
    rng = random.Random(3)
    assert_matches_brute_force(
        spark,
        [" ".join(rng.choices("aAb", k=rng.randint(0, 60))) for _ in range(80)],
        7,
    )


def test_fingerprint_collisions_cause_no_false_removals(spark, monkeypatch):
    def make_colliding_fingerprints(texts: list[bytes], width: int) -> Ragged:
        return Ragged.of(
            [np.zeros(len(text.split()) - width + 1, np.uint64) for text in texts]
        )

    monkeypatch.setattr(passages, "window_prints", make_colliding_fingerprints)
    spans = passages.find_recurring_spans(
        documents(spark, [(1, "a b c d"), (2, "e f g h")]), width=3
    )
    assert spans.where("first_doc_id < doc_id").collect() == []


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x  y\na b c z"),
        (3, "a b c"),
        (4, None),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "start stop words shard n_removed"
    )
    deduplicated_df = passages.remove_recurring_passages(docs, width=3)
    assert deduplicated_df.columns == [*docs.columns, "n_words"]
    assert collect_sorted_values(deduplicated_df, "doc_id", "text", "n_removed") == [
        (None, "a b c", 0),
        (1, "a b c", 0),
        (2, "x  y\nz", 3),
        (3, "", 3),
        (4, None, 0),
    ]


def test_handles_empty_input(spark):
    assert passages.remove_recurring_passages(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "text, spans",
    [
        (b"a b a b a x a b", [(0, 4, 1), (6, 8, 1)]),
        (b"ab b c a\tb c d", [(3, 5, 1), (4, 7, 2)]),
        (b"b a c", []),
    ],
)
def test_automaton_matches_whole_words(text, spans):
    assert sorted(PhraseAutomaton([b"a b", b"b c d"], [1, 2]).spans(text)) == spans
