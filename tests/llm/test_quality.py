"""Tests for quality metrics against brute force and for the quality classifier on held-out texts."""

import random

import numpy as np
import pytest

from legwork.llm.quality import score_quality, train_quality_model
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import collect_sorted_values

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_labelled_texts(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Generate labelled prose and three synthetic low-quality variants that pass the heuristic filters."""
    rng = random.Random(seed)
    formatters = [" ".join] * 5 + [
        " | ".join,
        "$$$ ".join,
        lambda words: "!! ".join(words).upper(),
    ]
    return [
        (n, formatters[n % 8](prose(rng, rng.randint(15, 90))), int(n % 8 < 5))
        for n in range(count)
    ]


def train_model(spark, rows):
    labels = spark.createDataFrame(
        [(doc_id, label) for doc_id, _, label in rows], "doc_id long, quality int"
    )
    return train_quality_model(
        add_conflicting_columns(
            documents(spark, [row[:2] for row in rows]), "id label place"
        ),
        labels,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (1000, None, 1),
        (1001, "", 0),
        (1002, "no verdict " * 9, None),
        (None, "no id", 1),
        (1003, "other", 7),
    ]
    return train_model(spark, generate_labelled_texts(1, 240) + edge_case_rows * 2)


def test_metrics_match_brute_force(spark, model):
    rng = random.Random(4)
    distinct_words = [f"w{n}" for n in range(45)]
    boundary_cases = [
        distinct_words[:9],
        distinct_words[:10],
        distinct_words + distinct_words[:5],
        distinct_words[:44] + distinct_words[:5],
    ]
    texts = EDGE_CASE_TEXTS * 2 + [" ".join(words) for words in boundary_cases]
    texts += [
        "".join(rng.choices(["a ", "b ", "é\n", "\n", "< "], k=rng.randint(0, 80)))
        for _ in range(200)
    ]
    scored_df = score_quality(
        add_conflicting_columns(documents(spark, enumerate(texts)), "kept n_words"),
        model,
    )
    expected = [
        (n, *brute_force.compute_quality_metrics(text)) for n, text in enumerate(texts)
    ]
    assert collect_sorted_values(scored_df, "doc_id", *METRIC_COLUMNS) == expected
    assert (
        scored_df.where("kept != (not base_failed and quality_score >= 0.5)").count()
        == 0
    )


def test_classifies_held_out_texts_correctly(spark, model):
    rows = generate_labelled_texts(2, 400)
    scored_df = score_quality(documents(spark, [row[:2] for row in rows]), model)
    assert collect_sorted_values(scored_df, "doc_id", "kept") == [
        (doc_id, bool(label)) for doc_id, _, label in rows
    ]


def test_scores_are_calibrated_with_20_percent_label_noise(spark):
    rng = random.Random(5)
    noisy_model = train_model(
        spark,
        [
            (n, text, label ^ (rng.random() < 0.2))
            for n, text, label in generate_labelled_texts(3, 1200)
        ],
    )
    rows = generate_labelled_texts(4, 400)
    scored_df = score_quality(documents(spark, [row[:2] for row in rows]), noisy_model)
    scores = np.array(
        [
            score
            for _, score in collect_sorted_values(scored_df, "doc_id", "quality_score")
        ]
    )
    expected_scores = np.array([0.8 if label else 0.2 for *_, label in rows])
    for mask in (scores >= 0.5, scores < 0.5):
        assert scores[mask].mean() == pytest.approx(
            expected_scores[mask].mean(), abs=0.08
        )


def test_falls_back_to_heuristic_filters_without_labels(spark):
    untrained_model = train_model(spark, [])
    scored_df = score_quality(
        documents(spark, [(1, "a b c d e f g h i j"), (2, "a b c")]), untrained_model
    )
    assert collect_sorted_values(scored_df, "doc_id", "kept", "quality_score") == [
        (1, True, 0.5),
        (2, False, 0.5),
    ]
    assert score_quality(documents(spark, []), untrained_model).collect() == []
