"""Tests for language identification on held-out texts in synthetic languages."""

import random

import numpy as np
import pytest

from legwork.llm.language import identify_language, train_language_model
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import collect_sorted_values


def generate_texts_by_language(
    seed: int, n_words: int, **counts: int
) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    langs = [lang for lang, count in counts.items() for _ in range(count)]
    return [
        (n, " ".join(prose(rng, n_words, lang)), lang) for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train on imbalanced data: one language has 98% of the rows, far exceeding the sample size."""
    rows = (
        generate_texts_by_language(1, 80, en=5000, de=50, fi=50)
        + [(None, "no id", "en"), (1, None, "de"), (2, "123", "xx")] * 2
    )
    docs = add_conflicting_columns(
        documents(spark, [*rows, (3, "no language", None)]), "id place population"
    )
    return train_language_model(docs, max_rows=300, steps=4000)


def test_identifies_language_of_held_out_texts(spark, model):
    rows = generate_texts_by_language(2, 12, en=100, de=100, fi=100)
    mislabelled_df = documents(spark, [(n, text.upper(), "xx") for n, text, _ in rows])
    result_df = identify_language(
        add_conflicting_columns(mislabelled_df, "score"), model
    )
    assert collect_sorted_values(result_df, "doc_id", "lang_pred", "rejected") == [
        (n, lang, False) for n, _, lang in rows
    ]
    assert model.languages == ["de", "en", "fi"]


def test_single_word_scores_are_calibrated(model):
    rows = generate_texts_by_language(3, 1, en=500, de=500, fi=500)
    predictions = model.predict([text.encode() for _, text, _ in rows])
    is_correct = np.array(predictions["lang_pred"]) == [lang for *_, lang in rows]
    assert predictions["score"].mean() == pytest.approx(is_correct.mean(), abs=0.03)
    assert is_correct[~predictions["rejected"]].mean() >= 0.98


def test_rejects_unknown_script(model):
    assert model.predict(
        ["Это предложение написано по-русски".encode(), "これは日本語です".encode()]
    )["rejected"].all()


def test_prediction_uses_full_text(model):
    rng = random.Random(4)
    text = " ".join(prose(rng, 5000, "en") + prose(rng, 20_000, "fi"))
    assert model.predict([text.encode()])["lang_pred"].to_pylist() == ["fi"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_language(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2), model
    ).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
        assert row.score == model.predict([(row.text or "").encode()])["score"][0] <= 1


def test_handles_empty_training_set(spark):
    untrained_model = train_language_model(documents(spark, []))
    result_df = identify_language(documents(spark, [(1, "some text")]), untrained_model)
    assert collect_sorted_values(result_df, "lang_pred", "score", "rejected") == [
        ("und", 0.0, True)
    ]
    assert identify_language(documents(spark, []), untrained_model).collect() == []
