"""Test the five pipeline stages on synthetic cases, and the jobs on the sample tables."""

import random
import re
from html import unescape

import pytest

import corpus_pipeline
from legwork.llm import bpe, extraction, queries
from legwork.storage import store
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.llm.test_quality import generate_labelled_texts
from tests.support import read_table_rows, collect_sorted_values


@pytest.fixture(scope="module")
def labelled_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("labelled")
    rows = generate_labelled_texts(1, 160)
    documents(spark, [row[:2] for row in rows]).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(
        [row[::2] for row in rows], ["doc_id", "quality"]
    ).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_remove_bad_content_and_preserve_clean_documents(spark, labelled_dir):
    rng = random.Random(9)
    first, second, unique_text, null_id_text = (
        " ".join(prose(rng, count)) for count in (200, 60, 80, 30)
    )
    rows = [
        (1, first),
        (2, second),
        (2, second),
        (3, first + " edited"),
        (4, f"{unique_text}\n{second}"),
    ]
    rows += [
        (5, " | ".join(prose(rng, 40))),
        (6, " ".join(first.split()[:70])),
        (None, null_id_text),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 100)]),
        "kept others n_words n_removed epoch",
    )
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = results[name] = store(stage(spark, docs, labelled_dir))

    assert collect_sorted_values(results["quality"], "doc_id") == [
        (None,),
        (1,),
        (2,),
        (2,),
        (3,),
        (4,),
        (6,),
    ]
    assert collect_sorted_values(results["near_duplicates"], "doc_id") == [
        (None,),
        (1,),
        (2,),
        (4,),
        (6,),
    ]
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in [
            (None, null_id_text),
            (1, first),
            (2, second),
            (4, unique_text),
        ]
    ]
    assert (
        collect_sorted_values(
            results["recurring_passages"], "doc_id", "text", "n_chars"
        )
        == expected
    )
    mixture = collect_sorted_values(results["mixture"], "doc_id", "text", "n_chars")
    assert (
        set(mixture) <= set(expected)
        and sum(len(text.split()) for _, text, _ in mixture) >= 0.9 * 370
    )
    assert (
        collect_sorted_values(
            bpe.decode(results["tokens"], queries.load_vocabulary()),
            "doc_id",
            "text",
            "n_chars",
        )
        == mixture
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "token_ids", "n_tokens")
        .collect()
        == []
    )


def test_resumes_from_failed_stage(spark, labelled_dir, tmp_path, monkeypatch):
    stage_calls = []

    def filter_even_ids(spark, docs, _):
        stage_calls.append("even")
        return docs.where("doc_id % 2 = 0")

    def fail_once_then_filter(spark, docs, _):
        stage_calls.append("few")
        return docs.where(
            "doc_id < 5"
            if stage_calls.count("few") > 1
            else "assert_true(doc_id < 0, 'stopped') is null"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("few", fail_once_then_filter)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.resume(spark, labelled_dir, str(tmp_path))
    for _ in range(2):
        assert collect_sorted_values(
            corpus_pipeline.resume(spark, labelled_dir, str(tmp_path)), "doc_id"
        ) == [(0,), (2,), (4,)]
    assert stage_calls == ["even", "few", "few"]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = queries.predicted_languages(spark, sample_dir).where("held_out")
    pairs = collect_sorted_values(
        predictions.join(queries.read(spark, sample_dir, "documents"), "doc_id"),
        "lang_pred",
        "lang",
    )
    assert (
        sum(predicted == expected for predicted, expected in pairs)
        >= 0.97 * len(pairs)
        > 250
    )


def test_extractor_trained_on_markup_labels_recovers_article_text(spark, sample_dir):
    pages = queries.read(spark, sample_dir, "pages")
    model = extraction.train_extractor(
        extraction.label_by_markup(pages.where("page_id % 2 = 0"))
    )
    actual = dict(
        collect_sorted_values(
            extraction.extract_main_text(pages, model), "page_id", "text"
        )
    )
    for page in read_table_rows(sample_dir, "pages"):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        assert actual[page["page_id"]].split("\n") == [
            " ".join(unescape(node).split()) for node in text_nodes if node.strip()
        ]
