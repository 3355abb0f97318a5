"""Tests for persisting models and tables between runs."""

import random

import pytest

from legwork.llm import queries
from legwork.llm.language import LanguageModel
from legwork.llm.saved import load_or_compute, load_model
from tests.llm.samples import documents, prose
from tests.llm.test_quality import generate_labelled_texts
from tests.support import collect_sorted_values


def tables(data_dir, **dfs_by_name) -> str:
    for name, df in dfs_by_name.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_saved_quality_model_scores_unlabelled_documents(spark, tmp_path):
    rows = generate_labelled_texts(1, 80)
    model_dir = str(tmp_path / "model")
    docs = documents(spark, [row[:2] for row in rows])
    labels = spark.createDataFrame([row[::2] for row in rows], ["doc_id", "quality"])
    first_run_df = queries.quality_verdicts(
        spark, tables(tmp_path / "first", documents=docs, labels=labels), model_dir
    )
    second_run_df = queries.quality_verdicts(
        spark, tables(tmp_path / "later", documents=docs), model_dir
    )
    assert (
        second_run_df.collect()
        == first_run_df.collect()
        == queries.quality_verdicts(spark, str(tmp_path / "first")).collect()
    )
    with pytest.raises(ValueError, match="no LanguageModel"):
        load_model(spark, LanguageModel, model_dir)


def test_saved_language_model_classifies_unlabelled_documents(spark, tmp_path):
    rng = random.Random(1)
    model_dir = str(tmp_path / "model")
    rows = [
        (n, " ".join(prose(rng, 30, lang)), lang)
        for n, lang in enumerate(["en", "de", "fi"] * 60)
    ]
    queries.predicted_languages(
        spark, tables(tmp_path / "first", documents=documents(spark, rows)), model_dir
    )
    inference_dir = tables(
        tmp_path / "later", documents=documents(spark, [row[:2] for row in rows])
    )
    result_df = queries.predicted_languages(spark, inference_dir, model_dir)
    assert collect_sorted_values(result_df, "doc_id", "lang_pred") == [
        row[::2] for row in rows
    ]


def test_saved_extractor_handles_pages_without_article_markup(spark, tmp_path):
    rng = random.Random(2)
    model_dir = str(tmp_path / "model")
    schema = "page_id long, url string, html string"
    menu = '<nav><a href="/">Home</a></nav>'
    texts = [" ".join(prose(rng, 40)) + "." for _ in range(20)]
    rows = [
        (n, None, f"{menu}<article><p>{text}</p></article>")
        for n, text in enumerate(texts)
    ]
    training_dir = tables(tmp_path / "first", pages=spark.createDataFrame(rows, schema))
    inference_dir = tables(
        tmp_path / "later",
        pages=spark.createDataFrame([(1, None, menu), (2, None, None)], schema),
    )
    assert collect_sorted_values(
        queries.main_texts(spark, training_dir, model_dir), "page_id", "text"
    ) == list(enumerate(texts))
    assert (
        collect_sorted_values(
            queries.main_texts(spark, inference_dir, model_dir), "text", "n_chars"
        )
        == [("", 0)] * 2
    )


def test_recomputes_table_only_when_input_changes(spark, tmp_path):
    source_path = str(tmp_path / "source")
    compute_calls = []

    def get_total() -> int:
        source_df = spark.read.parquet(source_path)

        def compute():
            compute_calls.append(True)
            return source_df.selectExpr("sum(_metadata) as total")

        return (
            load_or_compute(str(tmp_path / "total"), [source_df], compute).first().total
        )

    spark.range(4).toDF("_metadata").write.parquet(source_path)
    assert (get_total(), get_total(), len(compute_calls)) == (6, 6, 1)
    spark.range(4, 5).toDF("_metadata").write.parquet(source_path, "append")
    assert (get_total(), len(compute_calls)) == (10, 2)
