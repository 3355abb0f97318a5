"""Five-stage pipeline that turns raw documents into a tokenised training mixture.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but the last
preserve their input columns. Every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from legwork import cli
from legwork.llm import bpe, jaccard, passages, quality, queries
from legwork.llm.saved import load_or_compute
from legwork.storage import WorkFolder, resolve_output_folder


def _pack_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's input columns and pack the rest into a struct so its output cannot overwrite them."""
    passthrough_cols = (f"`{name}`" for name in docs.columns if name not in input_cols)
    return docs.select(*input_cols, struct(*passthrough_cols).alias("others"))


def _unpack_passthrough_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    passthrough_cols = rows.schema["others"].dataType.names
    return rows.select(
        *(
            col("others")[name].alias(name) if name in passthrough_cols else name
            for name in docs.columns
        )
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or model, including those with null or empty text."""
    scored_df = quality.score_quality(
        _pack_passthrough_columns(docs, "text"),
        queries.build_quality_model(spark, sf_dir),
    )
    return _unpack_passthrough_columns(scored_df.where("kept"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest ID in each near-duplicate cluster. Rows with a null ID are retained."""
    return jaccard.drop_near_duplicates(docs)


def remove_recurring_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document and update ``n_chars``. Drop documents that lose every word."""
    trimmed_df = passages.remove_recurring_passages(
        _pack_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return _unpack_passthrough_columns(
        trimmed_df.where("n_removed = 0 or n_removed < n_words").withColumn(
            "n_chars", n_chars
        ),
        docs,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the default mixture. A document appears once per epoch that selects it, and never if it has no words."""
    return _unpack_passthrough_columns(
        queries.default_mixture(
            _pack_passthrough_columns(docs, "doc_id", "text", "lang", "source")
        ).rows,
        docs,
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text yields no tokens; duplicate rows are kept."""
    encoded_df = bpe.encode(docs, queries.load_vocabulary())
    return encoded_df.drop("text").withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("recurring_passages", remove_recurring_passages),
    ("mixture", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output as Parquet in shared storage for the next stage."""
    docs = queries.read(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = WorkFolder(spark, name)
        docs = folder.store(stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def resume(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages, checkpointing each output in ``output_dir`` so an interrupted run can resume.

    A stage is recomputed when its input changes (``documents`` and ``labels`` for the first stage). Changes to the
    code or the tokenizer are not detected; use a new output directory after changing either.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus")
    inputs = [queries.read(spark, sf_dir, name) for name in ("documents", "labels")]
    for name, stage in STAGES:
        inputs = [
            load_or_compute(
                f"{folder}/{name}", inputs, partial(stage, spark, inputs[0], sf_dir)
            )
        ]
    return inputs[0]


if __name__ == "__main__":
    cli.main(
        None,
        cli.build_jobs_parser(
            {"run": run, "resume": resume},
            "corpus_pipeline",
            "From raw documents to tokens.",
        ),
    )
