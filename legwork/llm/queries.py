"""Queries that run each operator on a directory of tables with production settings and return a row-level report.

Large outputs are summarised by size and digest, which is enough to audit a run or compare two. Jobs that train a model
take a ``model_dir``: the first run saves the model there, and later runs load it, so they need no labels.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    when,
)

from legwork.functions.columns import alias_columns
from legwork.llm import (
    bpe,
    extraction,
    jaccard,
    language,
    mixing,
    neighbours,
    passages,
    quality,
    sharding,
    warc,
)
from legwork.llm.chain_crf import ChainCrf
from legwork.llm.corpus import to_utf8, words
from legwork.llm.fitting import sample_by_hash
from legwork.llm.saved import load_or_train
from legwork.storage import WorkFolder, glob_literal, resolve_output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"

# Default mixture. Unlisted sources fall into the web domain, and sources within a language are weighted equally.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3", "src4"],
    "news": ["src5", "src6", "src7", "src8", "src9"],
}
DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.25, "books": 0.25}
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}
OTHER_LANGUAGE_WEIGHT = 0.05
BUDGET_SHARE, MAX_EPOCHS = 0.9, 2.0


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(glob_literal(f"{data_dir}/{table_name}.parquet"))


def build_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    return quality.train_quality_model(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production tokenizer from ``tokenizer_dir``, or else from the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def default_mixture(docs: DataFrame) -> mixing.Mixture:
    domain_cases = (
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = [
        mixing.Level(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
        mixing.Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        mixing.Level("source"),
    ]
    return mixing.sample_mixture(
        docs, levels, budget_share=BUDGET_SHARE, max_epochs=MAX_EPOCHS
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count, connected component and link count at Jaccard threshold 0.8."""
    return jaccard.jaccard_join(read(spark, data_dir, "documents"), count_links=True)


def near_duplicate_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and the number of other documents it is linked to."""
    return near_duplicate_components(spark, data_dir)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back and verify each record and return its metadata."""
    archive_dir = resolve_output_folder(spark, output_dir, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_texts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    max_pages: int = 2000,
) -> DataFrame:
    """Extract each page's main text with a model trained on the article markup of ``max_pages`` sampled pages."""
    pages = read(spark, data_dir, "pages")

    def train() -> ChainCrf:
        labelled_df = extraction.label_by_markup(
            sample_by_hash(pages.select("page_id", "html"), "page_id", max_pages)
        )
        with WorkFolder(spark, "labelled-pages") as work_folder:
            return extraction.train_extractor(
                work_folder.store(labelled_df), max_pages=max_pages
            )

    extracted_df = extraction.extract_main_text(
        pages, load_or_train(spark, ChainCrf, model_dir, train)
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each document's metrics and whether it passes the heuristics and the model trained on ``labels``."""
    model = load_or_train(
        spark,
        quality.QualityModel,
        model_dir,
        lambda: build_quality_model(spark, data_dir),
    )
    scored_df = quality.score_quality(read(spark, data_dir, "documents"), model)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, return the top 20 other embeddings by inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings), embeddings.where("vec_id % 20 = 0"), k=20
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the default mixture and return one row per document for each epoch in which it is selected."""
    sampled_df = default_mixture(read(spark, data_dir, "documents")).rows
    n_tokens = size(words("text")).cast("long").alias("n_tokens")
    return sampled_df.select("doc_id", "lang", "source", "epoch", "draw", n_tokens)


def curve_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to eight equal-count shards clustered by language, source and length; return the assignments."""
    sharded_df = sharding.assign_shards(
        read(spark, data_dir, "documents"), ["lang", "source", "n_chars"], shards=8
    )
    return sharding.write_shards(
        sharded_df, resolve_output_folder(spark, output_dir, "shards")
    ).select(
        "doc_id",
        *alias_columns(
            size=sharding.text_size(),
            text_crc32=crc32(to_utf8("text")),
            law=lit("rows"),
        ),
        *alias_columns(
            shard="shard",
            slot="slot",
            grown_shard=lit(None).cast("int"),
            curve_index="curve_index",
            run="run",
        ),
    )


def recurring_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return removed word counts and digests of the remainder."""
    deduplicated_df = passages.remove_recurring_passages(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    kept_sha256 = sha2(array_join(words("text"), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def predicted_languages(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A third of the documents, flagged ``held_out``, are excluded from training."""
    docs = read(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    train_df = docs.where(~is_held_out)
    model = load_or_train(
        spark,
        language.LanguageModel,
        model_dir,
        lambda: language.train_language_model(train_df),
    )
    predictions_df = language.identify_language(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the token ids and decoded text."""
    tokenizer = load_vocabulary(tokenizer_dir)
    encoded_df = bpe.encode(read(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "token_ids"
    )
    return bpe.decode(encoded_df, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )
