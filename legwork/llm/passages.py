"""Find and remove long passages that are duplicated across documents.

1. Fingerprint every word n-gram, and use counts to confirm which ones occur in multiple documents.
2. Merge n-grams that always occur consecutively into a *passage*, and extract its text from its first document.
3. Partition the passages into bounded-size shards, and compile each shard into an Aho-Corasick automaton.
4. Scan the documents with the automata to locate every occurrence by exact text match.

Scanning every document against every shard would be quadratic in corpus size. A document is routed only to shards
that share a fingerprint with it, and only the span covering those fingerprints is sent; nothing else could match.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    inline,
    lag,
    lit,
    min_by,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from legwork.functions.columns import alias_columns, coalesce_zero
from legwork.llm.automata import PhraseAutomaton
from legwork.llm.corpus import (
    WHITESPACE,
    ScratchTables,
    deduplicate_by_id,
    temp_column_name,
    to_utf8,
    words,
)
from legwork.llm.postings import (
    FingerprintStats,
    compute_fingerprint_stats,
    unpack_postings,
)
from legwork.llm.ragged import Ragged, runs, hash64
from legwork.operators.lookups import lookup
from legwork.operators.salting import AdaptiveSalter
from legwork.session import get_parallelism

_WINDOWS_PER_HOME = 1024


def window_prints(texts: list[bytes], width: int) -> Ragged:
    return Ragged.of_words(text.split() for text in texts).ngrams(width)


def _find_shared_occurrences(texts: DataFrame, stats: FingerprintStats) -> DataFrame:
    """Return all occurrences of fingerprints that are hot keys or appear in multiple documents.

    ``home`` identifies the text segment where the fingerprint first occurs. Adjacent n-grams usually share
    it, so using it as the shard key keeps passages intact and limits each document's fan-out.
    """

    def filter_shared(postings: pa.Table) -> pa.Table:
        doc_ids, fingerprints, positions = unpack_postings(postings, 2)
        order = np.argsort(fingerprints)
        starts, counts = runs(fingerprints[order])
        is_shared = (
            Ragged(order, counts).sums(
                doc_ids[order] != np.repeat(doc_ids[order[starts]], counts)
            )
            > 0
        )
        order = order[
            np.repeat(
                is_shared | stats.find_hot(fingerprints[order[starts]])[0], counts
            )
        ]
        order = order[
            np.lexsort((positions[order], doc_ids[order], fingerprints[order]))
        ]

        starts, counts = runs(fingerprints[order])
        first_doc_ids = doc_ids[order[starts]]
        first_positions = positions[order[starts]]
        is_hot, hot_indices = stats.find_hot(fingerprints[order[starts]])
        first_doc_ids[is_hot], first_positions[is_hot] = (
            stats.doc_ids[hot_indices],
            stats.positions[hot_indices],
        )
        shard_keys = np.repeat(
            hash64(first_doc_ids).view(np.int64) + first_positions // _WINDOWS_PER_HOME,
            counts,
        )
        return pa.table(
            {
                "print": fingerprints[order],
                "doc_id": doc_ids[order],
                "start": positions[order],
                "home": shard_keys,
            }
        )

    buckets = stats.postings(texts, with_positions=True)
    return buckets.applyInArrow(
        filter_shared, "print long, doc_id long, start long, home long"
    )


def _find_passages(sightings: DataFrame, width: int) -> DataFrame:
    """Return the ``start`` and ``stop`` of each recurring passage in the first document that contains it.

    An n-gram extends the previous one if their occurrences are identical apart from a one-word offset. Each recurring
    n-gram therefore belongs to one passage and appears only within complete occurrences of that passage.
    """
    start = col("start")
    ngrams = sightings.groupBy("print").agg(
        *alias_columns(doc_id=F.min("doc_id"), last_doc_id=F.max("doc_id")),
        *alias_columns(start=min_by(start, "doc_id"), home=F.min("home")),
        bit_xor(xxhash64("doc_id", start)).alias("places"),
        bit_xor(xxhash64("doc_id", start + 1)).alias("next_places"),
    )
    position_window = Window.partitionBy("doc_id", "home").orderBy(start)
    is_adjacent = lag(start).over(position_window) == start - 1
    is_continuation = is_adjacent & (
        lag("next_places").over(position_window) == col("places")
    )
    return (
        ngrams.where("doc_id < last_doc_id")
        .withColumn("begins", when(is_continuation, 0).otherwise(1))
        .withColumn("passage", F.sum("begins").over(position_window))
        .groupBy("doc_id", "home", "passage")
        .agg(F.min(start).alias("start"), (F.max(start) + width).alias("stop"))
        .drop("passage")
    )


def _extract_span_text(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the ``text`` of each span from ``start`` to ``stop``, tokenizing each document only once."""
    span_cols = spans.drop("doc_id").columns
    spans_by_doc = lookup(
        spans.groupBy("doc_id").agg(collect_list(struct(*span_cols)).alias("stretches"))
    )

    def with_text(span):
        span_words = F.slice("words", span["start"] + 1, span["stop"] - span["start"])
        return span.withField("text", array_join(span_words, " ").cast("binary"))

    tokenized = texts.join(spans_by_doc, "doc_id").select(
        "doc_id", "stretches", words("text").alias("words")
    )
    return tokenized.select("doc_id", inline(transform("stretches", with_text)))


def _locate_passages(passages: pa.Table, visits: pa.Table) -> pa.Table:
    automaton = PhraseAutomaton(
        passages["text"].to_pylist(), passages["doc_id"].to_pylist()
    )
    matches = [
        (doc_id, offset + start, offset + stop, first_doc_id)
        for doc_id, offset, text in zip(
            visits["doc_id"].to_pylist(), visits["start"].to_pylist(), visits["text"]
        )
        for start, stop, first_doc_id in automaton.spans(text.as_py())
    ]
    return pa.table(
        list(np.array(matches, np.int64).reshape(-1, 4).T),
        ["doc_id", "start", "stop", "first_doc_id"],
    )


def find_recurring_spans(
    docs: DataFrame,
    *,
    width: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_words: int = 300_000,
) -> DataFrame:
    """Find all spans covered by n-grams of ``width`` words that also occur in another document.

    Returns ``doc_id``, the word offsets ``start`` and ``stop`` (exclusive), and ``first_doc_id``, the smallest id
    containing those n-grams. Spans with different ``first_doc_id`` values may overlap. Each automaton holds about
    ``shard_words`` words, and hot shards are salted and compiled in as many tasks as their load requires.

    Null or short texts produce no spans, nor do passages repeated only within one document. Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the greatest text. A 64-bit fingerprint collision can
    cause a false negative, but never a false positive.
    """
    spark = docs.sparkSession
    length = col("stop") - col("start")
    texts = docs.select(
        *alias_columns(doc_id=col(id_col).cast("long"), text=to_utf8(text_col))
    )
    texts = deduplicate_by_id(texts, "doc_id", "text")

    with ScratchTables(spark, "passages") as scratch:
        stats, _ = compute_fingerprint_stats(
            texts, partial(window_prints, width=width), scratch
        )
        occurrences = scratch.store(_find_shared_occurrences(texts, stats))
        passages = scratch.store(_find_passages(occurrences, width))
        n_shards = max(
            get_parallelism(spark),
            passages.agg(coalesce_zero(F.sum(length))).first()[0] // shard_words,
        )
        shard = pmod(xxhash64("home"), lit(n_shards)).alias("shard")

        probes = occurrences.groupBy("doc_id", shard).agg(
            *alias_columns(start=F.min("start"), stop=F.max("start") + width)
        )
        passage_spans = passages.select(
            "doc_id", shard, "start", "stop", lit(True).alias("is_passage")
        )
        excerpts = scratch.store(
            _extract_span_text(
                texts,
                passage_spans.unionByName(probes.withColumn("is_passage", lit(False))),
            )
        )

        salter = AdaptiveSalter(
            excerpts.where("not is_passage"), "shard", length, 4 * shard_words
        )
        # Both sides of the cogroup come from the same table, so re-alias one to avoid ambiguous column references.
        patterns = salter.copy(excerpts.where("is_passage").toDF(*excerpts.columns))
        salted_probes = salter.deal(excerpts.where("not is_passage"), ["doc_id"])
        cogrouped = patterns.groupBy("shard", "lane").cogroup(
            salted_probes.groupBy("shard", "lane")
        )
        spans = cogrouped.applyInArrow(
            _locate_passages, "doc_id long, start long, stop long, first_doc_id long"
        )
        return ScratchTables(spark, "spans").store(spans)


def remove_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """Remove the words covered by ``spans`` and return the remaining text and the number of words removed.

    Whitespace between adjacent kept words is preserved. A gap becomes a newline if it contained one, otherwise a space.
    """
    is_space = np.isin(np.frombuffer(text, np.uint8), list(WHITESPACE))
    word_starts, word_ends = (
        np.flatnonzero(np.diff(is_space, prepend=True, append=True)).reshape(-1, 2).T
    )
    keep_mask = np.ones(len(word_starts), bool)
    for span in spans:
        keep_mask[span["start"] : span["stop"]] = False
    parts, end = [], 0
    for start, stop in np.flatnonzero(
        np.diff(keep_mask, prepend=False, append=False)
    ).reshape(-1, 2):
        parts.append(b"\n" if b"\n" in text[end : word_starts[start]] else b" ")
        end = word_ends[stop - 1]
        parts.append(text[word_starts[start] : end])
    return b"".join(parts[1:]), int((~keep_mask).sum())


def _remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    cleaned_texts, n_words, n_removed = [], [], []
    for text, spans in zip((text.as_py() for text in texts), span_lists):
        cleaned_text, removed_count = (
            remove_spans(text, spans.as_py()) if spans.is_valid else (None, 0)
        )
        cleaned_texts.append(cleaned_text)
        n_words.append(len(text.split()))
        n_removed.append(removed_count)
    columns = [
        pa.array(cleaned_texts, pa.binary()),
        pa.array(n_words, pa.int64()),
        pa.array(n_removed, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def remove_recurring_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **kwargs
) -> DataFrame:
    """Remove words covered by n-grams that also occur in the original text of a document with a smaller id.

    Returns the rows with the cleaned text, the original word count ``n_words``, and ``n_removed``. Texts with nothing
    to remove, including nulls, are unchanged; fully removed texts become empty. Rows with a null id pass through, and
    the rest are deduplicated by id. ``kwargs`` are passed to :func:`find_recurring_spans`.
    """
    spans_col = temp_column_name()
    result_col = temp_column_name()
    duplicates = find_recurring_spans(
        docs, id_col=id_col, text_col=text_col, **kwargs
    ).where("first_doc_id < doc_id")
    span_list = collect_list(struct("start", "stop")).alias(spans_col)
    spans_by_doc = duplicates.groupBy(col("doc_id").alias(id_col)).agg(span_list)
    docs_with_spans = deduplicate_by_id(docs, id_col, text_col).join(
        lookup(spans_by_doc), id_col, "left"
    )
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, "text binary, n_words long, n_removed long"
    ).asNondeterministic()
    output_columns = {
        text_col: coalesce(col(result_col)["text"].cast("string"), col(text_col)),
        "n_words": col(result_col)["n_words"],
        "n_removed": col(result_col)["n_removed"],
    }
    return (
        docs.where(col(id_col).isNull())
        .unionByName(docs_with_spans, allowMissingColumns=True)
        .withColumn(result_col, remove_spans_udf(to_utf8(text_col), spans_col))
        .withColumns(output_columns)
        .drop(spans_col, result_col)
    )
