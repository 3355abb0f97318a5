"""Exact Jaccard similarity join on sets of word n-grams, and near-duplicate removal based on it.

1. Count each shingle's document frequency and prune documents with too few shared shingles to match any other.
2. Deduplicate documents with the same set size and shared shingles (keyed by ``kind``), so each set is joined once.
3. Index each distinct set by its token-combination prefix (:mod:`legwork.llm.prefixes`).
4. Group similar sets (keyed by ``family``) and split each group into bounded blocks. Two blocks that share a signature
   form a *tile*, which one task verifies. It emits one row per matched set, so document pairs are never materialised.
5. Compute the connected components of the resulting edges.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from legwork.functions.columns import (
    alias_columns,
    coalesce_zero,
    named_struct,
    integer_divide,
)
from legwork.llm import prefixes
from legwork.llm.corpus import ScratchTables, slice_by_bytes, deduplicate_by_id, to_utf8
from legwork.llm.overlaps import VERIFIED_SCHEMA, verify_tile
from legwork.llm.postings import (
    PACKED_SCHEMA,
    FingerprintStats,
    hash_to_bucket,
    pack_postings,
    compute_fingerprint_stats,
    unpack_postings,
)
from legwork.llm.ragged import Ragged, runs
from legwork.network.stars import connected_components
from legwork.operators.lookups import MeasuredCheckpoint, lookup, measure
from legwork.operators.salting import salt, with_group_aggregates
from legwork.session import get_parallelism

_TOKENS_PER_BLOCK_ROW = 512
_MIN_RESOLVED_FRACTION = 1 / 16


def shingle_sets(texts: list[bytes], n: int) -> Ragged:
    """Return the distinct hashes of each text's lower-cased ``n``-word shingles. A shorter text yields one shingle."""
    word_lists = (text.lower().split() for text in texts)
    shingles = Ragged.of_words(
        words and words + [b""] * (n - len(words)) for words in word_lists
    ).ngrams(n)
    shingles = shingles.buckets(prefixes.HASH_BITS)
    for row in shingles.rows():
        row.sort()
    return shingles.where(
        (np.diff(shingles.values, prepend=0) != 0) | (shingles.positions() == 0)
    )


def _build_shared_shingle_sets(
    texts: DataFrame, stats: FingerprintStats, sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return documents with enough shared shingles to match, with those shingles as ``tokens``, rarest first."""

    def find_shared_tokens(postings: pa.Table) -> pa.Table:
        doc_ids, hashes = unpack_postings(postings, 1)
        unique_hashes, inverse, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_hot, hot_indices = stats.find_hot(unique_hashes)
        frequencies[is_hot] = stats.counts[hot_indices]
        is_shared = frequencies[inverse] > 1
        doc_ids = doc_ids[is_shared]
        tokens = prefixes.add_frequency_levels(unique_hashes, frequencies)[
            inverse[is_shared]
        ]
        return pack_postings(hash_to_bucket(doc_ids, stats.buckets), doc_ids, tokens)

    def pack_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            yield from pack_postings(
                hash_to_bucket(doc_ids, stats.buckets),
                doc_ids,
                batch["size"].to_numpy(),
            ).to_batches()

    def build_token_sets(shared_postings: pa.Table, packed_sizes: pa.Table) -> pa.Table:
        doc_ids, tokens = unpack_postings(shared_postings, 1)
        size_by_id = dict(unpack_postings(packed_sizes, 1).T.tolist())
        order = np.argsort(doc_ids)
        starts, lengths = runs(doc_ids[order])
        records = []
        for doc_id, shared_tokens in zip(
            doc_ids[order[starts]].tolist(), Ragged(tokens[order], lengths).rows()
        ):
            if len(shared_tokens) >= threshold * (size := size_by_id[doc_id]):
                token_bytes = np.sort(shared_tokens).tobytes()
                set_hash = xxhash.xxh3_128_digest(token_bytes, seed=size)
                records.append(
                    {
                        "doc_id": doc_id,
                        "size": size,
                        "tokens": token_bytes,
                        "kind": set_hash,
                    }
                )
        fields = {
            "doc_id": pa.int64(),
            "size": pa.int64(),
            "tokens": pa.binary(),
            "kind": pa.binary(),
        }
        return pa.Table.from_pylist(records, pa.schema(fields))

    shared_postings = stats.postings(texts).applyInArrow(
        find_shared_tokens, PACKED_SCHEMA
    )
    by_document = stats.by_bucket(shared_postings).cogroup(
        stats.by_bucket(sizes.mapInArrow(pack_sizes, PACKED_SCHEMA))
    )
    return by_document.applyInArrow(
        build_token_sets, "doc_id long, size long, tokens binary, kind binary"
    )


def _deduplicate_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per distinct set, with its smallest document id, signatures and group key."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["tokens"], 4 << 20):
                tokens = [
                    np.frombuffer(token_bytes.as_buffer(), np.int64)
                    for token_bytes in batch["tokens"][batch_slice]
                ]
                tokens_and_sizes = list(
                    zip(tokens, batch["size"][batch_slice].to_pylist())
                )
                signatures = Ragged.of(
                    [prefixes.signatures(*pair, threshold) for pair in tokens_and_sizes]
                ).to_arrow()
                group_keys = pa.array(
                    [prefixes.family(*pair, threshold) for pair in tokens_and_sizes]
                )
                yield batch[batch_slice].append_column(
                    "signatures", signatures
                ).append_column("family", group_keys)

    distinct_sets = sets.groupBy("kind").agg(
        *alias_columns(
            doc_id=F.min("doc_id"),
            copies=count("*"),
            size=first("size"),
            tokens=first("tokens"),
        ),
        collect_set("salt").alias("salts"),
    )
    fields = "kind binary, doc_id long, copies long, size long, tokens binary, salts array<int>"
    with_signatures = distinct_sets.mapInArrow(
        add_signatures, f"{fields}, signatures array<long>, family long"
    )
    return with_signatures.withColumn(
        "family", named_struct(key="family", is_settled=lit(False))
    )


def _find_oversized_groups(
    distinct_sets: DataFrame, block_rows: int
) -> MeasuredCheckpoint:
    """Return the groups that need multiple blocks, with the count in ``blocks``. A large set counts as several rows."""
    weighted_rows = (
        F.sum(greatest(col("size"), lit(_TOKENS_PER_BLOCK_ROW))) / _TOKENS_PER_BLOCK_ROW
    )
    return measure(
        distinct_sets.groupBy("family")
        .agg(ceil(weighted_rows / block_rows).alias("blocks"))
        .where("blocks > 1")
    )


def _assign_blocks(
    distinct_sets: DataFrame, oversized_groups: MeasuredCheckpoint, how: str
) -> DataFrame:
    block = coalesce_zero(pmod(xxhash64("doc_id"), "blocks"))
    return distinct_sets.join(oversized_groups.lookup, "family", how).withColumn(
        "block", block
    )


def _find_candidate_group_pairs(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return group pairs that share a signature and pass the size filter, with the block range on each side."""
    bounds = named_struct(
        first=F.min("block"),
        last=F.max("block"),
        least=F.min("size"),
        most=F.max("size"),
        n=count("*"),
    )
    entries = blocks.select(
        explode("signatures").alias("signature"), "family", "block", "size"
    )
    index = entries.groupBy("signature", "family").agg(bounds.alias("extent"))
    left = col("left")
    right = col("right")
    left_bounds = col("a")
    right_bounds = col("b")
    return (
        index.toDF("signature", "left", "a")
        .join(index.toDF("signature", "right", "b"), "signature")
        .where(
            (left < right)
            | (left == right) & (left_bounds["n"] > 1) & ~left["is_settled"]
        )
        .where(
            least(left_bounds["most"], right_bounds["most"]) * threshold.denominator
            >= greatest(left_bounds["least"], right_bounds["least"])
            * threshold.numerator
        )
        .groupBy(left, right)
        .agg(
            sequence(F.min(left_bounds["first"]), F.max(left_bounds["last"])).alias(
                "left_block"
            ),
            sequence(F.min(right_bounds["first"]), F.max(right_bounds["last"])).alias(
                "right_block"
            ),
        )
    )


def _build_all_tiles(group_pairs: DataFrame) -> DataFrame:
    right_bounds = alias_columns(
        right_first=array_min("right_block"), right_last=array_max("right_block")
    )
    return (
        group_pairs.select("left", "right", "left_block", *right_bounds)
        .withColumn("left_block", explode("left_block"))
        .repartition(
            get_parallelism(group_pairs.sparkSession), "left", "left_block", "right"
        )
        .withColumn("right_block", explode(sequence("right_first", "right_last")))
        .where(
            (col("left") != col("right")) | (col("left_block") <= col("right_block"))
        )
    )


def _build_spanning_tiles(group_pairs: DataFrame) -> DataFrame:
    """Build the fewest tiles that can connect the blocks: a binary tree within a group, one tile between two groups."""
    is_same_group = col("left") == col("right")
    left_blocks = when(is_same_group, col("left_block")).otherwise(
        F.slice("left_block", 1, 1)
    )
    right_block = when(is_same_group, integer_divide("left_block", 2)).otherwise(
        col("right_block")
    )
    return (
        group_pairs.withColumn("right_block", array_min("right_block"))
        .withColumn("left_block", explode(left_blocks))
        .withColumn("right_block", right_block)
    )


def _verify_tiles(
    blocks: DataFrame, tiles: DataFrame, threshold: Fraction
) -> DataFrame:
    def verify(tile: pa.Table) -> pa.Table:
        return verify_tile(tile, threshold)

    def build_block_ref(group_col: str, side: str):
        return named_struct(
            family=group_col, block=f"{group_col}_block", side=lit(side)
        )

    tile_keys = ["left", "left_block", "right", "right_block"]
    is_diagonal = (col("left") == col("right")) & (
        col("left_block") == col("right_block")
    )
    block_pair = array(
        build_block_ref("left", "left"), build_block_ref("right", "right")
    )
    tile_blocks = tiles.select(
        *tile_keys,
        inline(
            when(is_diagonal, array(build_block_ref("left", "both"))).otherwise(
                block_pair
            )
        ),
    )
    tile_rows = tile_blocks.join(blocks, ["family", "block"]).select(
        *tile_keys, "side", "doc_id", "size", "copies", "tokens"
    )
    # Tiles are expensive to verify relative to their size in bytes, so these partitions must not be coalesced.
    return (
        tile_rows.repartition(get_parallelism(blocks.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(verify, VERIFIED_SCHEMA)
    )


def _resolve_large_components(
    distinct_sets: DataFrame,
    oversized_groups: MeasuredCheckpoint,
    threshold: Fraction,
    block_rows: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Find large components in oversized groups using a linear number of tiles, and return each member and its root."""
    blocks = _assign_blocks(distinct_sets, oversized_groups, "inner")
    edges = _verify_tiles(
        blocks,
        _build_spanning_tiles(_find_candidate_group_pairs(blocks, threshold)),
        threshold,
    )
    components = connected_components(scratch.store(edges), ["doc_id", "root"]).toDF(
        "doc_id", "root"
    )
    with_sizes = with_group_aggregates(
        components, ["root"], ["doc_id"], members=count("*")
    )
    return scratch.store(
        with_sizes.where(col("members") >= block_rows * _MIN_RESOLVED_FRACTION).select(
            "doc_id", "root"
        )
    )


def _build_spanning_edges(
    distinct_sets: DataFrame,
    threshold: Fraction,
    count_links: bool,
    block_rows: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return enough (``doc_id``, ``root``) edges between distinct sets to span every connected component."""
    oversized_groups = _find_oversized_groups(distinct_sets, block_rows)
    resolved = None
    if oversized_groups.count and not count_links:
        resolved = _resolve_large_components(
            distinct_sets, oversized_groups, threshold, block_rows, scratch
        )
        resolved_group = when(
            col("root").isNotNull(), named_struct(key="root", is_settled=lit(True))
        )
        distinct_sets = distinct_sets.join(resolved, "doc_id", "left").withColumn(
            "family", coalesce(resolved_group, "family")
        )
        oversized_groups = _find_oversized_groups(distinct_sets, block_rows)
    blocks = _assign_blocks(distinct_sets, oversized_groups, "left")
    edges = scratch.store(
        _verify_tiles(
            blocks,
            _build_all_tiles(_find_candidate_group_pairs(blocks, threshold)),
            threshold,
        )
    )
    return (
        edges
        if resolved is None
        else edges.unionByName(resolved, allowMissingColumns=True)
    )


def jaccard_join(
    docs: DataFrame,
    *,
    n: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = 1024,
) -> DataFrame:
    """Match documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per id: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.
    ``count_links`` adds ``n_links``, the number of other documents it matches, which requires comparing all distinct
    texts within a group of near duplicates. Otherwise, a large group is first connected using a linear number of
    comparisons, and its members are not compared with each other again. Each task holds two blocks of ``block_rows``.

    ASCII letters are lower-cased. A text with fewer than ``n`` words yields one shingle, and null or blank texts never
    match. The threshold is inclusive. Rows with a null id are dropped, and for duplicate ids the text that sorts last
    is used. Shingles are compared by 56-bit hashes.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    spark = docs.sparkSession
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        *alias_columns(doc_id=col(id_col).cast("long"), text=to_utf8(text_col))
    )
    texts = deduplicate_by_id(texts, "doc_id", "text")

    with ScratchTables(spark, "jaccard") as scratch:
        stats, sizes = compute_fingerprint_stats(
            texts, partial(shingle_sets, n=n), scratch
        )
        sets = _build_shared_shingle_sets(texts, stats, sizes, ratio)
        sets = scratch.store(sets.withColumn("salt", salt(sets, ["doc_id"])))
        n_shared = integer_divide(octet_length("tokens"), 8)
        is_self_match = (
            n_shared * ratio.denominator
            >= (2 * col("size") - n_shared) * ratio.numerator
        )
        distinct_sets = scratch.store(
            _deduplicate_sets(sets, ratio).withColumn("links_itself", is_self_match)
        )
        edges = _build_spanning_edges(
            distinct_sets, ratio, count_links, block_rows, scratch
        )

        components = connected_components(edges, ["doc_id", "root"]).toDF(
            "doc_id", "component"
        )
        endpoints = edges.select(
            inline(
                array(
                    struct("doc_id", "n_links"),
                    named_struct(doc_id="root", n_links=lit(0)),
                )
            )
        )
        link_counts = endpoints.groupBy("doc_id").agg(
            coalesce_zero(F.sum("n_links")).alias("n_links")
        )
        # Documents with the same ``kind`` that don't match each other still share a component if they match another set.
        set_components = (
            distinct_sets.join(link_counts, "doc_id", "left")
            .where(col("links_itself") | col("n_links").isNotNull())
            .join(components, "doc_id", "left")
            .select(
                "kind",
                explode("salts").alias("salt"),
                coalesce("component", "doc_id").alias("component"),
                (
                    coalesce_zero("n_links")
                    + when(col("links_itself"), col("copies") - 1).otherwise(0)
                ).alias("n_links"),
            )
        )
        doc_components = sets.select("doc_id", "kind", "salt").join(
            set_components, ["kind", "salt"]
        )
        result_df = sizes.join(doc_components, "doc_id", "left").select(
            "doc_id",
            *alias_columns(
                n_shingles="size",
                component_id=coalesce("component", "doc_id"),
                n_links=coalesce_zero("n_links"),
            ),
        )
        return ScratchTables(spark, "components").store(
            result_df if count_links else result_df.drop("n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **join_options
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_join` component, preserving all columns.

    Rows with the same id are deduplicated. Rows with a null id and texts without words are all kept.
    """
    components = jaccard_join(docs, id_col=id_col, text_col=text_col, **join_options)
    duplicate_ids = lookup(
        components.where("doc_id != component_id").select(col("doc_id").alias(id_col))
    )
    deduplicated_df = deduplicate_by_id(docs, id_col, text_col).join(
        duplicate_ids, id_col, "left_anti"
    )
    return docs.where(col(id_col).isNull()).unionByName(deduplicated_df)
