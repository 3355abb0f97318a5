"""Approximate maximum inner product search using an inverted multi-index.

Cells are laid out contiguously and partitioned into bounded-size blocks, so a large cell spans several blocks. Each
query probes the blocks that contain its nearest cells, and the entries in those cells are reranked by exact score.
The probe depth is tuned by measuring recall against brute-force search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    forall,
    lit,
    row_number,
    size,
    xxhash64,
)

from legwork.functions.columns import alias_columns
from legwork.llm.corpus import deduplicate_by_id
from legwork.llm.fitting import sample_by_hash
from legwork.llm.multi_index import Codebooks
from legwork.llm.ragged import Ragged, ranges, runs, hash64
from legwork.operators.salting import AdaptiveSalter
from legwork.session import get_parallelism
from legwork.storage import WorkFolder, store

MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 32
_QUERIES_PER_LANE = 2048
_QUERIES_PER_BATCH = 256
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, cell long"


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        *alias_columns(
            id=col(id_col).cast("long"), vector=col(vector_col).cast("array<double>")
        )
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return deduplicate_by_id(
        vectors.where(is_finite & exists("vector", lambda x: x != 0)), "id", "vector"
    )


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


@dataclass(frozen=True)
class BlockLayout:
    """Maps cells to blocks by laying out their entries contiguously and splitting them at a fixed block size."""

    cell_sizes: np.ndarray
    cell_starts: np.ndarray
    block_entries: int

    def block_of(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        offset_in_cell = (hash64(ids) >> 1).view(np.int64) % self.cell_sizes[cells]
        return (self.cell_starts[cells] + offset_in_cell) // self.block_entries

    def blocks_of(self, cells: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return the blocks spanned by the given cells, and which of those cells each block contains."""
        cells = np.sort(cells[self.cell_sizes[cells] > 0])
        first_block = self.cell_starts[cells] // self.block_entries
        n_blocks = (
            (self.cell_starts[cells] + self.cell_sizes[cells] - 1) // self.block_entries
            - first_block
            + 1
        )
        blocks = ranges(first_block, n_blocks)
        starts, lengths = runs(blocks)
        return blocks[starts], Ragged(
            np.repeat(cells, n_blocks).astype(np.int32), lengths
        )


@dataclass(frozen=True)
class MultiIndex:
    """Vector index with materialized ``entries`` (``id``, ``vector``, ``cell``). An empty index has no codebooks."""

    entries: DataFrame
    dimensions: int = 0
    codebooks: Codebooks | None = None
    layout: BlockLayout | None = None


def build_index(
    df: DataFrame,
    *,
    centroids: int | None = None,
    max_training_values: int = 1 << 22,
    block_entries: int = 16384,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> MultiIndex:
    """Index all valid rows, fitting the codebooks on a sample of at most ``max_training_values`` vector elements.

    Each codebook has ``centroids`` centroids; the default targets 32 entries per cell. Rows are skipped if the id is
    null, if the vector is null, all zeros or contains a null or non-finite value, or if its length is not the most
    common one (ties go to the shortest). Rows are deduplicated by id, keeping the greatest vector.
    """
    vectors = _select_valid_vectors(df, id_col, vector_col)
    modal_size = (
        vectors.groupBy(size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    if not modal_size:
        return MultiIndex(vectors.withColumn("cell", lit(0).cast("long")))
    dimensions, count = modal_size
    vectors = vectors.where(size("vector") == dimensions)
    sample = sample_by_hash(
        vectors, "id", max(max_training_values // dimensions, 64), seed
    ).toArrow()
    centroids = min(centroids or isqrt(count // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    codebooks = Codebooks.fit(_to_matrix(sample), centroids, seed)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("cell", pa.array(codebooks.cells(_to_matrix(batch))))
            for batch in batches
        )

    entries = store(
        vectors.mapInArrow(assign_cells, "id long, vector array<double>, cell long")
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.cell_count, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(
        entries,
        dimensions,
        codebooks,
        BlockLayout(sizes, np.cumsum(sizes) - sizes, block_entries),
    )


def _select_top_k(
    queries: pa.Table, entries: pa.Table, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the top ``k`` entries per query, excluding self-matches and pairs masked with a score of ``-inf``.

    Rounding error in a matrix product varies by position, so the top candidates are rescored with a fixed
    summation order. This ensures that identical vectors get identical scores.
    """
    ids = entries["id"].to_numpy()
    vectors = _to_matrix(entries)
    query_ids = queries["id"].to_numpy()
    tolerance = 1e-12 * np.abs(vectors).max()
    scores[query_ids[:, None] == ids] = -np.inf
    top_indices, top_scores = [], []
    for query, row in zip(_to_matrix(queries), scores):
        candidates = np.flatnonzero(row > -np.inf)
        if len(candidates) > k:
            candidates = candidates[
                row[candidates]
                >= np.partition(row[candidates], -k)[-k]
                - tolerance * np.abs(query).sum()
            ]
        exact_scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
        order = np.lexsort((ids[candidates], -exact_scores))[:k]
        top_indices.append(candidates[order])
        top_scores.append(exact_scores[order])
    top_k = Ragged.of(top_indices)
    columns = [
        np.repeat(query_ids, top_k.lengths),
        ids[top_k.values],
        np.concatenate(top_scores),
    ]
    return pa.table(
        [*columns, entries["cell"].to_numpy()[top_k.values]],
        ["query_id", "vec_id", "score", "cell"],
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(col("rank") <= k)


def _tune_probe_depth(
    index: MultiIndex, sample: pa.Table, k: int, recall: float
) -> tuple[int, float]:
    """Return the smallest probe depth that meets the target recall on the sample, and the recall it achieves."""

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _select_top_k(
                sample, batch, _to_matrix(sample) @ _to_matrix(batch).T, k
            ).to_batches()

    ground_truth = _rank_top_k(
        index.entries.mapInArrow(brute_force, _CANDIDATE_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return 1, 1.0
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    queries = zip(sample["id"].to_pylist(), _to_matrix(sample))
    depths = np.concatenate(
        [
            index.codebooks.depths(query, cells[query_ids == query_id])
            for query_id, query in queries
        ]
    )
    depth = int(np.quantile(depths, recall, method="inverted_cdf"))
    return depth, float(np.mean(depths <= depth))


def _plan_probes(
    queries: DataFrame, codebooks: Codebooks, layout: BlockLayout, depth: int, k: int
) -> DataFrame:
    """Return one row per query and block to probe, going past ``depth`` until there are more than ``k`` candidates."""

    def find_nearest_cells(query: np.ndarray) -> np.ndarray:
        traversal = codebooks.traverse(query)
        cells = list(islice(traversal, depth))
        n_candidates = layout.cell_sizes[cells].sum()
        while n_candidates <= k and (cell := next(traversal, None)) is not None:
            cells.append(cell)
            n_candidates += layout.cell_sizes[cell]
        return np.array(cells)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_QUERIES_PER_BATCH):
                blocks, cells = zip(
                    *(
                        layout.blocks_of(find_nearest_cells(query))
                        for query in _to_matrix(chunk)
                    )
                )
                probes = chunk.take(Ragged.of(blocks).row_numbers())
                cell_ids = pa.concat_arrays(
                    [per_block.to_arrow() for per_block in cells]
                )
                yield probes.append_column(
                    "block", pa.array(np.concatenate(blocks))
                ).append_column("cells", cell_ids)

    repartitioned = queries.repartition(get_parallelism(queries.sparkSession), "id")
    return repartitioned.mapInArrow(
        route_queries, "id long, vector array<double>, block long, cells array<int>"
    )


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> Iterator[pa.Table]:
    """Yield the top ``k`` entries per query, scoring each cell only against the queries that probe it."""
    entries = entries.sort_by("cell")
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries)
    for queries in probes.combine_chunks().to_batches(_QUERIES_PER_BATCH):
        probed_cells, query_vectors = queries["cells"].flatten().to_numpy(), _to_matrix(
            queries
        )
        order = np.argsort(probed_cells, kind="stable")
        starts, lengths = runs(probed_cells[order])
        query_rows = Ragged(
            probed_cells, queries["cells"].value_lengths().to_numpy()
        ).row_numbers()[order]
        cell_starts, cell_stops = (
            np.searchsorted(cells, probed_cells[order[starts]], side)
            for side in ("left", "right")
        )
        scores = np.full((len(queries), len(entries)), -np.inf)
        for rows, start, stop in zip(
            Ragged(query_rows, lengths).rows(), cell_starts, cell_stops
        ):
            scores[rows, start:stop] = query_vectors[rows] @ vectors[start:stop].T
        yield _select_top_k(queries, entries, scores, k)


def search(
    index: MultiIndex,
    queries: DataFrame,
    *,
    k: int = 20,
    recall: float = 0.96,
    recall_queries: int = 256,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours, or all entries if the index has fewer.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product. Ties go to
    the smaller id, and the entry with the query's own id is excluded. Up to ``recall_queries`` queries are first run by
    brute force to find the probe depth that meets the target ``recall``. That depth is used for all queries, and
    ``measured_recall`` reports the recall on the sample. Queries are validated in the same way as index entries.
    """
    spark, layout = queries.sparkSession, index.layout
    queries = _select_valid_vectors(queries, id_col, vector_col).where(
        size("vector") == index.dimensions
    )
    sample = queries.orderBy(xxhash64("id", lit(seed))).limit(recall_queries).toArrow()
    if not len(sample):
        return spark.createDataFrame(
            [],
            "query_id long, rank int, vec_id long, score double, measured_recall double",
        )
    depth, measured_recall = _tune_probe_depth(index, sample, k, recall)

    @arrow_udf("long")
    def assign_block(cells: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(layout.block_of(cells.to_numpy(), ids.to_numpy()))

    def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
        schema = pa.schema(
            {
                "query_id": pa.int64(),
                "vec_id": pa.int64(),
                "score": pa.float64(),
                "cell": pa.int64(),
            }
        )
        return pa.concat_tables(
            [
                schema.empty_table(),
                *(_rerank(entries, probes, k) if len(entries) else ()),
            ]
        )

    with WorkFolder(spark, "search") as folder:
        probes = folder.store(_plan_probes(queries, index.codebooks, layout, depth, k))
        salter = AdaptiveSalter(probes, "block", lit(1), _QUERIES_PER_LANE)
        entries = salter.copy(
            index.entries.withColumn("block", assign_block("cell", "id"))
        )
        cogrouped = entries.groupBy("block", "lane").cogroup(
            salter.deal(probes, ["id"]).groupBy("block", "lane")
        )
        top_k = _rank_top_k(cogrouped.applyInArrow(rerank, _CANDIDATE_SCHEMA), k)
        return store(
            top_k.select(
                "query_id",
                "rank",
                "vec_id",
                "score",
                lit(measured_recall).alias("measured_recall"),
            )
        )
