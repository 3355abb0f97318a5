"""Tests for nearest neighbour search against brute force."""

import numpy as np
import pytest

from legwork.llm.multi_index import Codebooks
from legwork.llm.neighbours import build_index, search
from legwork.session import settings
from tests.llm.samples import add_conflicting_columns
from tests.support import NO_BROADCAST, collect_sorted_values

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def test_traversal_yields_all_cells_by_descending_inner_product():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    centroids = [
        np.concatenate([first, second])
        for first in codebooks.first
        for second in codebooks.second
    ]
    assert list(codebooks.traverse(query)) == np.argsort(-(centroids @ query)).tolist()


def test_recall_scores_and_tie_breaking_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 17)) * rng.uniform(0.5, 2, size=(6000, 1))
    vectors[::3] = 3 * vectors[0]
    embeddings_df = spark.createDataFrame(enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    with settings(spark, NO_BROADCAST):
        index = build_index(embeddings_df, block_entries=500)
        results = search(
            index, embeddings_df.where("vec_id % 10 = 0"), k=10, recall_queries=150
        )
    results = np.array(
        collect_sorted_values(results, "query_id", "rank", "vec_id", "score")
    ).reshape(600, 10, 4)
    ids = results[..., 2].astype(int)
    scores = np.array([(vectors * query).sum(axis=1) for query in vectors[::10]])
    scores[np.arange(600), np.arange(0, 6000, 10)] = -np.inf
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :10]

    assert index.entries.count() == 6000 and (results[..., 1] == np.arange(1, 11)).all()
    assert results[..., 3] == pytest.approx(
        np.take_along_axis(scores, ids, axis=1), rel=1e-12
    )
    assert (ids[::3] == expected_ids[::3]).all()
    assert (
        np.mean(
            [
                len(set(actual) & set(expected)) / 10
                for actual, expected in zip(ids, expected_ids)
            ]
        )
        >= 0.92
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [1.0, -float("inf")],
        [1.0, 1.0, 1.0],
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        EMBEDDING_SCHEMA,
    )
    embeddings_df = add_conflicting_columns(embeddings_df, "id vector cell score")
    result_df = search(
        build_index(embeddings_df, centroids=3),
        embeddings_df.where("vec_id = 0 or vec_id >= 10"),
    )
    assert collect_sorted_values(result_df, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_empty_or_single_vector_input(spark, vectors):
    embeddings_df = spark.createDataFrame(vectors, EMBEDDING_SCHEMA)
    assert search(build_index(embeddings_df), embeddings_df).collect() == []
