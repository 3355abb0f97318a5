"""Inverted multi-index (Babenko and Lempitsky, 2012): one codebook per vector half and one cell per centroid pair."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 4096


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, [vectors.shape[-1] // 2], axis=-1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [(half_squared_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit k-means centroids, initializing from distinct points so that duplicates don't waste centroids."""
    _, unique_indices = np.unique(
        points @ rng.normal(size=points.shape[1]), return_index=True
    )
    centroids = points[rng.permutation(unique_indices)[:n_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


@dataclass(frozen=True)
class Codebooks:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_centroids: int, seed: int) -> "Codebooks":
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _k_means(subvectors, n_centroids, rng)
                for subvectors in _split_subvectors(vectors)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = _split_subvectors(vectors)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def _distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's centroid distances as negative inner products, which are additive across halves."""
        first, second = _split_subvectors(query)
        return -(self.first @ first), -(self.second @ second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cells in ascending order of total distance, using a heap that holds only the frontier."""
        first_dists, second_dists = self._distances(query)
        rows = np.argsort(first_dists, kind="stable")
        columns = np.argsort(second_dists, kind="stable")
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        rows = (rows * len(columns)).tolist()
        columns = columns.tolist()
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )

    def depths(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the probe depth at which the traversal is guaranteed to have visited each given cell."""
        distances = np.add.outer(*self._distances(query)).ravel()
        return np.searchsorted(np.sort(distances), distances[cells], side="right")
