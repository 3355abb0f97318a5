"""Candidate verification: compute exact overlaps between two bounded blocks of sets and aggregate them per set."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from legwork.llm.ragged import Ragged, runs

VERIFIED_SCHEMA = "doc_id long, root long, n_links long"

_PANEL_TOKENS = 2048


def _count_overlaps(sets: Ragged, left: slice, right: slice) -> np.ndarray:
    """Count shared tokens per left-right pair by multiplying incidence matrices. Self-pairs may be undercounted."""
    order = np.argsort(sets.values)
    _, counts = runs(sets.values[order])
    rows = sets.row_numbers()[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)
    overlaps = np.zeros((len(sets.lengths[left]), len(sets.lengths[right])), np.int64)
    for start in range(0, len(counts), _PANEL_TOKENS):
        panel = slice(*np.searchsorted(columns, [start, start + _PANEL_TOKENS]))
        incidence = np.zeros(
            (len(sets.lengths), min(_PANEL_TOKENS, len(counts) - start)), np.float32
        )
        incidence[rows[panel], columns[panel] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link left and right sets that meet the Jaccard ``threshold``. Sets whose ``side`` is both are self-joined.

    Returns each linked set with the smallest id in its component within the tile, and its neighbours' total ``copies``.
    """
    tile = tile.sort_by("side")
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("doc_id", "size", "copies")
    )
    sides = tile["side"].to_pylist()
    left = slice(len(ids) - sides.count("right"))
    right = slice(sides.count("left"), None)
    sets = Ragged.of(
        [np.frombuffer(tokens.as_buffer(), np.int64) for tokens in tile["tokens"]]
    )

    overlaps = _count_overlaps(sets, left, right)
    is_link = (
        overlaps * threshold.denominator
        >= (sizes[left, None] + sizes[right] - overlaps) * threshold.numerator
    )
    is_link &= ids[left, None] != ids[right]
    n_links = np.zeros(len(ids), np.int64)
    n_links[left], n_links[right] = is_link @ copies[right], copies[left] @ is_link

    sorted_ids, rank = np.unique(ids, return_inverse=True)
    src, dst = np.nonzero(is_link)
    roots = sorted_ids[
        _find_component_roots(len(ids), rank[left][src], rank[right][dst])[rank]
    ]
    return pa.table({"doc_id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
