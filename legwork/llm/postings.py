"""Shuffle postings so that equal fingerprints from all documents are co-located, with little size overhead.

A corpus has about as many n-grams as words, too many to shuffle as one row each. Instead, each task partitions its
postings into buckets and emits one packed row per bucket. To avoid skew, a statistics pass detects hot fingerprints
up front; their postings are spread over all buckets by document id, so bucket size does not grow with group size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from legwork.functions.columns import alias_columns, coalesce_zero
from legwork.llm.corpus import ScratchTables, slice_by_bytes
from legwork.llm.ragged import Ragged, ranges, runs, hash64, slice_by_size
from legwork.session import get_parallelism

Fingerprinter = Callable[[list[bytes]], Ragged]

PACKED_SCHEMA = "bucket int, postings binary"
POSTINGS_PER_BUCKET = 1 << 19
MAX_HOT_FINGERPRINTS = 1 << 22

_SLICE_BYTES = 4 << 20
_POSTINGS_PER_BATCH = 1 << 14
_BUCKETS_PER_TASK = 2
_MAX_TASKS = 1 << 20
_HOT_PER_BUCKET = 32


def hash_to_bucket(values: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hash64(values) % num_buckets).astype(np.min_scalar_type(num_buckets))


def _iter_byte_planes(
    values: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a view of each byte plane of each field, with its byte offsets in packed rows of the given lengths."""
    offsets = ranges((np.cumsum(lengths) - lengths) * 8 * len(values), lengths)
    strides = np.repeat(lengths, lengths)
    for field in values:
        for plane in field.view(np.uint8).reshape(-1, 8).T:
            yield plane, offsets
            offsets = offsets + strides


def pack_postings(
    buckets: np.ndarray, doc_ids: np.ndarray, *fields: np.ndarray
) -> pa.Table:
    """Serialise postings into one row per bucket. A posting is a document id plus additional 64-bit fields.

    Ids are delta-encoded and all values are split into byte planes, producing long runs of zeros that compress
    well in the shuffle. A larger corpus yields more and shorter rows, so rows are encoded in vectorised batches
    to avoid per-row overhead.
    """
    order = np.argsort(buckets, kind="stable")
    width = 8 + 8 * len(fields)
    starts, lengths = runs(buckets[order])
    bounds = np.append(starts, len(order))
    data = np.empty(len(order) * width, np.uint8)
    for rows in slice_by_size(lengths, _POSTINGS_PER_BATCH):
        batch_start = bounds[rows.start]
        indices, batch_data = (
            order[batch_start : bounds[rows.stop]],
            data[batch_start * width :],
        )
        values = np.stack(
            [
                np.diff(doc_ids[indices], prepend=0),
                *(field[indices].view(np.int64) for field in fields),
            ]
        )
        values[0, starts[rows] - batch_start] = doc_ids[order[starts[rows]]]
        for plane, offsets in _iter_byte_planes(values, lengths[rows]):
            batch_data[offsets] = plane
    buffers = [None, pa.py_buffer(bounds * width), pa.py_buffer(data)]
    postings = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    return pa.table(
        {"bucket": buckets[order[starts]].astype(np.int32), "postings": postings}
    )


def unpack_postings(packed: pa.Table, num_fields: int) -> np.ndarray:
    """Deserialise packed rows into a signed integer array: the document ids first, then one row per field."""
    lengths = pc.binary_length(packed["postings"]).to_numpy().astype(np.int64) // (
        8 + 8 * num_fields
    )
    bounds = np.append(0, np.cumsum(lengths))
    values = np.empty((1 + num_fields, bounds[-1]), np.int64)
    for rows in slice_by_size(lengths, _POSTINGS_PER_BATCH):
        data = np.frombuffer(
            pa.concat_arrays(packed["postings"][rows].chunks).buffers()[2], np.uint8
        )
        batch = values[:, bounds[rows.start] : bounds[rows.stop]]
        starts = bounds[rows] - bounds[rows.start]
        for plane, offsets in _iter_byte_planes(batch, lengths[rows]):
            plane[:] = data.take(offsets)
        prefix_sums = np.cumsum(batch[0])
        batch[0] = prefix_sums - np.repeat(
            prefix_sums[starts] - batch[0, starts], lengths[rows]
        )
    return values


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], fingerprinter: Fingerprinter
) -> Iterator[tuple[np.ndarray, Ragged]]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
            yield batch["doc_id"][chunk].to_numpy(), fingerprinter(
                batch["text"][chunk].to_pylist()
            )


@dataclass(frozen=True)
class FingerprintStats:
    """The required bucket count and the sorted hot fingerprints, each with its count and one occurrence."""

    prints_of: Fingerprinter
    buckets: int
    hot: np.ndarray
    counts: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray

    def find_hot(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the fingerprints that are hot, and their indices in ``self.hot``."""
        indices = np.searchsorted(self.hot, fingerprints)
        is_hot = indices < len(self.hot)
        is_hot[is_hot] = self.hot[indices[is_hot]] == fingerprints[is_hot]
        return is_hot, indices[is_hot]

    def by_bucket(self, packed_df: DataFrame) -> GroupedData:
        """Group packed rows by bucket, with a small, fixed number of buckets per task regardless of corpus size."""
        num_tasks = max(
            get_parallelism(packed_df.sparkSession),
            min(self.buckets // _BUCKETS_PER_TASK, _MAX_TASKS),
        )
        return packed_df.repartitionById(num_tasks, "bucket").groupBy("bucket")

    def postings(
        self, texts_df: DataFrame, with_positions: bool = False
    ) -> GroupedData:
        """Build postings (document id, fingerprint and optionally position in the document), grouped by bucket."""

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, fingerprints in _fingerprint_batches(batches, self.prints_of):
                doc_ids = np.repeat(ids, fingerprints.lengths)
                values = fingerprints.values.view(np.int64)
                is_hot, _ = self.find_hot(values)
                buckets = hash_to_bucket(
                    np.where(is_hot, doc_ids, values), self.buckets
                )
                fields = (
                    [values, fingerprints.positions()] if with_positions else [values]
                )
                yield from pack_postings(buckets, doc_ids, *fields).to_batches()

        return self.by_bucket(texts_df.mapInArrow(emit_postings, PACKED_SCHEMA))


def compute_fingerprint_stats(
    texts_df: DataFrame, fingerprinter: Fingerprinter, scratch: ScratchTables
) -> tuple[FingerprintStats, DataFrame]:
    """Return fingerprint statistics for ``doc_id, text`` rows, and each document's fingerprint count as ``size``.

    A fingerprint is counted wherever it repeats within a chunk of a few megabytes of text, and is hot once its count
    exceeds 1/32 of a bucket. That threshold is at least ``1 / MAX_HOT_FINGERPRINTS`` of all postings, which bounds the
    hot list. The list only affects partitioning, never results. The earliest counted occurrence of each fingerprint is
    recorded, so the fingerprints of a passage shared by many documents point to adjacent positions in one of them.
    """

    def count_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_names = ["fingerprint", "doc_id", "position", "size"]
        for ids, fingerprints in _fingerprint_batches(batches, fingerprinter):
            nulls = pa.nulls(len(ids), pa.int64())
            yield pa.record_batch(
                [nulls, ids, nulls, fingerprints.lengths], column_names
            )
            ids, fingerprints = np.sort(ids), fingerprints.take(np.argsort(ids))
            order = np.argsort(fingerprints.values)
            starts, counts = runs(fingerprints.values[order])
            first_idx = np.minimum.reduceat(order, starts)[counts > 1]
            rows = np.searchsorted(
                np.cumsum(fingerprints.lengths), first_idx, side="right"
            )
            occurrences = [
                fingerprints.values[first_idx].view(np.int64),
                ids[rows],
                first_idx - fingerprints.starts[rows],
            ]
            yield pa.record_batch([*occurrences, counts[counts > 1]], column_names)

    is_document = col("fingerprint").isNull()
    observation = Observation()
    counts_df = texts_df.mapInArrow(
        count_fingerprints, "fingerprint long, doc_id long, position long, size long"
    )
    counts_df = scratch.store(
        counts_df.observe(
            observation, coalesce_zero(F.sum(when(is_document, col("size")))).alias("n")
        )
    )
    total_postings = observation.get["n"]
    num_buckets = max(
        get_parallelism(texts_df.sparkSession),
        -(-total_postings // POSTINGS_PER_BUCKET),
    )
    hot_table = (
        counts_df.where(~is_document)
        .groupBy("fingerprint")
        .agg(
            *alias_columns(
                size=F.sum("size"),
                doc_id=F.min("doc_id"),
                position=min_by("position", "doc_id"),
            )
        )
        .where(
            col("size")
            > total_postings // min(num_buckets * _HOT_PER_BUCKET, MAX_HOT_FINGERPRINTS)
        )
        .toArrow()
        .sort_by("fingerprint")
    )
    stats = FingerprintStats(
        fingerprinter, num_buckets, *(column.to_numpy() for column in hot_table.columns)
    )
    return stats, counts_df.where(is_document).select("doc_id", "size")
