"""Ragged arrays: variable-length rows in one flat array, for vectorised NumPy processing of text batches."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts, _ = runs((np.cumsum(sizes) - sizes) // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def hash64(values: np.ndarray) -> np.ndarray:
    """Compute a bijective hash of 64-bit integers."""
    bits = values.view(np.uint64) + _GOLDEN
    bits = (bits ^ bits >> 30) * _FIRST_MIXER
    bits = (bits ^ bits >> 27) * _SECOND_MIXER
    return bits ^ bits >> 31


class Ragged(NamedTuple):
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        return cls(np.concatenate(rows), np.fromiter(map(len, rows), np.int64))

    @classmethod
    def of_words(cls, word_lists: Iterable[list[bytes]]) -> "Ragged":
        """Build a ragged array of 64-bit word hashes, one row per word list."""
        return cls.of(
            [
                np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
                for words in word_lists
            ]
        )

    @classmethod
    def of_characters(cls, texts: Sequence[str]) -> "Ragged":
        """Build a ragged array of Unicode code points, one row per text."""
        return cls(
            np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32),
            np.fromiter(map(len, texts), np.int64),
        )

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[start:stop]
            for start, stop in pairwise([0, *np.cumsum(self.lengths).tolist()])
        ]

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return ranges(0, self.lengths)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``data``, a flat array aligned with ``self.values``."""
        totals = np.zeros(len(self.lengths), np.result_type(data, np.int64))
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            data, self.starts[is_nonempty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], self.sums(mask))

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged(
            self.values[ranges(self.starts[indices], self.lengths[indices])],
            self.lengths[indices],
        )

    def ngrams(self, n: int) -> "Ragged":
        """Hash the n-grams of each row. Hashes have the same dtype as the values; their high bits are best mixed."""
        num_windows = max(len(self.values) - n + 1, 0)
        multiplier = _GOLDEN >> (64 - 8 * self.values.itemsize)
        hashes = np.full(
            num_windows, n * multiplier % 256**self.values.itemsize, self.values.dtype
        )
        for offset in range(n):
            hashes ^= self.values[offset : offset + num_windows]
            hashes *= multiplier
        lengths = np.maximum(self.lengths - n + 1, 0)
        fits_in_row = np.ones(len(self.values), bool)
        fits_in_row[ranges(self.starts + lengths, self.lengths - lengths)] = False
        return Ragged(hashes[fits_in_row[:num_windows]], lengths)

    def buckets(self, num_bits: int) -> "Ragged":
        """Map hashes to bucket indices below ``2 ** num_bits``."""
        return Ragged(
            (self.values >> (8 * self.values.itemsize - num_bits)).astype(np.intp),
            self.lengths,
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(np.append(self.starts, len(self.values)), pa.int32()), self.values
        )
