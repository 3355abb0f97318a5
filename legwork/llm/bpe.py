"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so there is always a token boundary
between them. Splitting at these boundaries and at the tokenizer's word boundaries produces short, highly
repetitive fragments. Each distinct fragment in a batch is encoded once, and the results are concatenated.
"""

import json
import re
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from legwork.llm.corpus import apply_text_udf
from legwork.llm.ragged import Ragged, slice_by_size

# Contraction suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASSIFIED_CODE_POINTS = 0x40000
_NO_MERGE, _STALE = np.iinfo(np.int32).max, -1


def _character_classes() -> np.ndarray:
    """Map every code point to its character class, using the tokenizers library's Unicode version."""
    characters = re.sub(
        "[\ud800-\udfff]", "?", "".join(map(chr, range(_CLASSIFIED_CODE_POINTS)))
    )
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        matches = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(characters)
        for _, (start, stop) in matches:
            classes[start:stop] = char_class
    return classes


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol. Visible characters map to themselves, the rest to U+0100 onwards."""
    placeholders = map(chr, count(0x100))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain = not (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not (model.get("type", "BPE") == "BPE" and is_byte_level and is_plain):
        raise ValueError(
            "Only byte-level BPE without normalisation, prefix spaces or word suffixes is supported."
        )


class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer, loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        token_to_id = config["model"]["vocab"]
        symbols = _byte_symbols()
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.size = max(*token_to_id.values(), *self.special_ids.values()) + 1

        symbol_to_byte = str.maketrans(dict(zip(symbols, range(256))))
        id_to_bytes = {
            token_id: token.translate(symbol_to_byte).encode("latin-1", "replace")
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self._token_bytes = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array([token_to_id[symbol] for symbol in symbols], np.int32)

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        pair_keys = np.array(
            [
                token_to_id[left] * self.size + token_to_id[right]
                for left, right in merges
            ],
            np.int64,
        )
        self._merged_ids = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )
        self._pairs = np.append(np.sort(pair_keys), self.size**2)
        self._pair_ranks = np.append(np.argsort(pair_keys), _NO_MERGE).astype(np.int32)

        tokens = Ragged.of(
            [np.frombuffer(token, np.uint8) for token in id_to_bytes.values()]
        )
        non_initial_indices = np.flatnonzero(tokens.positions())
        self.is_forced_cut = np.ones((256, 256), bool)
        self.is_forced_cut[
            tokens.values[non_initial_indices - 1], tokens.values[non_initial_indices]
        ] = False
        self._classes = _character_classes()

    def _word_starts(self, characters: Ragged) -> np.ndarray:
        """Return a mask of pre-token starts: character class changes, with a space attached to the next pre-token."""
        code_points = characters.values
        classes = self._classes[characters.values]
        is_text_start = np.zeros(len(code_points) + 3, bool)
        is_text_start[characters.starts] = is_text_start[len(code_points) :] = True
        is_space = classes == _SPACE
        is_word_start = is_text_start.copy()
        is_word_start[1:-3] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-4] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-3]

        apostrophes = np.flatnonzero(is_word_start[:-3] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start[:-3]

    def fragments(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word starts and forced boundaries. Return the byte fragments and their count per text."""
        characters = Ragged.of_characters(texts)
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.is_forced_cut.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[char_offsets[:-1][self._word_starts(characters)]] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return fragments, np.diff(
            np.searchsorted(boundaries, char_offsets[characters.starts]),
            append=len(fragments),
        )

    def _merge(self, fragments: Ragged) -> Ragged:
        """Encode all fragments in vectorised passes, each applying the lowest-rank matching merge per fragment."""
        ids = self._byte_ids[fragments.values]
        positions = np.arange(len(fragments.values))
        is_last = np.zeros(len(ids), bool)
        is_last[np.cumsum(fragments.lengths) - 1] = True
        ranks = np.full(len(ids), _STALE, np.int32)
        tokens = np.full(len(ids), -1, np.int32)
        while len(ids):
            ranks[is_last] = _NO_MERGE
            stale_indices = np.flatnonzero(ranks == _STALE)
            pair_keys = (
                ids[stale_indices].astype(np.int64) * self.size + ids[stale_indices + 1]
            )
            pair_indices = np.searchsorted(self._pairs, pair_keys)
            ranks[stale_indices] = np.where(
                self._pairs[pair_indices] == pair_keys,
                self._pair_ranks[pair_indices],
                _NO_MERGE,
            )

            ends = np.flatnonzero(is_last) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            is_active = min_ranks != _NO_MERGE
            tokens[positions[~is_active]] = ids[~is_active]

            # When occurrences of a pair overlap, as in "aaaa", merge alternate occurrences from the left.
            merge_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            merge_indices = merge_indices[
                (
                    merge_indices
                    - np.maximum.accumulate(
                        np.where(
                            np.diff(merge_indices, prepend=-2) > 1, merge_indices, 0
                        )
                    )
                )
                % 2
                == 0
            ]
            ids[merge_indices], is_last[merge_indices] = (
                self._merged_ids[ranks[merge_indices]],
                is_last[merge_indices + 1],
            )
            ranks[merge_indices] = ranks[merge_indices - 1] = _STALE
            is_active[merge_indices + 1] = False
            active_indices = np.flatnonzero(is_active)
            ids = ids[active_indices]
            positions = positions[active_indices]
            is_last = is_last[active_indices]
            ranks = ranks[active_indices]
        return Ragged(tokens, fragments.lengths).where(tokens >= 0)

    def _encode_plain(self, texts: list[str]) -> Ragged:
        fragments, fragment_counts = self.fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        lengths = pc.binary_length(dict_encoded.dictionary).to_numpy()
        distinct_fragments = Ragged(
            np.frombuffer(
                dict_encoded.dictionary.buffers()[2] or b"", np.uint8, lengths.sum()
            ),
            lengths,
        )
        tokens = self._merge(distinct_fragments).take(dict_encoded.indices.to_numpy())
        return Ragged(
            tokens.values, Ragged(tokens.lengths, fragment_counts).sums(tokens.lengths)
        )

    def encode(self, texts: list[str], match_special: bool = True) -> Ragged:
        """Encode each text as token IDs. With ``match_special``, special token strings map to their reserved IDs."""
        if not (
            match_special
            and any(token in text for token in self.special_ids for text in texts)
        ):
            return self._encode_plain(texts)
        special_pattern = re.compile(
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
        )
        encoded_segments = iter(
            self._encode_plain(
                [segment for text in texts for segment in special_pattern.split(text)]
            ).rows()
        )
        rows = []
        for text in texts:
            parts = [next(encoded_segments)]
            for token in special_pattern.findall(text):
                parts += [
                    np.array([self.special_ids[token]], np.int32),
                    next(encoded_segments),
                ]
            rows.append(np.concatenate(parts))
        return Ragged.of(rows)

    def decode(self, ids: Ragged) -> list[str]:
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < self.size), ids.values, self.size
        )
        token_bytes = pa.LargeListArray.from_arrays(
            np.append(ids.starts, len(lookup_ids)), self._token_bytes.take(lookup_ids)
        )
        text_bytes = pc.binary_join(token_bytes, pa.scalar(b"", pa.large_binary()))
        return [text.decode(errors="replace") for text in text_bytes.to_pylist()]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    match_special: bool = True
) -> DataFrame:
    """Add a ``token_ids`` column matching the tokenizers library's output, with no truncation or added special tokens.

    Null or empty text yields an empty array, and invalid UTF-8 is read as U+FFFD. Rows are encoded independently,
    so duplicates are preserved. If ``match_special`` is false, special token strings are encoded as ordinary text.
    """

    def encode_batch(texts: list[bytes]) -> dict:
        ids = vocabulary.encode(
            [text.decode(errors="replace") for text in texts], match_special
        )
        return {"token_ids": ids.to_arrow()}

    return apply_text_udf(
        docs, text_col, encode_batch, "token_ids array<int>", slice_bytes=2 << 20
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    text_col: str = "text"
) -> DataFrame:
    """Decode each row's token IDs into ``text_col``, including special tokens.

    A null array yields an empty string, null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for row_slice in slice_by_size(lengths, 1 << 18):
                ids = Ragged(
                    batch[row_slice].flatten().fill_null(-1).to_numpy(),
                    lengths[row_slice],
                )
                yield pa.array(vocabulary.decode(ids), pa.string())

    return docs.withColumn(text_col, arrow_udf(decode_batches, "string")(ids_col))
