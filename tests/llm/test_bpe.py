"""Test BPE encoding and decoding against the ``tokenizers`` library as a reference."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from legwork.llm import bpe, queries
from legwork.llm.ragged import Ragged
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

TEXT_FRAGMENTS = [
    *"' ' s t re ve m ll d S a é 1 ½ . ! 漢 😀 <|endoftext|> <| aaa ---".split(),
    *"  \n\t \x1c\x85́",
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)
    )


def assert_matches_reference_tokenizer(vocabulary, tokenizer, texts: list[str]):
    actual = [row.tolist() for row in vocabulary.encode(texts).rows()]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_reference_for_arbitrary_texts(vocabulary, library, texts):
    assert_matches_reference_tokenizer(vocabulary, library, texts)


def test_encode_matches_reference_across_unicode_range(vocabulary, library):
    characters = [
        chr(code) for code in range(0, 0x110000, 29) if not 0xD800 <= code < 0xE000
    ]
    assert_matches_reference_tokenizer(
        vocabulary, library, ["".join(f"a{c}'s 1{c} {c}." for c in characters)]
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=20))
def test_decode_matches_reference_for_arbitrary_ids(vocabulary, library, ids):
    assert vocabulary.decode(Ragged.of([np.array(ids, np.int32)])) == [
        library.decode(ids, skip_special_tokens=False)
    ]


def test_splits_words_at_boundaries_no_token_spans(vocabulary):
    fragments, _ = vocabulary.fragments(["aqzx other"])
    assert (
        vocabulary.is_forced_cut[ord("q"), ord("z")]
        and not vocabulary.is_forced_cut[ord("t"), ord("h")]
    )
    assert fragments.to_pylist() == [b"aq", b"zx", b" other"]


def test_special_token_matching_can_be_disabled(vocabulary):
    assert vocabulary.encode(["<|endoftext|>"]).values.tolist() == [50256]
    assert 50256 not in vocabulary.encode(["<|endoftext|>"], match_special=False).values


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " ".join(prose(random.Random(1), 50_000))),
    ] * 2
    encoded = bpe.encode(
        add_conflicting_columns(documents(spark, rows), "token_ids decoded"), vocabulary
    )
    actual = bpe.decode(encoded, vocabulary, text_col="decoded").collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_handles_nulls_unknown_ids_and_empty_input(spark, vocabulary):
    tokens_df = spark.createDataFrame(
        [(None,), ([64, None, -5, 99_999, 65],)], "token_ids array<int>"
    )
    assert [row.text for row in bpe.decode(tokens_df, vocabulary).collect()] == [
        "",
        "ab",
    ]
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
