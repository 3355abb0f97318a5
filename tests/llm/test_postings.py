"""Round-trip tests for packing and unpacking postings with arbitrary bucket assignments."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legwork.llm.postings import hash_to_bucket, pack_postings, unpack_postings

LONGS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(0, 5), LONGS, LONGS, LONGS), max_size=40))
def test_arbitrary_ids_and_fields_round_trip_in_bucket_order(postings):
    packed = pack_postings(*np.array(postings, np.int64).reshape(-1, 4).T)
    assert packed["bucket"].to_pylist() == sorted({bucket for bucket, *_ in postings})
    assert unpack_postings(packed, 2).T.tolist() == [
        values for _, *values in sorted(postings, key=lambda posting: posting[0])
    ]


@pytest.mark.parametrize("buckets", [1, 7, 5000, 10**7])
def test_unpacks_variable_length_rows_individually_or_in_chunks(buckets):
    rng = np.random.default_rng(buckets)
    doc_ids = rng.integers(0, 3000, 60_000)
    hashes = rng.integers(-(2**63), 2**63 - 1, 60_000)
    bucket_ids = hash_to_bucket(hashes, buckets)
    packed = pack_postings(bucket_ids, doc_ids, hashes)
    postings = np.stack([doc_ids, hashes])

    chunked = pa.Table.from_batches(packed.to_batches(max_chunksize=333))
    assert np.array_equal(
        unpack_postings(chunked, 1), postings[:, np.argsort(bucket_ids, kind="stable")]
    )
    assert np.array_equal(
        unpack_postings(packed[-1:], 1), postings[:, bucket_ids == bucket_ids.max()]
    )


def test_consecutive_ids_have_zero_upper_byte_planes():
    doc_ids = np.arange(1, 1001)
    assert pack_postings(np.zeros(1000, np.uint8), doc_ids)["postings"].to_pylist() == [
        b"\x01" * 1000 + bytes(7000)
    ]
