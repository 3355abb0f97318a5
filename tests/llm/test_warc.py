"""Tests for WARC round trips and for reading synthetically corrupted archives."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from legwork.llm.warc import read_archives, write_archives
from legwork.llm.warc_records import compress_record, read_records
from legwork.session import settings
from tests.llm.samples import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import NO_BROADCAST, collect_sorted_values

PAGE_SCHEMA = "page_id long, url string, html string"


def resource(block: bytes) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block)


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    bodies = (
        EDGE_CASE_TEXTS * 2
        + [fake_header, random.Random(0).randbytes(300_000).hex()]
        + ["<p>hot</p>"] * 40
    )
    rows = [(100 - n, f"http://example.org/{n}", html) for n, html in enumerate(bodies)]
    with settings(spark, NO_BROADCAST):
        pages = add_conflicting_columns(
            spark.createDataFrame(rows, PAGE_SCHEMA), "payload size salt original"
        )
        manifest = write_archives(pages, str(tmp_path)).collect()
    records_by_id = {
        row.page_id: row for row in read_archives(spark, str(tmp_path)).collect()
    }

    assert len(records_by_id) == len(rows) == sum(file.records for file in manifest)
    for page_id, url, html in rows:
        payload = (html or "").encode()
        record = records_by_id[page_id]
        canonical_id = min(
            other_id for other_id, _, body in rows if (body or "") == (html or "")
        )
        assert (record.url, record.payload_bytes) == (url, len(payload))
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        if canonical_id == page_id:
            assert (record.record_type, record.refers_to, record.payload) == (
                "response",
                None,
                payload,
            )
        else:
            assert (record.record_type, record.refers_to, record.payload) == (
                "revisit",
                canonical_id,
                None,
            )
            assert (
                record.headers["warc-refers-to"]
                == records_by_id[canonical_id].headers["warc-record-id"]
            )
        gzip_member = (tmp_path / record.path.rsplit("/")[-1]).read_bytes()[
            record.offset :
        ][: record.compressed_bytes]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}".encode()
        )


def test_handles_small_payloads_and_edge_case_ids_and_urls(spark, tmp_path):
    rows = [
        (1, None, "long"),
        (1, None, "long"),
        (None, "x\r\nWARC-Type: é", "long"),
        (2, "u", "a"),
        (3, "u", "a"),
    ]
    write_archives(
        spark.createDataFrame(rows, PAGE_SCHEMA),
        str(tmp_path / "a b%"),
        min_revisit_bytes=2,
    )
    assert collect_sorted_values(
        read_archives(spark, str(tmp_path / "a b%")), "page_id", "url", "record_type"
    ) == [
        (None, "x%0D%0AWARC-Type:%20%C3%A9", "revisit"),
        (1, "about:blank", "response"),
        (1, "about:blank", "response"),
        (2, "u", "response"),
        (3, "u", "response"),
    ]


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    empty_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert (
        write_archives(empty_df, str(tmp_path)).collect()
        == read_archives(spark, str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archives(empty_df, str(tmp_path))


@pytest.mark.parametrize(
    "damaged, error",
    [
        (
            gzip.compress(gzip.decompress(resource(b"abc")).replace(b"abc", b"abd")),
            "warc-block-digest",
        ),
        (
            compress_record({"WARC-Payload-Digest": "sha256:" + "0" * 64}, b"abc"),
            "warc-payload-digest",
        ),
        (
            gzip.compress(
                gzip.decompress(resource(b"abc")).replace(b"Length: 3", b"Length: 2")
            ),
            "content length",
        ),
        (gzip.compress(b"plain text"), "no WARC header"),
        (resource(b"abc")[:-6] + b"\xff" * 6, "incorrect data check"),
        (b"not gzip" * 20_000, "incorrect header check"),
        (resource(bytes(5000)), "larger than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_recovers_after_corrupt_record(damaged, error):
    before, corrupt, after = read_records(
        io.BytesIO(resource(b"1") + damaged + resource(b"2")), 1000
    )
    assert (before.payload, after.payload) == (b"1", b"2")
    assert error in corrupt.error and corrupt.compressed_bytes == len(damaged)


def test_truncated_archive_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        resource(b"whole") + resource(b"cut off")[:-9]
    )
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    assert collect_sorted_values(permissive_df, "payload", "error") == [
        (None, "the archive ends inside a record"),
        (b"whole", None),
    ]
    with pytest.raises(PythonException, match="is damaged at byte"):
        read_archives(spark, str(tmp_path)).collect()
