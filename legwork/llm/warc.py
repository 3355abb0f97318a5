"""Write web pages to WARC archives, with revisit records for duplicate payloads, and read archives."""

import posixpath
import string
import uuid
from collections.abc import Iterator
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    sha2,
    substring_index,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork.functions.columns import alias_columns, named_struct
from legwork.llm.corpus import to_utf8
from legwork.llm.warc_records import compress_record, labelled_digest, read_records
from legwork.operators.lookups import measure
from legwork.operators.salting import salt
from legwork.session import get_parallelism
from legwork.sinks.text_files import TaskFolder
from legwork.storage import Location, glob_literal, store

PAGE_ID_HEADER = "Legwork-Page-ID"
REFERS_TO_HEADER = "Legwork-Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URI = "about:blank"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = (
    "path string, offset long, compressed_bytes long, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, error string"
)


def _record_id_and_uri(page: dict, sha1: str) -> tuple[str, str]:
    """Return a page's record id and target URI. Both are deterministic, so a revisit can derive its original's."""
    uri = quote(page["url"] or UNKNOWN_URI, safe=string.punctuation)
    name = f"{uri} {page['page_id']} {sha1}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", uri


def _build_page_record(page: dict, date: str) -> bytes:
    record_id, uri = _record_id_and_uri(page, page["sha1"])
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": labelled_digest(bytes.fromhex(page["sha1"])),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page["page_id"],
    }
    if original := page["original"]:
        original_id, original_uri = _record_id_and_uri(original, page["sha1"])
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            REFERS_TO_HEADER: original["page_id"],
        }
    return compress_record(
        headers, _HTTP_HEADER_TEMPLATE % page["size"] + (page["payload"] or b"")
    )


def _deduplicate_payloads(
    pages: DataFrame, min_revisit_bytes: int
) -> tuple[DataFrame, int]:
    """Replace each revisit's payload with a reference to its ``original``. Also return the estimated bytes to write.

    Rows are grouped by digest rather than by payload, and the join is salted to avoid skew from frequent payloads.
    """
    pages = pages.withColumns(
        {
            "content": unhex(sha2("payload", 256)),
            "salt": salt(pages, ["page_id", "url"]),
        }
    )
    first_page = F.min(
        when(col("page_id").isNotNull(), named_struct(page_id="page_id", url="url"))
    )
    groups_df = pages.groupBy("content", "size").agg(
        *alias_columns(original=first_page, n=F.count("*"), salt=collect_set("salt"))
    )
    payloads = measure(
        groups_df, as_table=True, total=F.sum(col("size") + 500 * col("n"))
    )
    duplicates_df = payloads.rows.where(
        (col("n") > 1) & (col("size") >= min_revisit_bytes)
    )
    originals = measure(
        duplicates_df.select("content", "original", explode("salt").alias("salt"))
    )

    is_revisit = col("original").isNotNull() & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    deduplicated_df = pages.join(originals.lookup, ["content", "salt"], "left").select(
        *alias_columns(
            page_id="page_id", url="url", size="size", sha1=F.sha1("payload")
        ),
        *alias_columns(
            original=when(is_revisit, col("original")),
            payload=when(~is_revisit, col("payload")),
        ),
    )
    return deduplicated_df, payloads.aggregates["total"] or 0


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    archive_bytes: int = 128 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row to ``.warc.gz`` files in a new folder and return each file's ``path`` and ``records``.

    Among identical payloads of at least ``min_revisit_bytes``, the row with the smallest id is written as a response
    and the others as revisits. Each file holds about ``archive_bytes`` before compression. File names and contents
    are deterministic and files are committed atomically, so task retries are idempotent.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Rows that share the smallest id are all
    responses. A row with a null id is a revisit if an identical payload has an id, and a response otherwise.
    """
    spark = pages.sparkSession
    target = Location(pages.sparkSession, folder)
    if target.glob("*"):
        raise FileExistsError(f"{target.uri} is not empty.")
    columns = alias_columns(
        page_id=col(id_col).cast("long"),
        url=col(url_col).cast("string"),
        payload=to_utf8(html_col),
    )
    payloads_df = pages.select(*columns).withColumn(
        "size", octet_length("payload").cast("long")
    )
    deduplicated_df, total_bytes = _deduplicate_payloads(payloads_df, min_revisit_bytes)
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if page := next(rows, None):
            file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
            with TaskFolder(uri).create(file_name) as archive:
                for record_count in count(1):
                    archive.write(_build_page_record(page, date))
                    if not (page := next(rows, None)):
                        break
            yield pa.record_batch(
                {"path": [f"{uri}/{file_name}"], "records": [record_count]}
            )

    sort_cols = ["page_id", "url", "sha1"]
    partitioned_df = deduplicated_df.repartition(
        max(get_parallelism(spark), total_bytes // archive_bytes), *sort_cols
    )
    manifest = store(
        partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
            write_partition, "path string, records long"
        )
    )
    (target / "_SUCCESS").write_text("")
    return manifest


def read_archives(
    spark: SparkSession,
    folder: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the ``.warc.gz`` files under a folder, one row per record. Each file is streamed by one task.

    Framing, block digests and payload digests are verified. A corrupt record, or one above ``max_record_bytes``,
    fails the job if ``strict``; otherwise it becomes a row with an ``error``, and reading resumes at the next
    gzip member. A revisit has no ``payload``, but its ``payload_bytes`` and ``payload_digest`` describe the original.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with TaskFolder(posixpath.dirname(path)).open(
                posixpath.basename(path)
            ) as archive:
                for record in read_records(archive, max_record_bytes):
                    if strict and record.error:
                        raise ValueError(
                            f"{path} is damaged at byte {record.offset}: {record.error}"
                        )
                    rows.append({"path": path, **record._asdict()})
                    buffered_bytes += len(record.payload or b"") + 1000
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name.lower()))

    reader = spark.read.options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).format("binaryFile")
    records = (
        reader.load(glob_literal(folder))
        .select("path")
        .mapInArrow(read_partition, schema)
    )
    is_revisit = get_header("WARC-Type").eqNullSafe("revisit")
    content_length = try_element_at("http_headers", lit("content-length")).try_cast(
        "long"
    )
    columns = alias_columns(
        page_id=get_header(PAGE_ID_HEADER).try_cast("long"),
        url=get_header("WARC-Target-URI"),
        record_type=get_header("WARC-Type"),
        refers_to=get_header(REFERS_TO_HEADER).try_cast("long"),
        payload=when(~is_revisit, col("payload")),
        payload_bytes=when(is_revisit, content_length).otherwise(
            octet_length("payload")
        ),
        payload_digest=substring_index(get_header("WARC-Payload-Digest"), ":", -1),
    )
    return records.select(*columns, *records.drop("payload").columns)
