"""Send requests to the flight search service from Spark tasks and save the responses."""

import http.client
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    octet_length,
    row_number,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from legwork.functions.columns import alias_columns, coalesce_zero
from legwork.functions.file_names import workbook_file_path, result_file_name
from legwork.schemas import BATCH_KEY
from legwork.sinks.text_files import TaskFolder, write_text_files
from legwork.sources.tables import read_table
from legwork.storage import Location, WorkFolder, store

URL_SETTING = "spark.legwork.search.url"
CONNECTIONS_SETTING = "spark.legwork.search.connections"

MAX_ATTEMPTS = 3
HTTP_OK = 200
# HTTP status codes that indicate a transient failure and can be retried.
TRANSIENT_STATUSES = frozenset([408, 425, 429, *range(500, 600)])

_OUTCOME_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "attempts": pa.int32(),
        "http_status": pa.int32(),
        "body_bytes": pa.int64(),
        "error": pa.string(),
        "seconds": pa.float64(),
    }
)


class Response(NamedTuple):
    status: int
    body: bytes


@dataclass(frozen=True)
class HttpPost:
    """Posts one XML request to ``url``."""

    url: str
    timeout_seconds: float = 120.0

    def __call__(self, request: bytes) -> Response:
        http_request = urllib.request.Request(
            self.url, data=request, headers={"Content-Type": "text/xml; charset=utf-8"}
        )
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return Response(response.status, response.read())
        except urllib.error.HTTPError as exc:
            return Response(exc.code, b"")


@dataclass(frozen=True)
class SearchService:
    """A search service client with retries, limited to ``connections`` concurrent requests."""

    send: Callable[[bytes], Response]
    connections: int = 16
    attempts: int = MAX_ATTEMPTS
    first_pause_seconds: float = 1.0

    @classmethod
    def configured(cls, spark: SparkSession) -> "SearchService":
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise ValueError(
                f"Set {URL_SETTING} to the address of the flight search service."
            )
        return cls(
            HttpPost(url),
            int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections))),
        )

    def ask(self, request: bytes) -> tuple[int, Response | None, str | None]:
        """Send a request, retrying with exponential backoff; return the attempt count, last response and last error."""
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 2))
            try:
                response = self.send(request)
            except (OSError, http.client.HTTPException) as exc:
                response, error = None, f"{type(exc).__name__}: {exc}"
                continue
            error = None if response.status == HTTP_OK else f"HTTP {response.status}"
            if response.status not in TRANSIENT_STATUSES:
                break
        return attempt, response, error

    def fetch(self, requests: DataFrame, folder: str) -> DataFrame:
        return fetch_responses(requests, self, folder).withColumn(
            "answered_by", lit("service")
        )


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses by joining requests to the ``service_replies`` table (one row per attempt)."""

    replies: DataFrame
    attempts: int = MAX_ATTEMPTS

    def _last_replies(self, request_key: list[str]) -> DataFrame:
        """Return the final response for each recorded request under the retry policy."""
        attempt_window = Window.partitionBy(*request_key).orderBy("reply_id")
        status = col("http_status")
        terminal_attempt = when(~status.isin(*TRANSIENT_STATUSES), col("attempts"))
        last_attempt = coalesce(
            *(
                agg.over(Window.partitionBy(*request_key))
                for agg in (F.min(terminal_attempt), F.max("attempts"))
            )
        )
        return (
            self.replies.withColumn("attempts", row_number().over(attempt_window))
            .where(col("attempts") <= self.attempts)
            .withColumns(
                {
                    "seconds": F.sum("elapsed_ms").over(attempt_window) / 1000,
                    "last": last_attempt,
                }
            )
            .where("attempts = last")
        )

    def fetch(self, requests: DataFrame, folder: str) -> DataFrame:
        """Like :func:`fetch_responses`, but using recorded responses. Unrecorded requests fail with zero attempts."""
        request_key = ["workbook_id", "flight_type", "origins", "destinations"]
        status = col("http_status")
        is_saved = status.eqNullSafe(HTTP_OK)
        content = coalesce("body", lit(""))
        error = when(col("attempts").isNull(), "not recorded").when(
            status.isNull(), "no reply"
        )
        outcome_cols = alias_columns(
            path=workbook_file_path(result_file_name()),
            status=when(is_saved, "saved").otherwise("failed"),
            attempts=coalesce_zero("attempts"),
            http_status=status,
            body_bytes=when(is_saved, octet_length(content).cast("long")),
            error=error.when(~is_saved, format_string("HTTP %d", status)),
            seconds="seconds",
            answered_by=lit("recording"),
            content=when(is_saved, content),
        )
        (Location(requests.sparkSession, folder) / _new_start_marker()).write_text("")
        with WorkFolder(requests.sparkSession, "replay") as work_dir:
            replayed_df = work_dir.store(
                requests.join(
                    self._last_replies(request_key), request_key, "left"
                ).select(*BATCH_KEY, *outcome_cols)
            )
            write_text_files(replayed_df.dropna(subset="content"), folder)
            return store(replayed_df.drop("content"))


ResponseSource = SearchService | RecordedService


def get_configured_source(spark: SparkSession, data_dir: str) -> ResponseSource:
    """Return the live service if a URL is configured, otherwise the recorded service if ``data_dir`` has one."""
    if (
        not spark.conf.get(URL_SETTING, None)
        and Location(spark, f"{data_dir}/service_replies.parquet").exists()
    ):
        return RecordedService(read_table(spark, data_dir, "service_replies"))
    return SearchService.configured(spark)


def _new_start_marker() -> str:
    return f"_started-{uuid.uuid4().hex}"


def _fetch_one(
    service: SearchService, target: TaskFolder, start_mark: str, path: str, request: str
) -> dict:
    size = target.size_if_newer(path, start_mark)
    if size is not None:
        return {"status": "saved", "attempts": 0, "body_bytes": size, "seconds": 0.0}
    start = time.monotonic()
    attempts, response, error = service.ask(request.encode())
    metrics = {
        "attempts": attempts,
        "http_status": response and response.status,
        "seconds": time.monotonic() - start,
    }
    if error:
        return {"status": "failed", "error": error, **metrics}
    target.write(path, response.body)
    return {"status": "saved", "body_bytes": len(response.body), **metrics}


def fetch_responses(
    requests: DataFrame, service: SearchService, folder: str
) -> DataFrame:
    """Send each request, save its response to a result file, and return one outcome row per request.

    A failed request is reported with status 'failed' and doesn't stop the others. A task retried after
    executor loss skips responses saved since this call began and reports zero attempts for them.
    The result is materialized, so reading it never resends requests.
    """
    location = Location(requests.sparkSession, folder)
    start_mark = _new_start_marker()
    (location / start_mark).write_text("")
    uri = location.uri
    pending_df = requests.select(
        *BATCH_KEY, workbook_file_path(result_file_name()).alias("path"), "request_xml"
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch_response = partial(_fetch_one, service, TaskFolder(uri), start_mark)
        for batch in batches:
            outcomes = list(
                map(
                    fetch_response,
                    batch["path"].to_pylist(),
                    batch["request_xml"].to_pylist(),
                )
            )
            metadata = batch.drop_columns(["request_xml"])
            columns = pa.array(outcomes, pa.struct(_OUTCOME_SCHEMA)).flatten()
            yield pa.record_batch(
                [*metadata.columns, *columns],
                names=[*metadata.column_names, *_OUTCOME_SCHEMA.names],
            )

    schema = StructType(
        pending_df.drop("request_xml").schema.fields
        + from_arrow_schema(_OUTCOME_SCHEMA).fields
    )
    return store(
        pending_df.repartition(service.connections, "path").mapInArrow(
            fetch_partition, schema
        )
    )
