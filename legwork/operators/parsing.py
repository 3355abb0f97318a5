"""From saved answers to segments and dictionary entries.

Steps that take ``scanned`` documents expect the result of :func:`scan_documents`. None of them
shuffles: a document's rows are made in the task that read it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from legwork.functions.columns import alias_columns, coalesce_zero, named_struct
from legwork.functions.file_names import result_file_name, parse_result_file_name
from legwork.functions.text import all_non_empty
from legwork.functions.xml_scan import OBSERVATION_ATTRIBUTES, scan_bodies
from legwork.operators.dimensions import ReferenceEntries
from legwork.operators.lookups import measure
from legwork.schemas import BATCH_KEY, ENTRY_COLUMNS, ITINERARY_KEY, LEG_COLUMNS
from legwork.storage import checkpoint

FILE_KEY = ["workbook_id", "file_name"]
DOCUMENT_KEY = ["workbook_id", "doc_id"]

_ENTRY_FIELDS = [
    "code",
    "name",
    "short_name",
    "country",
    "city",
    "latitude",
    "longitude",
    "width",
]
_ATTRIBUTE_NAMES = {"short_name": "shortName"}


def with_batch_keys(documents: DataFrame) -> DataFrame:
    """Add the flight type, query type and batch number parsed from each valid result file name."""
    return documents.withColumns(parse_result_file_name("file_name"))


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return each file's ``attempts`` count and the ``fetched_at`` and ``doc_id`` of its latest document."""
    latest = F.max(struct("fetched_at", "doc_id")).alias("newest")
    file_stats = documents.groupBy(*FILE_KEY).agg(latest, count("*").alias("attempts"))
    return file_stats.select(*FILE_KEY, "newest.*", "attempts")


def file_inventory(documents: DataFrame) -> DataFrame:
    """List every document with its batch keys, its size, and whether it is the latest version of its file."""
    latest = get_latest_documents(documents).select(
        "doc_id", lit(True).alias("is_current")
    )
    return (
        with_batch_keys(documents)
        .withColumn("body_bytes", octet_length("body").cast("long"))
        .join(latest, "doc_id", "left")
        .withColumn("is_current", col("is_current").isNotNull())
        .select(
            "doc_id",
            *FILE_KEY,
            "flight_type",
            "query_type",
            "batch_number",
            "is_current",
            "body_bytes",
        )
    )


def _join_latest_documents(
    requests: DataFrame, documents: DataFrame, how: str
) -> DataFrame:
    return requests.select(*BATCH_KEY, result_file_name().alias("file_name")).join(
        get_latest_documents(documents), FILE_KEY, how
    )


def _scan_selected_documents(
    documents: DataFrame, chosen: DataFrame, *lists: str
) -> DataFrame:
    """Scan the documents whose keys are in ``chosen``, without shuffling document bodies.

    If there are too many keys to broadcast, all bodies are scanned first and only the much smaller
    results are joined. Most documents are selected, so little work is wasted.
    """
    selected_keys = measure(chosen.select(*DOCUMENT_KEY))
    if selected_keys.is_small:
        return scan_documents(
            documents.join(selected_keys.lookup, DOCUMENT_KEY, "left_semi"), *lists
        )
    return scan_documents(documents, *lists).join(
        selected_keys.rows, DOCUMENT_KEY, "left_semi"
    )


def scan_documents(
    documents: DataFrame, *lists: str, only: DataFrame | None = None
) -> DataFrame:
    """Parse each body once and add the batch keys and a ``status``.

    ``lists`` names the arrays to extract: 'sightings' for segments, 'entries' for reference
    entries. ``only`` restricts the scan to documents with a matching ``workbook_id`` and ``doc_id``.
    """
    if only is not None:
        return _scan_selected_documents(documents, only, *lists)
    status = (
        when(col("batch_number").isNull(), "bad_name")
        .when(~col("well_formed"), "malformed")
        .when(~col("has_detail"), "no_detail")
        .otherwise("ok")
    )
    scanned = scan_bodies(documents.select("doc_id", *FILE_KEY, "body"), *lists)
    return with_batch_keys(scanned).withColumn("status", status)


def scan_responses(requests: DataFrame, documents: DataFrame, *lists: str) -> DataFrame:
    """Scan only the latest response to each request."""
    return scan_documents(
        documents, *lists, only=_join_latest_documents(requests, documents, "inner")
    )


def request_progress(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each request's number of saved ``attempts`` and latest ``status``; 'done' needs no retry."""
    statuses = scan_responses(requests, documents).select(*DOCUMENT_KEY, "status")
    status = when(col("status") == "ok", "done").otherwise(
        coalesce("status", lit("absent"))
    )
    return (
        _join_latest_documents(requests, documents, "left")
        .join(statuses, DOCUMENT_KEY, "left")
        .select(
            *BATCH_KEY,
            *alias_columns(
                attempts=coalesce_zero("attempts"), doc_id="doc_id", status=status
            ),
        )
    )


def find_pending_requests(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the requests that have no response or whose latest response is unusable."""
    return requests.join(
        scan_responses(requests, documents).where(col("status") == "ok"),
        BATCH_KEY,
        "left_anti",
    )


def extract_elements(documents: DataFrame) -> DataFrame:
    """Return one row per XML element in every well-formed body."""
    elements = scan_bodies(documents.select("doc_id", "body"), "elements").select(
        "doc_id", inline("elements")
    )
    return elements.withColumn("attributes", sort_array("attributes"))


def extract_entries(
    scanned: DataFrame, document_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per carrier, city, airport and aircraft element, with inapplicable columns set to null."""

    def extract_field(field: str) -> Column:
        kinds = [kind for kind, fields in ENTRY_COLUMNS.items() if field in fields]
        return when(
            col("kind").isin(kinds), col("given")[_ATTRIBUTE_NAMES.get(field, field)]
        ).alias(field)

    entries = scanned.select(*document_cols, inline("entries"))
    return entries.select(
        *document_cols, "position", "kind", *map(extract_field, _ENTRY_FIELDS)
    )


def entry_tables(
    scanned: DataFrame, order: Sequence[str] = ("doc_id",)
) -> ReferenceEntries:
    """Build a deduplicated entry table per kind, keeping the first occurrence by ``order`` and position."""
    entry_id = F.min(struct(*order, "position")).alias("entry_id")
    entries = checkpoint(
        extract_entries(scanned, order).groupBy("kind", *_ENTRY_FIELDS).agg(entry_id)
    )
    by_kind = {
        kind: entries.where(col("kind") == kind) for kind in ReferenceEntries._fields
    }
    return ReferenceEntries(
        **{
            kind: df.select("entry_id", *ENTRY_COLUMNS[kind])
            for kind, df in by_kind.items()
        }
    )


def _parse_segment(observation: Column) -> Column:
    """Parse an observation into a segment struct, with a rejection ``reason`` if it is invalid."""

    def null_if_incomplete(tag: str) -> Column:
        is_complete = least(
            *[
                observation[tag][name].isNotNull()
                for name in OBSERVATION_ATTRIBUTES[tag]
            ]
        )
        return when(is_complete, observation[tag])

    flight = null_if_incomplete("flight")
    leg = null_if_incomplete("leg")
    reason = (
        when(~all_non_empty(flight["carrier"]), "flight")
        .when(~all_non_empty(leg["origin"], leg["destination"]), "leg")
        .when(null_if_incomplete("aircraft").isNull(), "aircraft")
    )
    return named_struct(
        position=observation["position"],
        solution_id=observation["solution_id"],
        origin=leg["origin"],
        destination=leg["destination"],
        flight_no=concat(flight["carrier"], flight["number"]),
        airline_code=flight["carrier"],
        aircraft=observation["aircraft"]["name"],
        width=observation["aircraft"]["width"],
        departure_time=leg["departure"],
        arrival_time=leg["arrival"],
        reason=reason,
    )


def _candidate_segments(scanned: DataFrame) -> DataFrame:
    return (
        scanned.where(col("status") == "ok")
        .withColumn("sighting", explode("sightings"))
        .withColumn("segment", _parse_segment(col("sighting")))
        .select("doc_id", "file_name", *BATCH_KEY, "segment.*")
    )


def valid_segments(scanned: DataFrame, *extra_cols: str) -> DataFrame:
    """Return segments that have a flight, both airports and an aircraft, plus the document's ``extra_cols``."""
    valid = _candidate_segments(scanned).where(col("reason").isNull())
    return valid.select("doc_id", "position", *ITINERARY_KEY, *LEG_COLUMNS, *extra_cols)


def rejected_segments(scanned: DataFrame) -> DataFrame:
    """Return invalid segments with the first check that failed: 'flight', 'leg' or 'aircraft'."""
    rejected = _candidate_segments(scanned).where(col("reason").isNotNull())
    return rejected.select(
        "workbook_id", "doc_id", "position", "solution_id", *LEG_COLUMNS, "reason"
    )


def unusable_documents(scanned: DataFrame) -> DataFrame:
    """Return documents with an invalid file name or malformed XML."""
    return scanned.where(col("status").isin("bad_name", "malformed")).select(
        "doc_id", *FILE_KEY, "status"
    )


def parse_counts(scanned: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's status, counts of solutions and valid and rejected segments, and ``extra_cols``."""
    valid_count = size(
        F.filter(
            "sightings",
            lambda observation: _parse_segment(observation)["reason"].isNull(),
        )
    )
    rejected_count = size("sightings") - col("valid")
    counts = {
        "solutions": col("solutions"),
        "segments": col("valid"),
        "rejected": rejected_count,
    }
    return scanned.withColumn("valid", valid_count).select(
        "doc_id",
        "workbook_id",
        "status",
        *[
            when(col("status") == "ok", n).otherwise(0).cast("long").alias(name)
            for name, n in counts.items()
        ],
        *extra_cols,
    )


def search_yield(requests: DataFrame, scanned_responses: DataFrame) -> DataFrame:
    """Count requests, response outcomes, solutions and segments per flight type and query type.

    ``scanned_responses`` is the output of :func:`scan_responses` and must include 'sightings'.
    """
    group_cols = ["flight_type", "query_type"]
    status = col("status")
    responses = parse_counts(scanned_responses, *group_cols).drop(*DOCUMENT_KEY)
    metrics = alias_columns(
        requests=count_if(status.isNull()),
        answered=count_if(status == "ok"),
        answered_empty=count_if((status == "ok") & (col("solutions") == 0)),
        unusable=count_if(status != "ok"),
        **{
            name: coalesce_zero(F.sum(name))
            for name in ("solutions", "segments", "rejected")
        },
    )
    return (
        responses.unionByName(requests.select(*group_cols), allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*metrics)
    )
