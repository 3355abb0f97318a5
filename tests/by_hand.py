"""Naive reference implementations of planning and parsing, for jobs that cannot be expressed in SQL."""

import re
from datetime import datetime
from xml.etree import ElementTree

from legwork.plans.planning_sql import UNBATCHED_REQUESTS_SQL
from tests.support import collect_rows, run_sql

RESULT_NAME_PATTERN = re.compile(
    r"results(ORIGIN|DESTINATION)-([A-HJ-MO-X])-batch([0-9]{1,9})\.xml"
)
ZONED_TIME_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d(:\d\d)?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)
ENTRY_ATTRIBUTES = {
    "carrier": {"code", "name", "shortName"},
    "city": {"code", "name", "country"},
    "airport": {"code", "name", "city", "latitude", "longitude"},
    "aircraft": {"code", "name", "width"},
}


def zoned(text: str | None) -> datetime | None:
    if not ZONED_TIME_PATTERN.fullmatch(text or ""):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp if abs(timestamp.utcoffset().total_seconds()) <= 18 * 3600 else None
    )


def requests(data_dir: str) -> list[dict]:
    """Split each unbatched request into batches of at most 15 origins or destinations."""
    batches = []
    for request in collect_rows(run_sql(data_dir, UNBATCHED_REQUESTS_SQL)):
        column = f"{request['query_type'].lower()}s"
        for batch_number, start in enumerate(range(0, len(request[column]), 15), 1):
            batches.append(
                request
                | {
                    "batch_number": batch_number,
                    column: request[column][start : start + 15],
                }
            )
    return batches


def answer_file(request: dict) -> tuple[int, str]:
    return request[
        "workbook_id"
    ], "results{query_type}-{flight_type}-batch{batch_number}.xml".format(**request)


def group_versions_by_file(documents: list[dict]) -> dict[tuple, list[dict]]:
    """Group document versions by file, ordered from oldest to latest."""
    versions = {}
    for document in sorted(documents, key=lambda d: (d["fetched_at"], d["doc_id"])):
        versions.setdefault(
            (document["workbook_id"], document["file_name"]), []
        ).append(document)
    return versions


def elements(document: dict) -> list[ElementTree.Element]:
    try:
        return list(ElementTree.fromstring(document["body"] or "").iter())
    except ElementTree.ParseError:
        return []


def find_solution_starts(document: dict) -> list[int]:
    tags = [element.tag for element in elements(document)]
    detail_index = (
        tags.index("itineraryFullDetail")
        if "itineraryFullDetail" in tags
        else len(tags)
    )
    return [
        index for index in range(detail_index, len(tags)) if tags[index] == "solution"
    ]


def status(document: dict) -> str:
    tags = [element.tag for element in elements(document)]
    if not RESULT_NAME_PATTERN.fullmatch(document["file_name"]):
        return "bad_name"
    return (
        "ok" if "itineraryFullDetail" in tags else "no_detail" if tags else "malformed"
    )


def _get_last_attributes(
    preceding: list[ElementTree.Element], tag: str, *names: str
) -> list:
    """Return the named attributes of the last ``tag`` element, or all nulls if it or any attribute is missing."""
    values = [
        [element.get(name) for name in names]
        for element in preceding
        if element.tag == tag
    ]
    return values[-1] if values and None not in values[-1] else [None] * len(names)


def segments(document: dict) -> list[dict]:
    """Parse valid and rejected segments by looking back from each aircraft element to the start of its solution."""
    if status(document) != "ok":
        return []
    query_type, flight_type, batch_number = RESULT_NAME_PATTERN.fullmatch(
        document["file_name"]
    ).groups()
    all_elements = elements(document)
    solution_starts = find_solution_starts(document)
    records = []
    for index, aircraft in enumerate(all_elements):
        prior_starts = (
            [start for start in solution_starts if start < index]
            if aircraft.tag == "aircraft"
            else []
        )
        if not prior_starts:
            continue
        preceding = all_elements[prior_starts[-1] : index]
        carrier, flight_number = _get_last_attributes(
            preceding, "flight", "carrier", "number"
        )
        origin, destination, departure, arrival = _get_last_attributes(
            preceding, "leg", "origin", "destination", "departure", "arrival"
        )
        checks = {
            "flight": carrier,
            "leg": origin and destination,
            "aircraft": {"name", "width"} <= set(aircraft.attrib),
        }
        records.append(
            {
                "doc_id": document["doc_id"],
                "position": index + 1,
                "workbook_id": document["workbook_id"],
                "flight_type": flight_type,
                "query_type": query_type,
                "batch_number": int(batch_number),
                "solution_id": len(prior_starts),
                "origin": origin,
                "destination": destination,
                "flight_no": None if carrier is None else carrier + flight_number,
                "airline_code": carrier,
                "aircraft": aircraft.get("name"),
                "width": aircraft.get("width"),
                "departure_time": departure,
                "arrival_time": arrival,
                "reason": next(
                    (tag for tag, is_valid in checks.items() if not is_valid), None
                ),
            }
        )
    return records


def parse_valid_segments(documents: list[dict]) -> list[dict]:
    return [
        segment
        for document in documents
        for segment in segments(document)
        if not segment.pop("reason")
    ]


def entries(documents: list[dict]) -> list[dict]:
    attribute_by_column = {"code": "code", "name": "name", "short_name": "shortName"}
    attribute_by_column |= {
        name: name for name in ("country", "city", "latitude", "longitude", "width")
    }
    return [
        {"doc_id": document["doc_id"], "position": position, "kind": element.tag}
        | {
            column: (
                element.get(attribute)
                if attribute in ENTRY_ATTRIBUTES[element.tag]
                else None
            )
            for column, attribute in attribute_by_column.items()
        }
        for document in sorted(documents, key=lambda d: d["doc_id"])
        for position, element in enumerate(elements(document), 1)
        if element.tag in ENTRY_ATTRIBUTES
    ]
