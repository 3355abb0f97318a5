"""Tests for resuming an interrupted run, using synthetic saved results and recorded service responses."""

import pyarrow.parquet as pq

from legwork.plans import planning, recovery
from legwork.schemas import PUBLISHED_COLUMNS
from legwork.sources.search_service import Response, SearchService
from tests.support import collect_sorted_values, write_tables
from tests.test_daily_run import RESPONSE_XML, report
from tests.test_planning import SINGLE_VALUE_PARAMS

GOOD = RESPONSE_XML.decode()
NO_SOLUTIONS = "<r><itineraryFullDetail/></r>"
# Workbook ID -> (saved response or None, service responses in order). Each workbook has one request.
CASES = {
    1: (GOOD, [(200, NO_SOLUTIONS)]),
    2: ("<cut", [(503, None), (None, None), (200, GOOD), (200, NO_SOLUTIONS)]),
    3: (None, [(200, NO_SOLUTIONS)]),
    4: (None, [(400, "<error/>"), (200, GOOD)]),
    5: (None, [(200, "<error/>"), (200, GOOD)]),
    6: (None, [(429, None)] * 3 + [(200, GOOD)]),
    7: (None, []),
}


def write_interrupted_run(data_dir) -> str:
    request = {"flight_type": "J", "origins": ["FCO"], "destinations": []}
    return write_tables(
        data_dir,
        role_sheet=[
            {"workbook_id": n, "iata_code": "FCO", "origin_mark": "X"} for n in CASES
        ],
        type_sheet=[{"workbook_id": n, "code": "J", "selected": "X"} for n in CASES],
        parameter_sheet=[
            {"workbook_id": n, **row} for n in CASES for row in SINGLE_VALUE_PARAMS
        ],
        country_sheet=[{"code": "IT", "name": "Italy"}],
        result_documents=[
            {"workbook_id": n, "body": saved}
            for n, (saved, _) in CASES.items()
            if saved
        ],
        service_replies=[
            {"workbook_id": n, "http_status": status, "body": body, **request}
            for n, (_, responses) in CASES.items()
            for status, body in responses
        ],
        lake_itineraries=[
            {
                "workbook_id": n,
                "flights": flights,
                "updated": f"2026-03-0{day} 00:00:00",
            }
            for n in [*CASES, 8]
            for day, flights in [(1, "older"), (2, "old")]
        ],
    )


def test_replay_follows_retry_policy(spark, tmp_path):
    fetched_df = planning.fetch_search_results(
        spark, write_interrupted_run(tmp_path / "in"), str(tmp_path / "out")
    )
    assert collect_sorted_values(
        fetched_df, "workbook_id", "status", "attempts", "error"
    ) == [
        (1, "saved", 1, None),
        (2, "saved", 3, None),
        (3, "saved", 1, None),
        (4, "failed", 1, "HTTP 400"),
        (5, "saved", 1, None),
        (6, "failed", 3, "HTTP 429"),
        (7, "failed", 0, "not recorded"),
    ]
    progress_df = planning.resume_stopped_run(
        spark, str(tmp_path / "in"), xml_dir=str(tmp_path / "out/results")
    )
    statuses = [
        status
        for _, status in collect_sorted_values(progress_df, "workbook_id", "status")
    ]
    assert statuses == [
        "done",
        "done",
        "done",
        "absent",
        "no_detail",
        "absent",
        "absent",
    ]


def test_publishes_complete_workbooks_and_refetches_only_incomplete_ones(
    spark, tmp_path
):
    data_dir = write_interrupted_run(tmp_path / "in")
    output_dir = tmp_path / "out"
    call_log = tmp_path / "calls"
    published_df = recovery.finish_and_publish_run(spark, data_dir, str(output_dir))
    assert collect_sorted_values(
        published_df, "workbook_id", "flights", "duration"
    ) == [
        (1, "AZ1", 415.92),
        (2, "AZ1", 415.92),
        *[(workbook_id, "old", None) for workbook_id in range(4, 9)],
    ]
    assert collect_sorted_values(
        report(spark, output_dir, "held_back"), "workbook_id"
    ) == [(4,), (5,), (6,), (7,)]
    assert pq.read_table(output_dir / "latest").schema.names == [
        "workbook_id",
        *PUBLISHED_COLUMNS,
    ]
    assert not list(output_dir.glob("_superseded/*"))

    def send(request: bytes) -> Response:
        with call_log.open("a") as log_file:
            log_file.write("x")
        return Response(200, RESPONSE_XML)

    published_df = recovery.finish_and_publish_run(
        spark, data_dir, str(output_dir), service=SearchService(send)
    )
    assert collect_sorted_values(published_df, "workbook_id", "flights") == [
        *[(n, "AZ1") for n in (1, 2, 4, 5, 6, 7)],
        (8, "old"),
    ]
    assert len(call_log.read_text()) == 4
