"""End-to-end tests for the daily job."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from legwork.plans import daily, serving, streams
from legwork.plans.daily import RUN_TIME, RunOptions, run_daily
from legwork.plans.processing import PROCESSING_TIME
from legwork.plans.processing_sql import PROCESS_STAGED_SEGMENTS_SQL
from legwork.plans.reports_sql import (
    FLIGHT_STATISTICS_REPORT_SQL,
    PROCESSING_STAGE_REPORT_SQL,
    UNKNOWN_JOIN_KEYS_SQL,
)
from legwork.schemas import PLACEHOLDER_COLUMNS, PUBLISHED_COLUMNS
from legwork.session import settings
from legwork.sinks.csv_files import read_dated_csv
from legwork.sinks.reporting_table import JdbcTable, get_configured_table
from legwork.sinks.versions import DataSet
from legwork.sources.control_sheets import read_control_sheets
from legwork.sources.search_service import Response, SearchService
from legwork.sources.tables import read_documents, read_table
from legwork.storage import WorkFolder, get_shared_folder
from tests import by_hand
from tests.support import (
    NO_BROADCAST,
    make_arrow_table,
    assert_same_rows,
    run_sql,
    read_table_rows,
    collect_sorted_values,
)

ITINERARIES_SQL = PROCESS_STAGED_SEGMENTS_SQL.replace(PROCESSING_TIME, RUN_TIME)

# Synthetic search response.
RESPONSE_XML = b"""<r><city code="ROM" country="IT"/><airport code="FCO" city="ROM"/><airport code="CIA" city="ROM"/>
<carrier code="AZ" name="Aria"/><itineraryFullDetail><solution><flight carrier="AZ" number="1"/>
<leg origin="FCO" destination="CIA" departure="2026-03-27T14:55+01:00" arrival="2026-04-14T00:50+03:00"/>
<aircraft name="Jet" width="N"/></solution></itineraryFullDetail></r>"""


def build_expected_tables(data_dir: str) -> dict:
    """Build the expected segment and entry tables from the latest response to each planned request."""
    versions = by_hand.group_versions_by_file(
        read_table_rows(data_dir, "result_documents")
    )
    latest_docs = [
        versions[name][-1]
        for name in map(by_hand.answer_file, by_hand.requests(data_dir))
        if name in versions
    ]
    rows = {
        "staged_segments": [
            segment | {"segment_id": segment["position"]}
            for segment in by_hand.parse_valid_segments(latest_docs)
        ]
    }
    for kind in ("airport", "city", "carrier"):
        rows[f"{kind}_entries"] = [
            entry for entry in by_hand.entries(latest_docs) if entry["kind"] == kind
        ]
    return {name: make_arrow_table(name, table) for name, table in rows.items()}


def run(spark, data_dir, output_dir, response_source=None, table=None, **options):
    sheets = read_control_sheets(spark, data_dir)
    countries = read_table(spark, data_dir, "country_sheet")
    response_source = response_source or read_documents(spark, data_dir)
    return run_daily(
        sheets,
        countries,
        response_source,
        str(output_dir),
        RunOptions(RUN_TIME, **options),
        table,
    )


def report(spark, output_dir, name):
    return DataSet(spark, f"{output_dir}/runs/2026-03-16T230000/reports/{name}").read()


def test_itineraries_and_reports_match_sql(spark, any_dir, empty_dir, tmp_path):
    tables = build_expected_tables(any_dir)
    expected = run_sql(any_dir, ITINERARIES_SQL, **tables)
    assert expected.num_rows or any_dir == empty_dir
    assert_same_rows(daily.daily_flight_run(spark, any_dir, str(tmp_path)), expected)

    reports = {
        "flight_statistics": FLIGHT_STATISTICS_REPORT_SQL,
        "unknown_codes": UNKNOWN_JOIN_KEYS_SQL,
    }
    for name, sql in reports.items():
        assert_same_rows(report(spark, tmp_path, name), run_sql(any_dir, sql, **tables))
    stages = report(spark, tmp_path, "stages")
    counts = stages.drop("column_count", "added_columns")
    assert_same_rows(counts, run_sql(any_dir, PROCESSING_STAGE_REPORT_SQL, **tables))
    schema_changes = collect_sorted_values(
        stages, "step", "column_count", "added_columns"
    )
    assert [count for _, count, _ in schema_changes] == [14, 18, 22, 23, 25, 30, 31, 32]
    assert [schema_changes[step][2] for step in (0, 3, 7)] == [
        [],
        ["airline_name"],
        ["destination_country"],
    ]


def test_itineraries_match_sql_with_broadcast_disabled(spark, messy_dir):
    with settings(spark, NO_BROADCAST):
        published = daily.daily_flight_run(
            spark, messy_dir, refresh_table=False, write_files=False
        )
    assert_same_rows(
        published,
        run_sql(messy_dir, ITINERARIES_SQL, **build_expected_tables(messy_dir)),
    )


def test_rerun_after_interruption_is_complete_and_idempotent(
    spark, small_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table = get_configured_table(spark)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(daily, "replace_csv", raise_interrupt)
        run(spark, small_dir, tmp_path, table=table)
    run(spark, small_dir, tmp_path, table=table)
    result = run(spark, small_dir, tmp_path, table=table)

    itineraries = result.itineraries
    latest = spark.read.parquet(f"{tmp_path}/latest")
    assert_same_rows(
        read_dated_csv(spark, f"{tmp_path}/csv", itineraries.schema).drop("run_day"),
        itineraries.replace("", None),
    )
    assert (
        itineraries.count()
        == latest.count()
        == table.count(spark)
        == result.table_load.row_count
        > 0
    )
    assert (
        set(PUBLISHED_COLUMNS)
        <= {name for name, dtype in latest.dtypes if dtype == "string"}
        == set(latest.columns)
    )
    assert set(collect_sorted_values(latest, *PLACEHOLDER_COLUMNS)) == {("None",) * 21}
    expected_dtypes = {
        ("num_stops", "int"),
        ("via_latitude", "double"),
        ("duration_dt", "string"),
    }
    assert expected_dtypes <= set(table.read(spark).dtypes)


def test_failed_table_load_is_reported_and_files_are_still_written(
    spark, small_dir, tmp_path, monkeypatch
):
    work_folder = WorkFolder(spark, "watched")
    monkeypatch.setattr(daily, "WorkFolder", lambda *_: work_folder)
    result = run(
        spark,
        small_dir,
        tmp_path,
        table=JdbcTable("itineraries", {"url": "jdbc:nothing:here"}),
    )
    assert (
        result.table_load.failed
        and report(spark, tmp_path, "table_load").first()["error"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/latest").count()
        == result.itineraries.count()
        > 0
    )
    assert list(tmp_path.glob("csv/run_day=2026-03-16/*.csv"))
    assert not work_folder.exists()


def test_online_run_with_all_flags_disabled(spark, small_dir, tmp_path):
    response = Response(200, RESPONSE_XML)
    options = dict.fromkeys(
        ["batching", "refresh_table", "write_files", "clean_up"], False
    )
    result = run(
        spark, small_dir, tmp_path, SearchService(lambda request: response), **options
    )

    work_folder = Path(result.work_folder.removeprefix("file:"))
    requests = list(work_folder.glob("requests/*/query*.xml"))
    actual = collect_sorted_values(
        result.itineraries, "batch_number", "origin_country", "duration"
    )
    assert actual == [(1, "Italy", 415.92)] * len(requests)
    assert list(result.phase_seconds) == [
        "plan",
        "fetch",
        "parse",
        "process",
        "publish",
    ]
    assert requests and list(work_folder.glob("staging/segments/*/flight_type=*"))
    assert result.table_load is None
    assert [path.name for path in tmp_path.iterdir()] == ["runs"]


def test_runs_from_xml_files_populate_searchable_lake(spark, small_dir, tmp_path):
    requests = by_hand.requests(small_dir)
    for workbook_id, name in map(by_hand.answer_file, requests):
        response_path = tmp_path / "xml" / f"workbook_id={workbook_id}" / name
        response_path.parent.mkdir(parents=True, exist_ok=True)
        response_path.write_bytes(RESPONSE_XML)
    dir_options = {
        "xml_dir": f"{tmp_path}/xml",
        "lake_dir": f"{tmp_path}/lake_itineraries.parquet",
    }

    def run_at(run_time, **options):
        options |= {"refresh_table": False, "write_files": False}
        return daily.daily_flight_run(
            spark, small_dir, str(tmp_path), run_time, **dir_options, **options
        )

    run_at(RUN_TIME, all_reports=True)
    pooled = run_at("2026-03-17 23:00:00", pooled=True)
    workbook_counts = sorted(
        Counter(request["workbook_id"] for request in requests).items()
    )
    assert collect_sorted_values(pooled, "workbook_id", "num_stops") == workbook_counts
    assert (
        collect_sorted_values(
            report(spark, tmp_path, "durations"), "workbook_id", "with_duration"
        )
        == workbook_counts
    )
    assert (
        collect_sorted_values(
            report(spark, tmp_path, "cleaning"), "workbook_id", "rows_after"
        )
        == workbook_counts
    )

    matches = collect_sorted_values(
        serving.search_all_pages(spark, str(tmp_path), {"origin": "Italy"}),
        "row_id",
        "duration_hours",
    )
    assert len(set(matches)) == len(requests) + len(workbook_counts)
    assert {hours for _, hours in matches} == {415.92}
    latest_runs = collect_sorted_values(
        streams.stream_lake_discovery(spark, str(tmp_path)), "updated", "route_count"
    )
    assert latest_runs == [("2026-03-17 23:00:00", 1)] * len(workbook_counts)


def test_mostly_failed_fetch_publishes_nothing_and_rerun_retries_only_failed_requests(
    spark, small_dir, tmp_path
):
    requests = by_hand.requests(small_dir)
    call_log = tmp_path / "calls"
    failed_count = sum(request["flight_type"] != "F" for request in requests)

    def accept_only_cargo(request: bytes) -> Response:
        return Response(
            200 if b"<permittedServiceType>F<" in request else 403, RESPONSE_XML
        )

    def record_and_reject(request: bytes) -> Response:
        with call_log.open("a") as log_file:
            log_file.write("x")
        return Response(403, b"")

    for send in (accept_only_cargo, record_and_reject):
        with pytest.raises(
            RuntimeError,
            match=f"left {failed_count} of {len(requests)} requests unanswered",
        ):
            run(spark, small_dir, tmp_path, SearchService(send))
    assert (
        len(call_log.read_text()) == failed_count < len(requests)
        and not (tmp_path / "latest").exists()
    )


def test_unpartitioned_xml_dir_is_published_and_empty_rerun_clears_all_outputs(
    spark, small_dir, empty_dir, tmp_path
):
    workbook_id, name = by_hand.answer_file(by_hand.requests(small_dir)[0])
    (tmp_path / "xml").mkdir()
    (tmp_path / "xml" / name).write_bytes(RESPONSE_XML)
    output_dir = str(tmp_path / "out")
    lake_dir = f"{tmp_path}/lake_itineraries.parquet"
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("*.parquet"))

    def count_output_rows() -> list[int]:
        outputs = [
            spark.read.csv(f"{output_dir}/csv", header=True),
            spark.read.parquet(f"{output_dir}/latest"),
        ]
        outputs += [
            get_configured_table(spark, output_dir).read(spark),
            spark.read.parquet(lake_dir),
        ]
        return [df.count() for df in outputs]

    daily.daily_flight_run(
        spark,
        small_dir,
        output_dir,
        xml_dir=f"{tmp_path}/xml",
        workbook_id=workbook_id,
        lake_dir=lake_dir,
    )
    assert count_output_rows() == [1, 1, 1, 1]
    leftover_files = set(shared_dir.rglob("*.parquet")) - existing_files
    assert all(
        "request_xml" not in pq.read_schema(file).names for file in leftover_files
    )
    with pytest.raises(Exception, match="no workbook_id was given"):
        daily.daily_flight_run(spark, small_dir, output_dir, xml_dir=f"{tmp_path}/xml")
    run(
        spark,
        empty_dir,
        output_dir,
        SearchService(lambda request: Response(403, b"")),
        lake_dir=lake_dir,
    )
    assert count_output_rows() == [0, 0, 0, 0]


@pytest.mark.parametrize(
    "run_time", ["2026-03-16", "2026-3-16 23:00:00", "2026-02-30 00:00:00"]
)
def test_rejects_invalid_run_time(run_time):
    with pytest.raises(ValueError):
        RunOptions(run_time)
