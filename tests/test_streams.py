"""Tests that streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from legwork.operators import parsing
from legwork.plans import streams, streams_sql
from legwork.session import settings
from legwork.sinks.versions import WORKBOOKS_PER_PART_SETTING, KeyedTable
from legwork.sources.tables import BATCH_BYTES_SETTING, read_segments
from legwork.streaming.documents import CurrentSegments
from legwork.streaming.runner import STATE_SETTINGS
from tests import by_hand
from tests.support import (
    assert_same_rows,
    append_file,
    run_sql,
    read_table_rows,
    collect_sorted_values,
    write_tables,
)

STREAMED_TABLES = {
    "stream_result_documents": ["result_documents"],
    "stream_lake_discovery": ["lake_itineraries"],
    "stream_segment_windows": ["staged_segments"],
    "stream_itinerary_assembly": ["staged_segments"],
    "stream_airport_dictionary": ["airport_entries", "city_entries"],
    "stream_search_demand": ["search_calls"],
}


def read_latest_documents(data_dir: str) -> list[dict]:
    return [
        versions[-1]
        for versions in by_hand.group_versions_by_file(
            read_table_rows(data_dir, "result_documents")
        ).values()
    ]


def run_batch_reference(name: str, data_dir: str):
    if name == "stream_result_documents":
        return by_hand.parse_valid_segments(read_latest_documents(data_dir))
    return run_sql(data_dir, getattr(streams_sql, f"{name.upper()}_SQL"))


def test_document_stream_matches_batch_in_single_run(spark, any_dir, tmp_path):
    assert_same_rows(
        streams.stream_result_documents(spark, any_dir, str(tmp_path)),
        run_batch_reference("stream_result_documents", any_dir),
    )
    statuses = [
        (document["doc_id"], by_hand.status(document))
        for document in read_latest_documents(any_dir)
    ]
    quarantined = collect_sorted_values(
        CurrentSegments(spark, str(tmp_path)).unusable_documents.read(),
        "doc_id",
        "status",
    )
    assert quarantined == sorted(
        row for row in statuses if row[1] in ("malformed", "bad_name")
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_with_out_of_order_input_restarts_and_crashes(
    spark, messy_dir, tmp_path, monkeypatch, name
):
    landing_dir = tmp_path / "in"
    tables = {
        table: read_table_rows(messy_dir, table) for table in STREAMED_TABLES[name]
    }
    for table, rows in tables.items():
        random.Random(3).shuffle(rows)
        (landing_dir / f"{table}.parquet").mkdir(parents=True)
    if name == "stream_search_demand":
        append_file(
            landing_dir,
            "lake_itineraries",
            read_table_rows(messy_dir, "lake_itineraries"),
        )

    def run_stream(*chunk_ids: int):
        for chunk_id in chunk_ids:
            for table, rows in tables.items():
                append_file(landing_dir, table, rows[chunk_id::5])
        return getattr(streams, name)(spark, str(landing_dir), str(tmp_path / "out"))

    def run_with_crash(chunk_id: int, after_writing: bool):
        original_upsert = KeyedTable.upsert

        def failing_upsert(*args, **kwargs):
            if after_writing:
                original_upsert(*args, **kwargs)
            raise OSError("stopped by the test")

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patched.setattr(KeyedTable, "upsert", failing_upsert)
            run_stream(chunk_id)

    assert run_stream().count() == 0
    run_stream(0)
    run_with_crash(1, after_writing=True)
    run_stream()
    run_with_crash(2, after_writing=False)
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert_same_rows(run_stream(3, 4), run_batch_reference(name, messy_dir))
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)


def test_restart_without_new_documents_skips_parsing(
    spark, small_dir, tmp_path, monkeypatch
):
    first_run_df = streams.stream_result_documents(spark, small_dir, str(tmp_path))
    monkeypatch.delattr(parsing, "scan_documents")
    assert_same_rows(
        streams.stream_result_documents(spark, small_dir, str(tmp_path)), first_run_df
    )


def test_unmet_demand_clears_once_rows_are_published(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        search_calls=[{"params": '{"origin": "Italy", "destination": "Kenya"}'}],
    )
    for published_count in (0, 1):
        demand_df = streams.stream_search_demand(spark, data_dir, str(tmp_path / "out"))
        assert collect_sorted_values(demand_df, "calls", "itineraries") == [
            (1, published_count)
        ]
        append_file(
            tmp_path / "in",
            "lake_itineraries",
            [{"origin_country": "Italy", "destination_country": "Kenya"}],
        )


def test_assembly_reads_legs_only_for_updated_workbooks(spark, tmp_path):
    leg = {"departure_time": "2026-03-15T10:00Z", "arrival_time": "2026-03-15T11:00Z"}
    with settings(spark, {WORKBOOKS_PER_PART_SETTING: "1"}):
        for workbook_id in (1, 2):
            append_file(
                tmp_path / "in",
                "staged_segments",
                [{"workbook_id": workbook_id, **leg}],
            )
            assembled_df = streams.stream_itinerary_assembly(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            )
            for file in tmp_path.glob("out/legs/*/*.parquet"):
                file.write_bytes(b"unreadable")
    assert collect_sorted_values(assembled_df, "workbook_id", "legs") == [
        (1, 1),
        (2, 1),
    ]


def test_stream_supports_partitioned_source_table(spark, messy_dir, tmp_path):
    read_segments(spark, messy_dir).write.partitionBy("flight_type").parquet(
        f"{tmp_path}/staged_segments.parquet"
    )
    window_counts_df = streams.stream_segment_windows(spark, str(tmp_path))
    assert_same_rows(
        window_counts_df, run_batch_reference("stream_segment_windows", messy_dir)
    )
