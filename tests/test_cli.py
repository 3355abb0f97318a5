"""Tests for the command-line interface."""

from datetime import datetime

import pyarrow.parquet as pq

from legwork import cli
from tests.support import read_table_rows


def test_daily_run_parses_flags_and_defaults_to_current_time():
    parser = cli.build_parser(datetime(2030, 1, 2, 3, 4, 5))
    options = parser.parse_args(
        ["daily_flight_run", "tables", "--no-batching", "--online"]
    )
    assert (options.run_time, options.online) == ("2030-01-02 03:04:05", True)
    assert (
        options.batching,
        options.refresh_table,
        options.write_files,
        options.clean_up,
    ) == (False, True, True, True)


def test_help_lists_every_job():
    help_text = cli.build_parser(datetime(2030, 1, 1)).format_help()
    assert (
        {"search_flights", "stream_lake_discovery"}
        < set(cli.discover_jobs())
        <= set(help_text.split())
    )


def test_save_option_writes_result_to_parquet(spark, messy_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "search_all_pages",
            messy_dir,
            "--params",
            '{"flight type": "F"}',
            "--save",
            str(tmp_path / "found"),
        ]
    )
    expected = {
        row["row_id"]
        for row in read_table_rows(messy_dir, "lake_itineraries")
        if row["flight_type"] == "F"
    }
    assert set(pq.read_table(tmp_path / "found")["row_id"].to_pylist()) == expected
