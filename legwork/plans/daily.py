"""The end-to-end daily job, from control sheets to published itineraries.

The output directory contains ``csv/run_day=<date>``, the Parquet snapshot ``latest``, and one
``runs/<run time>`` directory per run with its itineraries, reports, quarantine and fetched responses.
"""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from legwork.operators import accounting, dimensions, lake, parsing, statistics
from legwork.operators.planning import BATCH_SIZE, ControlSheets
from legwork.plans.planning import prepare_requests
from legwork.plans.processing import process
from legwork.schemas import PLACEHOLDER_COLUMNS
from legwork.session import run_concurrently
from legwork.sinks import lake_files, reporting_table
from legwork.sinks.csv_files import replace_csv
from legwork.sinks.latest import LatestSnapshot
from legwork.sinks.reporting_table import LoadResult, ReportingTable
from legwork.sinks.reports import write_findings, write_report
from legwork.sinks.staging import StagingTables
from legwork.sources.control_sheets import read_control_sheets
from legwork.sources.result_files import read_responses, read_result_files
from legwork.sources.search_service import ResponseSource, SearchService
from legwork.sources.tables import read_table
from legwork.storage import Location, WorkFolder, resolve_output_folder

log = logging.getLogger(__name__)

RUN_TIME = "2026-03-16 23:00:00"
RUN_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
MAX_FAILED_SHARE = 0.2


@dataclass(frozen=True)
class RunOptions:
    """Options for a run. ``run_time`` (UTC) is passed in rather than read from the clock, so reruns are reproducible.

    ``pooled`` selects the legacy rollup by solution number alone. ``all_reports`` enables the optional
    reports. If ``lake_dir`` is set, the run is added to the lake in that directory. An online run
    publishes nothing if more than ``max_failed_share`` of its requests fail.
    """

    run_time: str
    batching: bool = True
    refresh_table: bool = True
    write_files: bool = True
    clean_up: bool = True
    pooled: bool = False
    all_reports: bool = False
    lake_dir: str | None = None
    max_failed_share: float = MAX_FAILED_SHARE

    def __post_init__(self):
        if (
            datetime.strptime(self.run_time, RUN_TIME_FORMAT).strftime(RUN_TIME_FORMAT)
            != self.run_time
        ):
            raise ValueError(
                f"run_time must be written as yyyy-MM-dd HH:mm:ss, not {self.run_time!r}"
            )

    @property
    def run_day(self) -> str:
        return self.run_time[:10]

    @property
    def run_name(self) -> str:
        return self.run_time.replace(" ", "T").replace(":", "")


@dataclass(frozen=True)
class RunResult:
    """A run's published rows, table refresh result, work folder (if retained) and phase durations."""

    itineraries: DataFrame
    table_load: LoadResult | None
    work_folder: str | None
    phase_seconds: dict[str, float]


@contextmanager
def _timed_phase(name: str, seconds: dict[str, float]) -> Iterator[None]:
    start = time.monotonic()
    yield
    seconds[name] = time.monotonic() - start
    log.info("Phase '%s' took %.1f s", name, seconds[name])


def _fetch_pending_responses(
    requests: DataFrame, service: ResponseSource, run: str, max_failed_share: float
) -> DataFrame:
    """Send the requests that no earlier attempt at this run got a usable answer for; returns all saved answers."""
    spark = requests.sparkSession
    results_dir = f"{run}/results"
    report_path = f"{run}/reports/failed_requests"
    is_rerun = Location(spark, results_dir).exists()
    pending_requests = (
        parsing.find_pending_requests(requests, read_result_files(spark, results_dir))
        if is_rerun
        else requests
    )
    outcomes = service.fetch(pending_requests, results_dir)
    failed_count = write_findings(
        outcomes.where(col("status") == "failed"), report_path
    )
    planned_count = requests.count()
    if failed_count > max_failed_share * planned_count:
        # Continuing would overwrite the published data with a partial result.
        raise RuntimeError(
            f"The search service left {failed_count} of {planned_count} requests unanswered; see {report_path}"
        )
    sent_count, mean_seconds = outcomes.agg(count("*"), avg("seconds")).first()
    log.info(
        "Sent %d of %d requests, which took %.2f s on average",
        sent_count,
        planned_count,
        mean_seconds or 0,
    )
    return read_result_files(spark, results_dir)


def _build_additional_reports(
    requests: DataFrame,
    scanned_responses: DataFrame,
    segments: DataFrame,
    country_sheet: DataFrame,
    itineraries: DataFrame,
) -> dict[str, DataFrame]:
    published = lake.to_lake_schema(itineraries)
    return {
        "search_yield": parsing.search_yield(requests, scanned_responses),
        "parse_counts": parsing.parse_counts(scanned_responses, "file_name"),
        "table_sizes": dimensions.table_sizes(
            parsing.extract_entries(scanned_responses), country_sheet
        ),
        "batch_distribution": statistics.batch_sizes(segments),
        "top_routes": statistics.busiest_routes(segments),
        "segment_profile": statistics.profile_segments(segments),
        "cleaning": accounting.cleaning_summary(segments),
        "stops": lake.stop_shares(published),
        "durations": lake.summarise_run_durations(published),
    }


def _publish(
    itineraries: DataFrame,
    output_dir: str,
    options: RunOptions,
    table: ReportingTable | None,
) -> LoadResult | None:
    spark = itineraries.sparkSession

    def refresh_reporting_table() -> LoadResult | None:
        if not options.refresh_table:
            return None
        target = table or reporting_table.get_configured_table(spark, output_dir)
        load_result = reporting_table.refresh(
            target, lake.to_reporting_schema(itineraries)
        )
        write_report(
            load_result.as_report(spark),
            f"{output_dir}/runs/{options.run_name}/reports/table_load",
        )
        return load_result

    def replace_latest_snapshot() -> None:
        snapshot = LatestSnapshot(spark, output_dir)
        snapshot.replace(itineraries)
        snapshot.register()

    write_tasks = []
    if options.write_files:
        write_tasks += [
            partial(
                replace_csv,
                itineraries,
                f"{output_dir}/csv",
                f"run_day={options.run_day}",
            ),
            replace_latest_snapshot,
        ]
    if options.lake_dir:
        write_tasks.append(
            partial(lake_files.add_run, itineraries, options.lake_dir, options.run_name)
        )
    return run_concurrently(spark, refresh_reporting_table, *write_tasks)[0]


def run_daily(
    sheets: ControlSheets,
    country_sheet: DataFrame,
    responses: DataFrame | ResponseSource,
    output_dir: str,
    options: RunOptions,
    table: ReportingTable | None = None,
) -> RunResult:
    """Plan, parse, process and publish. ``responses`` is either saved documents or the service to fetch them from.

    Every output overwrites its previous version, so an interrupted run can be recovered by rerunning it.
    """
    spark = country_sheet.sparkSession
    phase_seconds = {}
    work_folder = WorkFolder(spark, "daily-run")
    run_dir = f"{output_dir}/runs/{options.run_name}"
    reports_dir = f"{run_dir}/reports"

    with _timed_phase("plan", phase_seconds):
        batch_size = BATCH_SIZE if options.batching else None
        requests = prepare_requests(
            sheets,
            options.run_day,
            batch_size,
            f"{work_folder.uri}/requests",
            reports_dir,
            work_folder,
        )
    if isinstance(responses, ResponseSource):
        with _timed_phase("fetch", phase_seconds):
            responses = _fetch_pending_responses(
                requests, responses, run_dir, options.max_failed_share
            )
    with _timed_phase("parse", phase_seconds):
        scanned_responses = work_folder.store(
            parsing.scan_responses(requests, responses, "sightings", "entries")
        )
        staging = StagingTables(
            spark, f"{work_folder.uri}/staging", f"{run_dir}/quarantine"
        )
        entries, _ = run_concurrently(
            spark,
            partial(parsing.entry_tables, scanned_responses),
            partial(staging.stage, scanned_responses),
        )
        segments = (
            staging.segments.read()
            .drop("doc_id")
            .withColumnRenamed("position", "segment_id")
        )
    with _timed_phase("process", phase_seconds):
        itineraries, _ = run_concurrently(
            spark,
            lambda: process(
                segments,
                entries,
                country_sheet,
                options.run_time,
                run_dir,
                options.pooled,
            ),
            lambda: write_report(
                statistics.flight_statistics(segments),
                f"{reports_dir}/flight_statistics",
            ),
        )
    with _timed_phase("publish", phase_seconds):
        table_load = _publish(itineraries, output_dir, options, table)
    if options.all_reports:
        with _timed_phase("report", phase_seconds):
            additional_reports = _build_additional_reports(
                requests, scanned_responses, segments, country_sheet, itineraries
            )
            run_concurrently(
                spark,
                *[
                    partial(write_report, df, f"{reports_dir}/{name}")
                    for name, df in additional_reports.items()
                ],
            )

    if options.clean_up:
        work_folder.remove()
    else:
        log.info("Kept the request and staging files in %s", work_folder.uri)
    return RunResult(
        itineraries,
        table_load,
        None if options.clean_up else work_folder.uri,
        phase_seconds,
    )


def daily_flight_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: str = RUN_TIME,
    *,
    online: bool = False,
    xml_dir: str | None = None,
    workbook_id: int | None = None,
    batching: bool = True,
    refresh_table: bool = True,
    write_files: bool = True,
    clean_up: bool = True,
    pooled: bool = False,
    all_reports: bool = False,
    lake_dir: str | None = None,
    max_failed_share: float = MAX_FAILED_SHARE,
) -> DataFrame:
    """Build itineraries from control sheets and search responses, and publish them to CSV, Parquet and a table.

    With ``online``, responses are fetched from the configured search service. Otherwise they are read from
    the XML files under ``xml_dir`` if it is set, or else from the ``result_documents`` table. Files outside
    ``workbook_id=<id>`` directories require ``workbook_id``.
    """
    responses = (
        SearchService.configured(spark)
        if online
        else read_responses(spark, data_dir, xml_dir, workbook_id)
    )
    flags = batching, refresh_table, write_files, clean_up, pooled, all_reports
    result = run_daily(
        read_control_sheets(spark, data_dir),
        read_table(spark, data_dir, "country_sheet"),
        responses,
        resolve_output_folder(spark, output_dir, "published"),
        RunOptions(run_time, *flags, lake_dir, max_failed_share),
    )
    return result.itineraries.drop(*PLACEHOLDER_COLUMNS)
