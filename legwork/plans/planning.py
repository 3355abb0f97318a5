"""Jobs that validate the control sheets, then plan and send the search requests."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from legwork.operators import parsing, planning
from legwork.operators.planning import BATCH_SIZE, ControlSheets
from legwork.schemas import BATCH_KEY
from legwork.session import run_concurrently
from legwork.sinks.csv_files import replace_csv
from legwork.sinks.reports import write_findings
from legwork.sinks.text_files import write_request_files
from legwork.sources import control_sheets
from legwork.sources.control_sheets import read_control_sheets
from legwork.sources.result_files import read_responses
from legwork.sources.search_service import ResponseSource, get_configured_source
from legwork.sources.tables import read_documents, read_table
from legwork.storage import WorkFolder, checkpoint, resolve_output_folder, store

log = logging.getLogger(__name__)

SEARCH_DATE = "2026-03-16"


def load_control_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the four sheets through CSV and return one row per cell, to show that values are preserved."""
    folder = resolve_output_folder(spark, output_dir, "sheets")

    def round_trip_sheet(name: str) -> DataFrame:
        replace_csv(read_table(spark, data_dir, name), folder, name)
        return control_sheets.unpivot_sheet(
            control_sheets.load_sheet(spark, f"{folder}/{name}", name), name
        )

    sheets = run_concurrently(
        spark, *[partial(round_trip_sheet, name) for name in control_sheets.SHEETS]
    )
    return reduce(DataFrame.union, sheets)


def import_control_sheets(
    spark: SparkSession, data_dir: str, exports_dir: str | None = None
) -> DataFrame:
    """Create the four sheet tables in ``data_dir`` from spreadsheet CSV exports and return one row per cell.

    Files are read from ``exports_dir``, which defaults to the ``exports`` subfolder. No table is overwritten.
    """
    exports_path = exports_dir or f"{data_dir}/exports"
    sheets = {
        name: control_sheets.load_spreadsheet_exports(spark, exports_path, name)
        for name in control_sheets.SHEETS
    }
    stored_sheets = {
        name: store(sheet, f"{data_dir}/{name}.parquet")
        for name, sheet in sheets.items()
    }
    return reduce(
        DataFrame.union,
        (
            control_sheets.unpivot_sheet(sheet, name)
            for name, sheet in stored_sheets.items()
        ),
    )


def airport_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each role sheet row's role from its marks. Rows with role 'none' are excluded from searches."""
    return planning.with_roles(read_table(spark, data_dir, "role_sheet")).drop(
        "origin_mark", "destination_mark"
    )


def parameter_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's request attributes and the number of rows that define each one."""
    return planning.request_attributes(read_table(spark, data_dir, "parameter_sheet"))


def parameter_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workbook defines every required parameter exactly once, a precondition for planning."""
    return planning.check_single_parameters(read_control_sheets(spark, data_dir))


def selected_flight_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's flight types with a status of selected, default or unknown."""
    return planning.type_selection(read_control_sheets(spark, data_dir))


def control_sheet_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors per workbook: wrong parameter counts, unknown types and invalid attribute names."""
    return planning.sheet_problems(read_control_sheets(spark, data_dir))


def prepare_requests(
    sheets: ControlSheets,
    search_date: str,
    batch_size: int | None,
    requests_dir: str,
    reports_dir: str,
    work_folder: WorkFolder,
) -> DataFrame:
    """Plan the requests, writing one file each to ``requests_dir`` and sheet validation errors to ``reports_dir``."""

    def plan_and_write_requests() -> DataFrame:
        requests = work_folder.store(
            planning.plan_requests(sheets, search_date, batch_size)
        )
        log.info(
            "Wrote %d requests to %s",
            write_request_files(requests, requests_dir),
            requests_dir,
        )
        return requests

    write_sheet_problems = partial(
        write_findings, planning.sheet_problems(sheets), f"{reports_dir}/sheet_problems"
    )
    return run_concurrently(
        sheets.roles.sparkSession, plan_and_write_requests, write_sheet_problems
    )[0]


def plan_search_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search_date: str = SEARCH_DATE,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Build batched XML requests from the control sheets, one file each, and report sheet validation errors."""
    folder = resolve_output_folder(spark, output_dir, "plan")
    sheets = read_control_sheets(spark, data_dir)
    work_folder = WorkFolder(spark, "requests")
    return prepare_requests(
        sheets,
        search_date,
        batch_size,
        f"{folder}/requests",
        f"{folder}/reports",
        work_folder,
    )


def unbatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's airports with batching disabled: one request per flight type and query type."""
    requests = planning.plan_requests(
        read_control_sheets(spark, data_dir), SEARCH_DATE, batch_size=None
    )
    return requests.drop("request_xml")


def fetch_search_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search_date: str = SEARCH_DATE,
    service: ResponseSource | None = None,
) -> DataFrame:
    """Send every planned request to the search service, save the responses, and return each request's status.

    If no endpoint is configured, responses are replayed from ``service_replies``; ``answered_by`` names the source.
    """
    service = service or get_configured_source(spark, data_dir)
    requests = planning.plan_requests(read_control_sheets(spark, data_dir), search_date)
    return service.fetch(
        requests, f"{resolve_output_folder(spark, output_dir, 'fetch')}/results"
    )


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search_date: str = SEARCH_DATE,
    xml_dir: str | None = None,
    workbook_id: int | None = None,
) -> DataFrame:
    """Report which planned requests have a valid saved response, and write request files for the rest.

    Responses are read from the ``result_documents`` table, or from a previous fetch's files under ``xml_dir``.
    """
    requests = checkpoint(
        planning.plan_requests(read_control_sheets(spark, data_dir), search_date)
    )
    progress = checkpoint(
        parsing.request_progress(
            requests, read_responses(spark, data_dir, xml_dir, workbook_id)
        )
    )
    pending_requests = requests.join(
        progress.where(col("status") != "done"), BATCH_KEY, "left_semi"
    )
    folder = f"{resolve_output_folder(spark, output_dir, 'resume')}/requests"
    log.info(
        "Wrote %d requests that must be sent again to %s",
        write_request_files(pending_requests, folder),
        folder,
    )
    return progress


def search_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise planned requests, response statuses and result counts for each search type."""
    requests = planning.plan_requests(read_control_sheets(spark, data_dir), SEARCH_DATE)
    request_keys = checkpoint(requests.select(*BATCH_KEY))
    return parsing.search_yield(
        request_keys,
        parsing.scan_responses(
            request_keys, read_documents(spark, data_dir), "sightings"
        ),
    )
