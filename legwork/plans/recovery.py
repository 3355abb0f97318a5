"""Recovery job that completes an interrupted run without losing published data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from legwork.functions.text import null_if_missing, number
from legwork.operators import lake, parsing, planning
from legwork.operators.lookups import lookup
from legwork.plans.daily import RUN_TIME, RunOptions
from legwork.plans.processing import process
from legwork.schemas import BATCH_KEY, PUBLISHED_COLUMNS
from legwork.session import run_concurrently
from legwork.sinks.latest import LatestSnapshot
from legwork.sinks.reports import write_findings
from legwork.sources.control_sheets import read_control_sheets
from legwork.sources.result_files import read_responses, read_result_files
from legwork.sources.search_service import ResponseSource, get_configured_source
from legwork.sources.tables import read_lake, read_table
from legwork.storage import Location, WorkFolder, resolve_output_folder

_COLUMNS = ["workbook_id", *PUBLISHED_COLUMNS]
_OUTPUT_COLUMNS = (
    "flight_type flights num_stops origin_iata origin_airport_name origin_country via_iata destination_iata "
    "destination_airport_name destination_country airline_names aircrafts departure_dt arrival_dt"
).split()


def _scan_valid_responses(requests: DataFrame, documents: DataFrame) -> DataFrame:
    return parsing.scan_responses(requests, documents, "sightings", "entries").where(
        col("status") == "ok"
    )


def _fetch_and_merge_responses(
    requests: DataFrame,
    saved_responses: DataFrame,
    service: ResponseSource,
    results_dir: Location,
    work_folder: WorkFolder,
) -> DataFrame:
    """The saved answers that are usable, and the usable ones of what the other requests get when they are sent."""
    spark = requests.sparkSession
    valid_saved_responses = work_folder.store(
        _scan_valid_responses(requests, saved_responses)
    )
    pending_requests = requests_to_send = work_folder.store(
        requests.join(valid_saved_responses, BATCH_KEY, "left_anti")
    )
    if results_dir.exists():
        requests_to_send = parsing.find_pending_requests(
            pending_requests, read_result_files(spark, results_dir.uri)
        )
    service.fetch(requests_to_send, results_dir.uri)
    return valid_saved_responses.unionByName(
        work_folder.store(
            _scan_valid_responses(
                pending_requests, read_result_files(spark, results_dir.uri)
            )
        )
    )


def _load_latest_published(
    spark: SparkSession, data_dir: str, folder: str
) -> LatestSnapshot:
    snapshot = LatestSnapshot(spark, folder)
    if not snapshot.exists():
        snapshot.replace(lake.newest_runs(read_lake(spark, data_dir)).select(*_COLUMNS))
    snapshot.register()
    return snapshot


def finish_and_publish_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: str = RUN_TIME,
    xml_dir: str | None = None,
    workbook_id: int | None = None,
    service: ResponseSource | None = None,
) -> DataFrame:
    """Send only the requests without a valid response, then publish the workbooks whose responses are complete.

    A complete workbook's rows in ``latest`` are replaced even if it has no itineraries. Other workbooks keep their
    rows, and ``reports/held_back`` lists their pending requests. If ``latest`` does not exist, it is initialised from
    each workbook's latest run in the lake. New responses are saved in the run's folder, so a rerun doesn't refetch them.
    Returns the main columns of ``latest``, read through its catalog table.
    """
    options = RunOptions(run_time)
    folder = resolve_output_folder(spark, output_dir, "published")
    run_dir = Location(spark, f"{folder}/runs/{options.run_name}")
    service, saved_responses = service or get_configured_source(
        spark, data_dir
    ), read_responses(spark, data_dir, xml_dir, workbook_id)

    with WorkFolder(spark, "finish-run") as work_folder:
        requests = work_folder.store(
            planning.plan_requests(
                read_control_sheets(spark, data_dir), options.run_day
            )
        )
        responses, snapshot = run_concurrently(
            spark,
            lambda: _fetch_and_merge_responses(
                requests, saved_responses, service, run_dir / "results", work_folder
            ),
            lambda: _load_latest_published(spark, data_dir, folder),
        )
        pending_requests = requests.select(*BATCH_KEY).join(
            responses, BATCH_KEY, "left_anti"
        )
        write_findings(pending_requests, f"{run_dir.uri}/reports/held_back")
        complete_workbooks = lookup(
            requests.select("workbook_id").subtract(
                pending_requests.select("workbook_id")
            )
        )

        responses = responses.join(complete_workbooks, "workbook_id", "left_semi")
        segments = (
            parsing.valid_segments(responses)
            .drop("doc_id")
            .withColumnRenamed("position", "segment_id")
        )
        entries = parsing.entry_tables(responses, order=parsing.FILE_KEY)
        new_itineraries = process(
            work_folder.store(segments),
            entries,
            read_table(spark, data_dir, "country_sheet"),
            run_time,
            run_dir.uri,
        )

        is_replaced = col("workbook_id").cast("long") == col("complete")
        retained_itineraries = snapshot.read().join(
            complete_workbooks.toDF("complete"), is_replaced, "left_anti"
        )
        snapshot.replace(
            retained_itineraries.select(*_COLUMNS).union(
                lake.cast_to_strings(new_itineraries).select(*_COLUMNS)
            )
        )

    return spark.table(str(snapshot.table)).select(
        col("workbook_id").cast("long"),
        *[null_if_missing(name).alias(name) for name in _OUTPUT_COLUMNS],
        number("duration").alias("duration"),
        "updated",
    )
