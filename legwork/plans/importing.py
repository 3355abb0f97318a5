"""Import the files published by the legacy job."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, max_by, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from legwork.functions import times
from legwork.functions.text import matches, null_if_missing
from legwork.operators.lookups import MeasuredCheckpoint, lookup, measure
from legwork.schemas import ITINERARY_COLUMNS, PUBLISHED_COLUMNS, RUN_KEY, TABLE_SCHEMAS
from legwork.sinks.lake_files import write_run
from legwork.sinks.reports import write_findings
from legwork.sources.headed_files import read_files_with_headers
from legwork.storage import Location, WorkFolder, glob_literal, resolve_output_folder

_OUTPUT_PLACEHOLDER_COLUMNS = [
    "departure_time_local",
    "transport_mode",
    "freighter_capacity_pct_change",
]
_RUN_COPY_KEY = ["path", "updated"]


def _with_source(lake: Location) -> DataFrame:
    """Read the lake with its ``source`` column, which is null for rows that were not imported."""
    schema = StructType(
        [*TABLE_SCHEMAS["lake_itineraries"], StructField("source", StringType())]
    )
    paths = [glob_literal(lake.uri)] if lake.exists() else []
    return lake.spark.read.schema(schema).parquet(*paths)


def _filter_selected_copies(
    rows: DataFrame, chosen: MeasuredCheckpoint, passed_over: MeasuredCheckpoint
) -> DataFrame:
    """Keep the selected run copies by joining against the smaller key set. If it is small, no wide rows are shuffled."""
    copy_keys, join_type = (
        (chosen, "left_semi")
        if chosen.count <= passed_over.count
        else (passed_over, "left_anti")
    )
    return (
        rows.dropna(subset="updated")
        .join(copy_keys.lookup, _RUN_COPY_KEY, join_type)
        .select(*rows.drop("path").columns)
    )


def import_published_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_id: int | None = None,
) -> DataFrame:
    """Import the CSV (with headers) and Parquet files under ``data_dir`` into the lake table in ``output_dir``.

    Files must be in ``workbook_id=<id>`` directories or all belong to the given workbook. Each run is loaded once,
    preferring Parquet over CSV, and runs already in the lake are skipped. Files that are unreadable or have a row with
    no valid update time are listed in ``reports/unreadable_files``. Returns the main columns of all imported rows.
    """
    target_dir = resolve_output_folder(spark, output_dir, "imported")
    lake = Location(spark, f"{target_dir}/lake_itineraries.parquet")
    has_valid_timestamp = matches("updated", ".{10} .{8}") & times.is_zoned_timestamp(
        concat("updated", lit("Z"))
    )
    error = coalesce(
        "error",
        when(has_valid_timestamp, None).otherwise("a row has no valid 'Updated'"),
    )

    with WorkFolder(spark, "import") as work_folder:
        raw_rows = work_folder.store(
            read_files_with_headers(spark, data_dir, workbook_id)
        )
        run_copies = work_folder.store(
            raw_rows.select(*RUN_KEY, "path", "source", error.alias("error")).distinct()
        )
        unreadable_files = (
            run_copies.dropna(subset="error")
            .select("workbook_id", "path", "error")
            .distinct()
        )
        write_findings(unreadable_files, f"{target_dir}/reports/unreadable_files")

        existing_runs = lookup(_with_source(lake).select(*RUN_KEY).distinct())
        new_copies = run_copies.join(unreadable_files, "path", "left_anti").join(
            existing_runs, RUN_KEY, "left_anti"
        )
        preferred_path = max_by(
            "path", struct(col("source") == "parquet", "path")
        ).alias("path")
        selected_copies = measure(
            new_copies.groupBy(*RUN_KEY).agg(preferred_path).select(*_RUN_COPY_KEY)
        )
        if selected_copies.count:
            skipped_copies = measure(
                run_copies.select(*_RUN_COPY_KEY).join(
                    selected_copies.rows, _RUN_COPY_KEY, "left_anti"
                )
            )
            filter_copies = partial(
                _filter_selected_copies,
                chosen=selected_copies,
                passed_over=skipped_copies,
            )
            candidate_rows = raw_rows.select(
                "workbook_id", *PUBLISHED_COLUMNS, "source", "path"
            )
            write_run(
                candidate_rows, lake.uri, f"import-{uuid.uuid4().hex}", filter_copies
            )

    output_columns = [
        "flight_type",
        *ITINERARY_COLUMNS,
        *_OUTPUT_PLACEHOLDER_COLUMNS,
        "updated",
    ]
    imported_rows = _with_source(lake).dropna(subset="source")
    return imported_rows.select(
        "workbook_id",
        "source",
        *[null_if_missing(name).alias(name) for name in output_columns],
    )
