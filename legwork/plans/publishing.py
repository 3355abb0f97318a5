"""Jobs that publish the lake as files and as a table. Each job reads back its output and returns the main columns."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import lake
from legwork.schemas import STOPS
from legwork.sinks import catalog, reporting_table
from legwork.sinks.catalog import TableName
from legwork.sinks.csv_files import read_dated_csv, write_dated_csv
from legwork.sinks.latest import LatestSnapshot
from legwork.sources.tables import read_lake
from legwork.storage import resolve_output_folder

_ID_COLUMNS = ["row_id", "workbook_id"]
_FLIGHT_COLUMNS = ["flight_type", "flights", "num_stops"]
_JOURNEY_COLUMNS = ["airline_names", "departure_dt", "arrival_dt"]


def publish_dated_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV output per run day, keeping only each workbook's latest run of that day."""
    folder = resolve_output_folder(spark, output_dir, "csv")
    latest_daily_runs = lake.get_latest_daily_runs(read_lake(spark, data_dir))
    write_dated_csv(latest_daily_runs, folder)
    origin_columns = [
        "origin_iata",
        "origin_airport_name",
        "origin_iso_country_code",
        "origin_latitude",
    ]
    via_and_destination_columns = [
        "via_iata",
        "destination_iata",
        "destination_airport_name",
        "destination_country",
    ]
    output_columns = [
        *_ID_COLUMNS,
        "run_day",
        *_FLIGHT_COLUMNS,
        *origin_columns,
        *via_and_destination_columns,
        *_JOURNEY_COLUMNS,
        "duration",
        "updated",
    ]
    return read_dated_csv(spark, folder, latest_daily_runs.schema).select(
        *output_columns
    )


def publish_latest_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the entire ``latest`` subfolder with each workbook's latest run, casting all columns to strings."""
    snapshot = LatestSnapshot(
        spark, resolve_output_folder(spark, output_dir, "published")
    )
    snapshot.replace(lake.newest_runs(read_lake(spark, data_dir)))
    location_columns = [
        "origin_iata",
        "origin_country",
        "via_iata",
        "destination_iata",
        "destination_country",
    ]
    output_columns = [
        *_ID_COLUMNS,
        *_FLIGHT_COLUMNS,
        *location_columns,
        *_JOURNEY_COLUMNS,
        "duration_dt",
        "duration",
        "message",
        "updated",
    ]
    return snapshot.read().select(*output_columns)


def refresh_database_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the configured, typed reporting table and reload it with each workbook's latest run."""
    table = reporting_table.get_configured_table(spark)
    load_result = reporting_table.refresh(
        table, lake.to_reporting_schema(lake.newest_runs(read_lake(spark, data_dir)))
    )
    if load_result.failed:
        raise RuntimeError(f"Loading {load_result.table} failed") from load_result.error
    location_columns = [
        f"{stop}_{field}"
        for stop in STOPS
        for field in ("iata", "latitude", "longitude")
    ]
    return table.read(spark).select(
        *_ID_COLUMNS,
        *_FLIGHT_COLUMNS,
        *location_columns,
        *_JOURNEY_COLUMNS,
        "duration_dt",
        "duration",
        "updated",
    )


def register_lake(
    spark: SparkSession, data_dir: str, table: str = "flights.lake_itineraries"
) -> DataFrame:
    """Register the lake as a catalog table, or merge in the schema of new files, and return its column profile."""
    table_name = TableName.parse(table)
    catalog.crawl(spark, f"{data_dir}/lake_itineraries.parquet", table_name)
    return catalog.profile_columns(spark.table(str(table_name)))
