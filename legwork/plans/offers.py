"""Jobs that analyse the published offers and how they change between runs."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import history, lake, offers
from legwork.sinks.history_table import HistoryTable
from legwork.sources.tables import read_lake
from legwork.storage import resolve_output_folder


def country_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the current service for each country pair, using each workbook's latest run."""
    return offers.summarise_country_pairs(lake.newest_runs(read_lake(spark, data_dir)))


def fastest_itineraries(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the fastest distinct flight combinations for each flight type and airport pair."""
    return offers.fastest_options(read_lake(spark, data_dir), count)


def undominated_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal itineraries, preferring later departures, earlier arrivals and fewer legs."""
    return offers.find_pareto_optimal_options(read_lake(spark, data_dir))


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport pair's first transfer airports, with the detour ratio for each."""
    return offers.compute_detours(read_lake(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the itineraries whose duration is an outlier for their airport pair."""
    return offers.find_duration_outliers(read_lake(spark, data_dir))


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers that each run added, removed or changed compared with its workbook's previous run."""
    return history.diff_consecutive_runs(read_lake(spark, data_dir))


def route_availability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's availability periods across a workbook's consecutive runs."""
    return history.find_route_availability_periods(read_lake(spark, data_dir))


def capacity_change_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in passenger and freighter offers per destination country."""
    return history.capacity_changes(read_lake(spark, data_dir))


def itinerary_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the lake into the full itinerary history table in ``loads`` batches of whole run days."""
    table = HistoryTable(spark, resolve_output_folder(spark, output_dir, "history"))
    for batch in lake.split_by_date_range(read_lake(spark, data_dir), loads):
        table.merge(batch)
    return table.read()
