"""Incremental route counts from the lake, and search demand compared with its available itineraries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_element_at

from legwork.functions import times
from legwork.functions.columns import coalesce_zero, with_columns_evaluated_once
from legwork.operators.lake import newest_runs
from legwork.operators.lookups import lookup
from legwork.operators.offers import route_counts
from legwork.operators.search import FILTER_ALIASES
from legwork.operators.search_log import parse_params_json
from legwork.schemas import COUNTRY_PAIR
from legwork.sinks.versions import DataSet, KeyedTable, workbook_partition_expr
from legwork.storage import checkpoint
from legwork.streaming.counting import update_distinct_counts
from legwork.streaming.runner import process_available

DEMAND_KEY = ["call_day", *COUNTRY_PAIR]


def update_route_counts(lake: DataFrame, folder: str) -> DataFrame:
    """Maintain row counts per country pair for each workbook's latest run.

    The stored counts are the only state, so superseded runs take up none. Adding to them is not
    idempotent, so each micro-batch uses its batch ID as the revision and is applied exactly once.
    """
    group_cols = ["workbook_id", *COUNTRY_PAIR, "updated"]
    table = KeyedTable(
        lake.sparkSession,
        f"{folder}/table",
        ["workbook_id"],
        workbook_partition_expr(lake.sparkSession),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = checkpoint(
            batch_df.groupBy(*group_cols).agg(count("*").alias("route_count"))
        )
        if table.exists():
            workbooks = lookup(counts.select("workbook_id").distinct())
            stored_counts = table.read(near=counts).join(
                workbooks, "workbook_id", "left_semi"
            )
            counts = (
                counts.unionByName(stored_counts)
                .groupBy(*group_cols)
                .agg(F.sum("route_count").alias("route_count"))
            )
        table.upsert(newest_runs(counts), revision=batch_id)

    process_available(lake.select(*group_cols), folder, process_batch)
    return table.read()


def update_search_demand(calls: DataFrame, lake: DataFrame, folder: str) -> DataFrame:
    """Maintain search call counts per UTC day and country pair, joined with itinerary counts from ``lake``.

    The lake can change even when no calls arrive, so itinerary counts are recomputed for all days on every run.
    """
    filter_cols = [
        try_element_at("members", lit(name)).alias(column)
        for name, column in FILTER_ALIASES.items()
    ]
    demand = (
        with_columns_evaluated_once(calls, members=parse_params_json("params"))
        .select("call_id", times.utc_day("called_at").alias("call_day"), *filter_cols)
        .dropna(subset=COUNTRY_PAIR)
    )
    conditions = {"calls": lit(True)}
    call_counts = update_distinct_counts(
        demand, folder, DEMAND_KEY, "unix_date(call_day)", "call_id", conditions
    )
    with_supply = call_counts.join(lookup(route_counts(lake)), COUNTRY_PAIR, "left")
    report = DataSet(calls.sparkSession, f"{folder}/with_supply")
    report.replace(
        with_supply.select(
            *DEMAND_KEY, "calls", coalesce_zero("route_count").alias("itineraries")
        )
    )
    return report.read()
