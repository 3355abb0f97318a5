"""Test the query plan properties needed at scale: predicate pushdown, few shuffles and size-checked broadcasts."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, lit, sha2, spark_partition_id

from legwork.network.links import Links
from legwork.operators import connections, groups, itineraries
from legwork.operators.groups import GROUP_LIMIT_SETTING
from legwork.operators.salting import salt_join_inputs
from legwork.operators.search_log import evaluate_search_calls
from legwork.plans import offers, processing, reports, schedules, serving
from legwork.session import TASK_ROWS_SETTING, get_parallelism, settings
from legwork.sources.tables import read_entries, read_lake, read_segments, read_table
from legwork.storage import checkpoint
from tests.support import NO_BROADCAST, NOON, collect_sorted_values, write_tables

LEG_SHUFFLE_PATTERN = r"Exchange hashpartitioning\(workbook_id.*?, (\d+)\)"


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_search_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(serving.search_flights(spark, small_dir, after=7))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert all(
        predicate in pushed_filters
        for predicate in ("EqualTo(origin_country,Italy)", "GreaterThan(row_id,7)")
    )
    assert "Exchange" not in plan and "via_iata" not in plan


def test_small_file_row_groups_are_read_in_parallel(spark, tmp_path):
    documents_df = spark.range(0, 30_000, 1, 1).select(
        sha2(col("id").cast("string"), 256).alias("body")
    )
    documents_df.write.option("parquet.block.size", 400_000).parquet(
        f"{tmp_path}/result_documents.parquet"
    )
    partition_ids = (
        read_table(spark, str(tmp_path), "result_documents")
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids.count() >= min(3, spark.sparkContext.defaultParallelism)


def test_roll_up_shuffles_once(spark, small_dir, plan_of):
    assert (
        plan_of(itineraries.roll_up(read_segments(spark, small_dir))).count("Exchange")
        == 1
    )


def run_with_ten_legs_per_task(spark, folder: Path, job, num_itineraries: int):
    """Run a job on two-leg itineraries with a 30-minute layover and a 45-minute minimum connection time."""
    times = [f"2026-03-01T{time}Z" for time in ("08:00", "09:00", "09:30", "11:00")]
    legs = [
        {
            "origin": "A",
            "destination": "B",
            "departure_time": times[0],
            "arrival_time": times[1],
        },
        {
            "origin": "B",
            "destination": "C",
            "departure_time": times[2],
            "arrival_time": times[3],
        },
    ]
    data_dir = write_tables(
        folder,
        staged_segments=[
            {**leg, "solution_id": solution_id}
            for solution_id in range(num_itineraries)
            for leg in legs
        ],
        parameter_sheet=[{"element_name": "minConnectionTime", "param_value": "45"}],
    )
    with settings(spark, {TASK_ROWS_SETTING: "10", GROUP_LIMIT_SETTING: "50"}):
        return job(spark, data_dir)


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_rule_check_partitions_scale_with_leg_count(
    spark, plan_of, tmp_path, tasks_per_core
):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    result_df = run_with_ten_legs_per_task(
        spark, tmp_path, reports.itinerary_rule_violations, 5 * num_tasks
    )
    assert re.findall(LEG_SHUFFLE_PATTERN, plan_of(result_df)) == [str(num_tasks)]
    assert (
        collect_sorted_values(result_df, "legs", "short_connections")
        == [(2, 1)] * 5 * num_tasks
    )


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_layover_partitions_scale_with_layover_count(
    spark, plan_of, tmp_path, monkeypatch, tasks_per_core
):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    plans = []
    monkeypatch.setattr(
        connections,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or checkpoint(df),
    )
    result_df = run_with_ten_legs_per_task(
        spark, tmp_path, schedules.layover_stats, 5 * num_tasks
    )
    assert re.findall(LEG_SHUFFLE_PATTERN, plans[0]) == [str(num_tasks)]
    assert collect_sorted_values(
        result_df, "airport", "connections", "median_minutes"
    ) == [("B", 5 * num_tasks, 30.0)]


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_layover_partitions_scale_with_itinerary_length(
    spark, plan_of, tmp_path, monkeypatch, tasks_per_core
):
    num_tasks = tasks_per_core * get_parallelism(spark)
    plans = []
    for module in (groups, connections):
        monkeypatch.setattr(
            module, "checkpoint", lambda df: plans.append(plan_of(df)) or checkpoint(df)
        )
    times = [
        (NOON + timedelta(minutes=30 * n)).isoformat() for n in range(20 * num_tasks)
    ]
    legs = [
        {
            "origin": "A",
            "destination": "A",
            "departure_time": departure,
            "arrival_time": arrival,
        }
        for departure, arrival in zip(times[::2], times[1::2])
    ]
    with settings(spark, {TASK_ROWS_SETTING: "10", GROUP_LIMIT_SETTING: "50"}):
        result_df = schedules.layover_stats(
            spark, write_tables(tmp_path, staged_segments=legs)
        )
    assert set(
        re.findall(r"Exchange \w+\((?!destination).*, (\d+)\), [A-Z]", "".join(plans))
    ) == {str(num_tasks)}
    assert collect_sorted_values(
        result_df, "airport", "connections", "median_minutes"
    ) == [("A", 10 * num_tasks - 1, 30.0)]


def test_enrichment_does_not_shuffle_segments(spark, small_dir, plan_of):
    plan = plan_of(processing.enriched_segments(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 3 and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        offers.duration_outliers,
        offers.undominated_itineraries,
        processing.enriched_segments,
        reports.requested_pair_coverage,
        reports.transformation_report,
        schedules.nearest_alternate_airports,
        schedules.onward_connections,
        serving.search_all_pages,
    ],
    ids=lambda job: job.__name__,
)
def test_all_joins_are_partitioned_equi_joins_above_broadcast_threshold(
    spark, small_dir, plan_of, job
):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(job(spark, small_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan)


def test_graph_traversal_deletes_previous_state_and_preserves_session_config(
    spark, tmp_path
):
    edges = spark.range(6).selectExpr("id as origin", "id + 1 as destination")
    original_conf = spark.conf.getAll
    network = Links(edges)
    step = network.step([count("*").alias("arrivals")], lit(True))
    first_state, _ = network.run(spark.range(1).toDF("airport"), step, 2)
    first_state_file = Path(first_state.inputFiles()[0].removeprefix("file:"))
    second_state, metrics = network.run(first_state, step, 2)
    assert (
        second_state.count() == metrics["rows"] == 5 and not first_state_file.exists()
    )
    assert second_state.sparkSession is spark and spark.conf.getAll == original_conf


def track_rows_read(spark, df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it across all jobs."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_processing_scans_segments_twice(spark, small_dir, tmp_path):
    segments, rows_read = track_rows_read(spark, read_segments(spark, small_dir))
    entries = read_entries(spark, small_dir)
    countries = read_table(spark, small_dir, "country_sheet")
    processing.process(
        segments, entries, countries, processing.PROCESSING_TIME, str(tmp_path)
    )
    assert rows_read.value == 2 * read_segments(spark, small_dir).count()


def test_search_call_evaluation_scans_lake_once(spark, small_dir):
    lake_df, rows_read = track_rows_read(spark, read_lake(spark, small_dir))
    evaluate_search_calls(
        read_table(spark, small_dir, "search_calls"), lake_df
    ).collect()
    assert rows_read.value == read_lake(spark, small_dir).count()


def test_hot_key_is_distributed_across_all_salts(spark):
    left_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) as key")
    right_df = spark.range(9000).toDF("key")
    with settings(spark, {GROUP_LIMIT_SETTING: "500"}):
        salted_df, replicated_df = salt_join_inputs(left_df, right_df, ["key"], ["id"])
    row_counts = [
        row["count"]
        for row in salted_df.join(replicated_df, ["key", "salt"])
        .groupBy("key", "salt")
        .count()
        .collect()
    ]
    assert sum(row_counts) == 9000 and max(row_counts) < 1.5 * 3000 / get_parallelism(
        spark
    )
