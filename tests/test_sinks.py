"""Tests for versioned datasets, CSV output, the reporting table, the catalog and the history table."""

import random
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from legwork.operators import lake as lake_rows
from legwork.plans import publishing
from legwork.plans.offers_sql import ITINERARY_HISTORY_UPSERT_SQL
from legwork.plans.publishing_sql import (
    PUBLISH_LATEST_PARQUET_SQL,
    REFRESH_DATABASE_TABLE_SQL,
)
from legwork.schemas import TABLE_SCHEMAS
from legwork.session import settings
from legwork.sinks import catalog, reporting_table
from legwork.sinks.csv_files import read_dated_csv, write_dated_csv
from legwork.sinks.history_table import HistoryTable
from legwork.sinks.lake_files import add_run
from legwork.sinks.latest import LatestSnapshot
from legwork.sinks.versions import DataSet, KeyedTable
from legwork.sources.tables import read_lake
from legwork.storage import Location, store
from tests.messy_tables import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    make_dataframe,
    append_file,
    run_sql,
    collect_sorted_values,
)


def make_failing_dataframe(spark):
    return spark.range(0, 100, 1, 4).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("stopped")).alias("id")
    )


def test_failed_write_keeps_previous_version(spark, tmp_path):
    dataset = DataSet(spark, str(tmp_path / "odd [name]"))
    with pytest.raises(FileNotFoundError):
        dataset.read()
    dataset.replace(spark.range(3))
    first_version_df = dataset.read()
    first_version_dir = dataset.location.glob("0*")[0]
    with pytest.raises(Exception, match="stopped"):
        dataset.replace(make_failing_dataframe(spark))
    assert dataset.read().count() == 3

    dataset.replace(spark.range(5))
    assert (dataset.read().count(), first_version_df.count(), dataset.superseded()) == (
        5,
        3,
        [first_version_dir],
    )


def test_upserts_match_dict_semantics(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["a", "b"], "a", ["kind"])
    expected = {}
    rng = random.Random(5)
    keys = [(a, b) for a in (None, 1, 2) for b in (None, "", "x")]
    for step in range(11):
        updates = {
            key: [(*key, rng.choice("FJ"), step)] * rng.randint(1, 2)
            for key in rng.sample(keys, 3)
        }
        deleted_keys = rng.sample(keys, 2)
        updates_df = spark.createDataFrame(
            sum(updates.values(), []), "a long, b string, kind string, step long"
        )
        table.upsert(
            updates_df, clear=spark.createDataFrame(deleted_keys, "a long, b string")
        )
        expected |= dict.fromkeys(deleted_keys, []) | updates
        assert sorted(collect_sorted_values(table.read(), "*"), key=repr) == sorted(
            sum(expected.values(), []), key=repr
        )
    assert len(table.superseded()) >= 11 - 3
    assert not any(
        Path(folder).name in file
        for folder in table.superseded()
        for file in table.read().inputFiles()
    )


def test_upsert_reads_and_writes_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id div 100")
    for batch_id in range(20):
        late_and_new_df = spark.range(max(100 * batch_id - 5, 0), 100 * batch_id + 100)
        table.upsert(late_and_new_df)
        assert (
            pq.read_table(max(tmp_path.iterdir())).num_rows
            == table.read(near=late_and_new_df).count()
            <= 200
        )
        # Corrupt the previous partition so the job fails if it is read again.
        for file in tmp_path.glob(f"*/part={batch_id - 1}/*.parquet"):
            file.write_bytes(b"unreadable")
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_upsert_skips_duplicate_and_stale_revisions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id % 2")
    for revision, row_count in [(1, 2), (1, 9), (4, 3), (2, 9)]:
        table.upsert(spark.range(row_count), revision=revision)
    assert table.read().count() == 3


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices("\",\\\n\r \t#'a\0é\u2028\ufeff", k=rng.randint(1, 6)))
            for _ in range(3000)
        ),
    ]
    df = make_dataframe(
        spark,
        "lake_itineraries",
        [
            {"flights": text, "dummy_column_6": text}
            for text in [*texts, "x" * 2_000_000]
        ],
    )
    write_dated_csv(df, str(tmp_path))
    assert_same_rows(
        read_dated_csv(spark, str(tmp_path), df.schema).drop("run_day"),
        df.replace("", None),
    )

    options = pyarrow.csv.ReadOptions(block_size=1 << 24), pyarrow.csv.ParseOptions(
        newlines_in_values=True
    )
    pyarrow_values = [
        pyarrow.csv.read_csv(path, *options)["flights"].to_pylist()
        for path in tmp_path.glob("*/*.csv")
    ]
    assert set(filter(None, texts)) <= set(sum(pyarrow_values, []))


def test_rewriting_a_day_overwrites_only_that_partition(spark, tmp_path):
    def write(**flights_by_day):
        rows = [
            {"updated": f"2026-03-0{day[-1]} 23:30:00", "flights": flights}
            for day, flights in flights_by_day.items()
        ]
        write_dated_csv(make_dataframe(spark, "lake_itineraries", rows), str(tmp_path))

    write(day1="kept", day2="old")
    write(day2="new")
    actual = collect_sorted_values(
        read_dated_csv(spark, str(tmp_path), TABLE_SCHEMAS["lake_itineraries"]),
        "run_day",
        "flights",
    )
    assert [(day.day, flights) for day, flights in actual] == [(1, "kept"), (2, "new")]


def test_latest_snapshot_is_overwritten_as_snappy_parquet_with_string_columns(
    spark, small_dir, messy_dir, tmp_path
):
    publishing.publish_latest_parquet(spark, small_dir, str(tmp_path))
    assert_same_rows(
        publishing.publish_latest_parquet(spark, messy_dir, str(tmp_path)),
        run_sql(messy_dir, PUBLISH_LATEST_PARQUET_SQL),
    )
    parquet_file = pq.ParquetFile(next(tmp_path.glob("latest/*.parquet")))
    assert parquet_file.schema_arrow.names == TABLE_SCHEMAS["lake_itineraries"].names
    assert set(map(str, parquet_file.schema_arrow.types)) == {"string"}
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_file_readers_and_sql_see_latest_snapshot_at_stable_path(spark, tmp_path):
    def get_row_counts() -> set[int]:
        recursive_df = spark.read.parquet(
            f"{tmp_path}/latest", recursiveFileLookup=True
        )
        return {
            pq.read_table(tmp_path / "latest").num_rows,
            recursive_df.count(),
            spark.table(str(latest.table)).count(),
        }

    LatestSnapshot(spark, str(tmp_path)).replace(spark.range(3))
    latest = LatestSnapshot(spark, str(tmp_path))
    latest.register()
    with pytest.raises(Exception, match="stopped"):
        latest.replace(make_failing_dataframe(spark))
    assert get_row_counts() == {3}
    for count in (5, 0):
        latest.replace(spark.range(count))
        assert get_row_counts() == {count}
    assert [
        pq.read_table(folder).num_rows for folder in tmp_path.glob("_superseded/*")
    ] == [3]
    assert not list(tmp_path.glob("_draft*"))


def test_snapshot_recovers_from_failure_between_renames(spark, tmp_path, monkeypatch):
    LatestSnapshot(spark, str(tmp_path)).replace(spark.range(3))
    original_rename = Location.rename

    def fail_on_final_rename(source: Location, target: Location):
        if target.uri == f"file:{tmp_path}/latest":
            raise OSError("stopped by the test")
        original_rename(source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Location, "rename", fail_on_final_rename)
        LatestSnapshot(spark, str(tmp_path)).replace(spark.range(5))
    assert LatestSnapshot(spark, str(tmp_path)).read().count() == 5


def test_numbers_are_published_without_scientific_notation(spark):
    df = spark.createDataFrame(
        [(44400.0,), (31536000.0,), (-0.01,), (None,)], "duration_dt double"
    )
    assert collect_sorted_values(lake_rows.cast_to_strings(df), "*") == [
        ("-0.01",),
        ("31536000.0",),
        ("44400.0",),
        ("None",),
    ]


def test_refresh_replaces_rows_and_preserves_table_metadata(
    spark, small_dir, messy_dir
):
    with settings(spark, {reporting_table.NAME_SETTING: "reporting.itineraries"}):
        publishing.refresh_database_table(spark, small_dir)
        spark.sql(
            "ALTER TABLE reporting.itineraries SET TBLPROPERTIES ('steward' = 'logistics')"
        )
        refreshed_df = publishing.refresh_database_table(spark, messy_dir)
    assert_same_rows(refreshed_df, run_sql(messy_dir, REFRESH_DATABASE_TABLE_SQL))
    assert (
        spark.table("reporting.itineraries").columns
        == TABLE_SCHEMAS["lake_itineraries"].names
    )
    assert ("steward", "logistics") in collect_sorted_values(
        spark.sql("SHOW TBLPROPERTIES reporting.itineraries"), "*"
    )


def test_refresh_over_jdbc(spark, small_dir, messy_dir, tmp_path):
    """Refresh a table in an in-memory Derby database embedded in the test JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    with settings(
        spark,
        {
            f"{reporting_table.JDBC_SETTING_PREFIX}url": "jdbc:derby:memory:reporting;create=true"
        },
    ):
        publishing.refresh_database_table(spark, small_dir)
        assert_same_rows(
            publishing.refresh_database_table(spark, messy_dir),
            run_sql(messy_dir, REFRESH_DATABASE_TABLE_SQL),
        )


def test_refresh_reports_load_failures(spark, messy_dir):
    table = reporting_table.get_configured_table(spark)
    assert reporting_table.refresh(table, spark.range(3)).row_count == 3
    assert reporting_table.refresh(table, spark.range(5).toDF("other")).failed
    assert table.count(spark) == 3
    assert reporting_table.refresh(table, make_failing_dataframe(spark)).failed
    with settings(
        spark, {f"{reporting_table.JDBC_SETTING_PREFIX}url": "jdbc:nothing:here"}
    ):
        with pytest.raises(RuntimeError, match="Loading flight_itineraries failed"):
            publishing.refresh_database_table(spark, messy_dir)


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_crawl_merges_schemas_without_rewriting_files(spark, tmp_path, partition_by):
    table_name = catalog.TableName.in_new_database(spark, "lake")

    def append_and_crawl(row, schema):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(
            str(tmp_path), "append", partition_by
        )
        return catalog.crawl(spark, str(tmp_path), table_name)

    assert append_and_crawl(
        (1, "a", 1), "ID long, old string, day int"
    ) == catalog.CrawlResult(["id", "old", "day"], [])
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    assert append_and_crawl(
        (2, "", 2), "ID long, `New (%)` string, day int"
    ) == catalog.CrawlResult(["new (%)"], ["old"])
    assert catalog.crawl(spark, str(tmp_path), table_name) == catalog.CrawlResult(
        [], ["old"]
    )

    table_df = spark.sql(f"SELECT id, old, `new (%)`, day FROM {table_name}")
    assert collect_sorted_values(table_df, "*") == [(1, "a", None, 1), (2, None, "", 2)]
    assert ("new (%)", "string", 2, 1) in collect_sorted_values(
        catalog.profile_columns(table_df), "*"
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )

    old_schema_df = spark.createDataFrame([(3, "b", 3)], "ID long, old string, day int")
    old_schema_df.write.parquet(str(tmp_path), "append", partition_by)
    assert append_and_crawl(
        (4, "", 4), "ID long, `New (%)` string, day int"
    ) == catalog.CrawlResult([], [])


def test_registered_lake_is_queryable_by_table_name(spark, messy_dir):
    columns_df = publishing.register_lake(spark, messy_dir, "published.itineraries")
    assert columns_df.count() == len(TABLE_SCHEMAS["lake_itineraries"])
    assert_same_rows(
        spark.sql("SELECT * FROM published.itineraries"), read_lake(spark, messy_dir)
    )


def test_add_run_is_idempotent_and_atomic(spark, small_dir, tmp_path):
    lake_dir = f"{tmp_path}/lake_itineraries.parquet"
    run_df = store(read_lake(spark, small_dir).repartition(3))
    with pytest.raises(Exception, match="stopped"):
        add_run(run_df.withColumn("flights", raise_error("stopped")), lake_dir, "first")
    for run_name in ("first", "second", "first"):
        add_run(run_df, lake_dir, run_name)
    lake_df = read_lake(spark, str(tmp_path))
    assert lake_df.schema == TABLE_SCHEMAS["lake_itineraries"]
    assert (
        lake_df.count()
        == lake_df.select("row_id").distinct().count()
        == 2 * run_df.count()
    )

    append_file(tmp_path, "lake_itineraries", [])
    with pytest.raises(ValueError, match="outside any run folder"):
        add_run(run_df, lake_dir, "third")


def test_history_merge_handles_out_of_order_duplicate_and_failed_batches(
    spark, messy_dir, tmp_path, monkeypatch
):
    def failing_upsert(*_):
        raise OSError("stopped by the test")

    table = HistoryTable(spark, str(tmp_path))
    first_df, second_df, third_df, fourth_df = lake_rows.split_by_date_range(
        read_lake(spark, messy_dir), 4
    )
    table.merge(third_df)
    table.merge(first_df)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(KeyedTable, "upsert", failing_upsert)
        table.merge(fourth_df)
    for batch_df in (second_df, fourth_df, first_df):
        table.merge(batch_df)
    assert_same_rows(table.read(), run_sql(messy_dir, ITINERARY_HISTORY_UPSERT_SQL))
    assert pq.read_table(max(tmp_path.glob("offers/*"))).num_rows == 0
