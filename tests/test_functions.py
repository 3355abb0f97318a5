"""Test column expressions and generic operators against plain Python reference results."""

import statistics
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat, sequence, unix_seconds, when

from legwork.functions import geo, text, times
from legwork.operators import dimensions, ranking
from legwork.operators.groups import GROUP_LIMIT_SETTING, Groups
from legwork.operators.lookups import BROADCAST_LIMIT_SETTING, measure
from legwork.session import settings
from legwork.storage import get_shared_folder
from tests.by_hand import zoned
from tests.messy_tables import EDGE_CASE_TIMES
from tests.support import collect_sorted_values

few_examples = hypothesis_settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def evaluate(spark, data_type: str, values: list, *expressions) -> list[tuple]:
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return [tuple(row) for row in df.select(*expressions).collect()]


def test_parses_zoned_timestamps(spark):
    dates = [
        "2026-03-16",
        "2024-02-29",
        "2026-02-29",
        "2026-04-31",
        "2026-13-01",
        "1582-10-10",
        "0001-01-01",
        "0000-01-01",
        "9999-12-31",
    ]
    time_parts = [
        "T00:00",
        " 23:59:59",
        "T24:00",
        "T12:60",
        "T12:00:60",
        "  12:00",
        "t12:00",
        "T1:00",
    ]
    offsets = [
        "Z",
        "z",
        "",
        "+00:00",
        "-00:00",
        "-00:30",
        "+05:45",
        "-18:00",
        "+18:01",
        "+01:60",
        "+0100",
        "+01",
    ]
    inputs = [
        *EDGE_CASE_TIMES,
        *(
            date + time + offset
            for date in dates
            for time in time_parts
            for offset in offsets
        ),
    ]

    def expected_row(ts):
        since_epoch = ts - datetime(1970, 1, 1, tzinfo=UTC)
        return (
            since_epoch.total_seconds(),
            ts.utcoffset().total_seconds() / 60,
            ts.isoformat(" "),
        )

    exprs = [
        unix_seconds(times.parse_zoned_timestamp("v")),
        times.offset_minutes("v"),
        times.normalise_zoned_timestamp("v"),
    ]
    actual = evaluate(
        spark,
        "string",
        inputs,
        *[when(times.parse_zoned_timestamp("v").isNotNull(), expr) for expr in exprs],
    )
    assert actual == [
        expected_row(ts) if ts else (None, None, None) for ts in map(zoned, inputs)
    ]


def test_hours_round_half_up_to_two_decimals(spark):
    seconds = [*range(-4000, 4000), 9630, 1497300]
    expected = [
        (float((Decimal(n) / 3600).quantize(Decimal("0.01"), ROUND_HALF_UP)),)
        for n in seconds
    ]
    assert evaluate(spark, "long", seconds, times.hours("v")) == expected


def test_number_parsing_is_strict(spark):
    cases = {
        "7": (7.0, 7),
        "007": (7.0, 7),
        "-2.50": (-2.5, None),
        "2.0": (2.0, None),
        "1234567890": (1234567890.0, None),
    }
    cases |= dict.fromkeys(
        [
            None,
            "",
            "nan",
            "Infinity",
            "1e3",
            "1,5",
            " 1",
            "1\n",
            "+1",
            ".5",
            "5.",
            "1d",
            "٣",
        ],
        (None, None),
    )
    assert evaluate(
        spark, "string", list(cases), text.number("v"), text.whole_number("v")
    ) == list(cases.values())


def test_distance_km(spark):
    cases = {
        ("0", "179.5", "0", "-179.5"): 111.195,
        ("90", "0", "-90", "0"): 20015.087,
        ("1", "2", "1", "2"): 0,
        ("91", "0", "0", "0"): None,
    }
    v = col("v")
    actual = evaluate(
        spark,
        "array<string>",
        list(cases),
        geo.distance_km(geo.position(v[0], v[1]), geo.position(v[2], v[3])),
    )
    assert [km for (km,) in actual] == pytest.approx(list(cases.values()), abs=0.001)


groups_with_ties = st.lists(
    st.integers(-3, 3).map(float) | st.floats(-1e12, 1e12), min_size=1, max_size=60
)


@pytest.mark.parametrize("hot_above", ["1", "1000"])
@few_examples
@given(groups=st.lists(groups_with_ties, min_size=8, max_size=12))
def test_medians_are_exact(spark, hot_above, groups):
    rows = [(n, value) for n, values in enumerate(groups) for value in values]
    counts = ranking.value_counts(
        spark.createDataFrame(rows, "g long, v double"), ["g"], "v"
    )
    with settings(spark, {GROUP_LIMIT_SETTING: hot_above}):
        actual = collect_sorted_values(
            ranking.exact_medians(counts, Groups(counts, ["g"]), "v"),
            "g",
            "total_rows",
            "median",
        )
    assert actual == [
        (n, len(values), statistics.median(values)) for n, values in enumerate(groups)
    ]


@few_examples
@given(
    st.sets(
        st.integers(-(2**63), 2**63 - 1) | st.integers(2**62, 2**62 + 50),
        min_size=40,
        max_size=200,
    )
)
def test_ranks_are_consecutive_for_any_id_distribution(spark, ids):
    bucketed_df = ranking.with_range_buckets(
        spark.createDataFrame([(n,) for n in ids], "id long"), "id"
    )
    actual = collect_sorted_values(
        ranking.with_ranks(
            bucketed_df, ranking.compute_bucket_rank_ranges(bucketed_df, []), [], "id"
        ),
        "rank",
        "id",
    )
    assert actual == list(enumerate(sorted(ids), 1))


def test_lookup_raises_on_duplicate_key(spark):
    cities = spark.createDataFrame(
        [("ROM", "IT"), ("ROM", "VA"), ("NBO", "KE")], "code string, country string"
    )
    with pytest.raises(Exception, match="code 'ROM' is listed 2 times"):
        dimensions.with_country(
            spark.createDataFrame([("NBO",)], "city string"), cities
        ).collect()


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert measure(spark.range(100)).is_small
        assert not measure(
            spark.range(2).withColumn("name", repeat(lit("é"), 3000))
        ).is_small
        assert not measure(
            spark.range(2).withColumn("ids", sequence(lit(1), lit(3000)))
        ).is_small


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(
                master="yarn", getCheckpointDir=lambda: conf.get("set")
            ),
        )

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared", "set": "hdfs:///shared/1"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
