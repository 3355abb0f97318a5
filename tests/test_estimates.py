"""Check sketches against exact counts and evaluate models on held-out legs."""

from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, lit, md5, substring, when

from legwork.models import aircraft_width, flight_time
from legwork.operators import sketches
from legwork.plans import estimates
from legwork.plans.sql_forms import number, all_present
from legwork.schemas import ITINERARY_KEY
from legwork.sources.tables import read_segments, read_table
from tests.by_hand import zoned
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    collect_sorted_values,
    write_tables,
)

TRAIN_BEFORE = zoned(estimates.TRAIN_BEFORE)


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=3)


def read_distinct_segments(data_dir: str) -> dict[int, dict]:
    return {
        row["segment_id"]: row for row in read_table_rows(data_dir, "staged_segments")
    }


@pytest.fixture(scope="module")
def many_segments(spark):
    """Build skewed segments with far more distinct values than a sketch retains.

    One flight accounts for a third of the rows, and another is exactly at the heavy-hitter threshold.
    """
    n = col("id")
    flight = (
        when(n % 3 == 0, "HOT")
        .when(n < 450, "JUST")
        .when(n < 650, "LIGHT")
        .otherwise(n.cast("string"))
    )
    columns = {
        "flight_no": flight,
        "origin": lit("AAA"),
        "destination": substring(md5(flight), 1, 4),
    }
    columns |= {
        "flight_type": when(n % 4 == 0, "F").otherwise("J"),
        "query_type": lit("ORIGIN"),
    }
    columns |= {
        "workbook_id": n % 7,
        "batch_number": lit(1),
        "solution_id": n % 20000,
        "departure_time": lit("T"),
    }
    return spark.range(300_000).withColumns(columns)


def test_distinct_estimates(spark, any_dir):
    segments = read_table_rows(any_dir, "staged_segments")
    keys_by_metric = {
        "itineraries": ITINERARY_KEY,
        "flights": ["flight_no", "origin", "destination", "departure_time"],
        "routes": ["origin", "destination"],
    }
    actual = collect_rows(estimates.approx_flight_statistics(spark, any_dir))
    assert Counter(row["flight_type"] for row in actual) == Counter(
        {None, *(row["flight_type"] for row in segments)}
    )
    for row in actual:
        group_segments = [
            segment
            for segment in segments
            if row["flight_type"] in (None, segment["flight_type"])
        ]
        assert row["segments"] == len(group_segments)
        for name, columns in keys_by_metric.items():
            distinct_keys = {
                tuple(segment[column] for column in columns)
                for segment in group_segments
            }
            assert row[name] == about(sum(None not in key for key in distinct_keys))


def test_saturated_sketches_stay_accurate_and_ignore_duplicates_and_order(
    many_segments,
):
    estimated = sketches.distinct_estimates(many_segments).drop("segments")
    exact = many_segments.rollup("flight_type").agg(
        count_distinct(*ITINERARY_KEY),
        count_distinct("flight_no"),
        count_distinct("destination"),
    )
    assert collect_sorted_values(estimated, "*") == [
        (flight_type, *map(about, counts))
        for flight_type, *counts in collect_sorted_values(exact, "*")
    ]
    with_duplicates = many_segments.union(
        many_segments.where("id % 5 = 0")
    ).repartition(5)
    assert_same_rows(
        sketches.distinct_estimates(with_duplicates).drop("segments"), estimated
    )


def test_duration_quantiles(spark, any_dir):
    sql = f"""SELECT origin_country, destination_country, list({number("duration")}) FROM lake_itineraries
        WHERE {all_present("origin_country", "destination_country")} AND {number("duration")} > 0 GROUP BY ALL"""
    durations = {
        (origin, destination): np.array(hours)
        for origin, destination, hours in map(
            dict.values, collect_rows(run_sql(any_dir, sql))
        )
    }
    actual = collect_sorted_values(
        estimates.approx_duration_quantiles(spark, any_dir), "*"
    )
    assert [row[:3] for row in actual] == sorted(
        (*pair, len(hours)) for pair, hours in durations.items()
    )
    for row in actual:
        hours = durations[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in hours
            assert (hours <= estimate).mean() >= quantile - 0.005 and (
                hours < estimate
            ).mean() <= quantile + 0.005


def test_heavy_hitter_flights(spark, any_dir):
    flights = [
        (row["flight_no"], row["origin"], row["destination"])
        for row in read_table_rows(any_dir, "staged_segments")
    ]
    counts = Counter(filter(all, flights))
    heavy_hitters = [
        (*flight, count)
        for flight, count in counts.items()
        if count * 1000 >= counts.total()
    ]
    assert collect_sorted_values(
        estimates.approx_heavy_flights(spark, any_dir), "*"
    ) == sorted(heavy_hitters)


def test_heavy_hitter_at_threshold_is_found_among_many_rare_flights(many_segments):
    heavy_hitters = sketches.find_heavy_hitter_flights(many_segments)
    assert collect_sorted_values(heavy_hitters, "flight_no", "segments") == [
        ("HOT", 100_000),
        ("JUST", 300),
    ]


def test_weekly_offers(spark, any_dir):
    has_required_fields = all_present(
        "destination_country", "flight_type", "flights", "departure_dt"
    )
    offers = defaultdict(set)
    for row in collect_rows(
        run_sql(any_dir, f"SELECT * FROM lake_itineraries WHERE {has_required_fields}")
    ):
        day = date.fromisoformat(row["updated"][:10])
        offers[row["destination_country"], day].add(
            (row["flight_type"], row["flights"], row["departure_dt"])
        )

    def get_weekly_offers(country, last_day):
        return set().union(
            *(
                day_offers
                for (name, day), day_offers in offers.items()
                if name == country and 0 <= (last_day - day).days < 7
            )
        )

    expected = [
        (*key, about(len(offers[key])), about(len(get_weekly_offers(*key))))
        for key in sorted(offers)
    ]
    assert (
        collect_sorted_values(estimates.approx_weekly_itineraries(spark, any_dir), "*")
        == expected
    )


def test_incremental_weekly_offers_from_stored_sketches_match_full_recompute(
    spark, messy_dir, tmp_path
):
    lake_rows = read_table_rows(messy_dir, "lake_itineraries")
    for is_second_batch in (False, True):
        batch_dir = write_tables(
            tmp_path / str(is_second_batch),
            lake_itineraries=[
                row
                for row in lake_rows
                if (row["updated"] > "2026-03-06") == is_second_batch
            ],
        )
        incremental = estimates.approx_weekly_itineraries(
            spark, batch_dir, str(tmp_path / "sketches")
        )
    assert_same_rows(incremental, estimates.approx_weekly_itineraries(spark, messy_dir))


def test_late_run_merges_into_stored_daily_sketch(spark, tmp_path):
    def make_offers(numbers: range) -> list[dict]:
        common_fields = {
            "destination_country": "Kenya",
            "flight_type": "J",
            "departure_dt": "soon",
        }
        return [{"flights": f"XX{number}", **common_fields} for number in numbers]

    for batch_index, (numbers, total) in enumerate(
        [(range(100), 100), (range(98, 105), 105), (range(98, 105), 105)]
    ):
        data_dir = write_tables(
            tmp_path / str(batch_index), lake_itineraries=make_offers(numbers)
        )
        weekly_counts = estimates.approx_weekly_itineraries(
            spark, data_dir, str(tmp_path / "out")
        )
        assert collect_sorted_values(weekly_counts, "day_offers", "week_offers") == [
            (total, total)
        ]


def test_flight_times_are_labelled_and_predicted_for_every_geolocated_leg(
    spark, any_dir
):
    has_valid_coordinates = (
        f"abs({number('latitude')}) <= 90 AND abs({number('longitude')}) <= 180"
    )
    geolocated_sql = f"SELECT code FROM airport_entries WHERE {has_valid_coordinates}"
    geolocated_codes = set(run_sql(any_dir, geolocated_sql)["code"].to_pylist()) - {
        None
    }
    expected = []
    for segment_id, segment in sorted(read_distinct_segments(any_dir).items()):
        departure = zoned(segment["departure_time"])
        arrival = zoned(segment["arrival_time"])
        if (
            departure
            and {segment["origin"], segment["destination"]} <= geolocated_codes
        ):
            minutes = (arrival - departure).total_seconds() / 60 if arrival else 0
            split = "train" if departure < TRAIN_BEFORE else "test"
            label = (split, minutes) if 0 < minutes < 1440 else ("unlabelled", None)
            expected.append((segment_id, *label))
    actual = collect_sorted_values(estimates.flight_time_model(spark, any_dir), "*")
    assert [row[:3] for row in actual] == expected
    assert all(0 < row[3] < np.inf for row in actual)


@pytest.mark.parametrize("tables", ["small_dir", "sample_dir"])
def test_flight_time_model_beats_mean_baseline_on_held_out_legs(spark, request, tables):
    predictions = estimates.flight_time_model(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    mae = (test.predicted_minutes - test.actual_minutes).abs().mean()
    assert (
        mae <= 0.25 * (train.actual_minutes.mean() - test.actual_minutes).abs().mean()
    )


def test_widths_are_labelled_and_predicted_for_every_leg(spark, any_dir):
    def get_split_and_label(segment):
        departure = zoned(segment["departure_time"])
        if segment["width"] not in ("W", "N", "R"):
            return "unlabelled", None
        return "train" if departure and departure < TRAIN_BEFORE else "test", segment[
            "width"
        ]

    actual = collect_sorted_values(estimates.aircraft_width_model(spark, any_dir), "*")
    assert [row[:3] for row in actual] == [
        (key, *get_split_and_label(segment))
        for key, segment in sorted(read_distinct_segments(any_dir).items())
    ]
    assert {row[3] for row in actual} <= {"W", "N", "R"}


@pytest.mark.parametrize("tables", ["small_dir", "sample_dir"])
def test_width_model_beats_majority_class_baseline_on_held_out_legs(
    spark, request, tables
):
    predictions = estimates.aircraft_width_model(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    majority_class = train.actual_width.mode()[0]
    assert (test.predicted_width != test.actual_width).mean() <= 0.6 * (
        test.actual_width != majority_class
    ).mean()


def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir):
    segments = read_segments(spark, small_dir)
    entries = read_table(spark, small_dir, "airport_entries")

    def mask_held_out(*columns):
        return segments.withColumns(
            {
                name: when(col("departure_time") < "2026-03-21", col(name))
                for name in columns
            }
        )

    def predict_minutes(df):
        predictions = flight_time.predict_flight_times(
            df, entries, estimates.TRAIN_BEFORE
        )
        return predictions.select("segment_id", "predicted_minutes")

    def predict_widths(df):
        return aircraft_width.predict_widths(df, estimates.TRAIN_BEFORE).select(
            "segment_id", "predicted_width"
        )

    assert_same_rows(
        predict_minutes(mask_held_out("arrival_time")), predict_minutes(segments)
    )
    assert_same_rows(
        predict_widths(mask_held_out("width", "aircraft")), predict_widths(segments)
    )


def test_models_predict_with_empty_training_set(spark, messy_dir):
    early_cutoff = "2000-01-01 00:00Z"
    all_minutes = collect_sorted_values(
        estimates.flight_time_model(spark, messy_dir, early_cutoff), "predicted_minutes"
    )
    all_widths = collect_sorted_values(
        estimates.aircraft_width_model(spark, messy_dir, early_cutoff),
        "predicted_width",
    )
    assert all(0 < minutes < np.inf for (minutes,) in all_minutes)
    assert all(width in "WNR" for (width,) in all_widths)


def test_departure_profiles(spark, any_dir):
    buckets_by_origin = defaultdict(list)
    for segment in read_distinct_segments(any_dir).values():
        if segment["origin"] and (departure := zoned(segment["departure_time"])):
            buckets_by_origin[segment["origin"]].append(departure.hour // 6)
    expected = [
        (code, len(buckets), *[buckets.count(n) / len(buckets) for n in range(4)])
        for code, buckets in buckets_by_origin.items()
        if len(buckets) >= 5
    ]
    assert collect_sorted_values(
        estimates.airport_traffic_clusters(spark, any_dir).drop("cluster"), "*"
    ) == sorted(expected)


@pytest.mark.parametrize("tables", ["small_dir", "sample_dir"])
def test_within_cluster_variance_is_low(spark, request, tables):
    profiles = estimates.airport_traffic_clusters(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    shares = profiles[["night", "morning", "afternoon", "evening"]]
    within_cluster_sse = (
        ((shares - shares.groupby(profiles.cluster).transform("mean")) ** 2).sum().sum()
    )
    assert set(profiles.cluster) == {0, 1, 2, 3}
    assert within_cluster_sse <= 0.6 * ((shares - shares.mean()) ** 2).sum().sum()


def test_every_itinerary_gets_a_finite_score(spark, any_dir):
    scores = collect_sorted_values(
        estimates.unusual_itineraries(spark, any_dir), "row_id", "score"
    )
    assert [row_id for row_id, _ in scores] == sorted(
        row["row_id"] for row in read_table_rows(any_dir, "lake_itineraries")
    )
    assert all(0 <= score < np.inf for _, score in scores)


def test_injected_anomalies_are_flagged_for_review_with_correct_reason(
    spark, sample_dir, tmp_path
):
    normal_row = {"flights": "AA1|AA2", "airline_codes": "AA|AA", "duration": "12"}
    normal_row |= {
        "origin_latitude": "42",
        "origin_longitude": "12",
        "via_latitude": "25",
        "via_longitude": "30",
    }
    normal_row |= {"destination_latitude": "-1", "destination_longitude": "37"}
    anomalies = [
        ({"duration": "900"}, "duration"),
        ({"duration": "-3"}, "duration"),
        ({"flights": "|".join(["AA1"] * 40), "duration": None}, "legs"),
        ({"airline_codes": "|".join("ABCDEFGHIJKLMNOPQRST")}, "airlines"),
        (
            {
                "destination_latitude": "42.1",
                "destination_longitude": "12",
                "duration": None,
            },
            "detour",
        ),
    ]
    rows = [
        normal_row | overrides | {"row_id": -1 - n}
        for n, (overrides, _) in enumerate(anomalies)
    ]
    lake_rows = [
        *read_table_rows(sample_dir, "lake_itineraries"),
        normal_row | {"row_id": 0},
        *rows,
    ]
    results_by_id = {
        row["row_id"]: row
        for row in collect_rows(
            estimates.unusual_itineraries(
                spark, write_tables(tmp_path, lake_itineraries=lake_rows)
            )
        )
    }
    assert [
        (
            results_by_id[row["row_id"]]["needs_review"],
            results_by_id[row["row_id"]]["main_reason"],
        )
        for row in rows
    ] == [(True, reason) for _, reason in anomalies]
    assert not results_by_id[0]["needs_review"]
    assert fmean(row["needs_review"] for row in results_by_id.values()) < 0.03
