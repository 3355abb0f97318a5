"""Boundary tests for each business rule, with manually calculated expected rows."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from legwork.operators import itineraries
from legwork.plans import offers, processing, reports, schedules
from tests.support import collect_sorted_values, write_tables


def at(day_and_time: str) -> str:
    return f"2026-03-{day_and_time}Z"


def leg(
    origin: str, destination: str, departure: str, arrival: str, **overrides
) -> dict:
    times = {"departure_time": at(departure), "arrival_time": at(arrival)}
    return {
        "origin": origin,
        "destination": destination,
        "flight_no": "X1",
        "airline_code": "X",
        **times,
        **overrides,
    }


@pytest.fixture(scope="module")
def staged_dir(tmp_path_factory) -> str:
    segments = [
        # Legs in reverse travel order. The later leg has no flight number, and the 4 h 18 s total is 4.005 hours.
        leg("ADD", "NBO", "15T12:00", "15T14:00:18", flight_no=None),
        leg(
            "FCO",
            "ADD",
            "15T10:00",
            "15T11:00",
            departure_time="2026-03-15T13:00+03:00",
        ),
        # The first leg's origin is unknown, so the itinerary is published as a direct flight from ADD.
        leg("???", "ADD", "15T08:00", "15T09:00", solution_id=2),
        leg("ADD", "NBO", "15T12:00", "15T11:30", solution_id=2),
        # Duplicate segment whose destination country also appears twice in the country sheet.
        *[leg("FCO", "ADD", "15T10:00", "15T11:00", solution_id=3, segment_id=50)] * 2,
        # The destination country is missing from the country sheet.
        leg("FCO", "WDH", "15T10:00", "15T11:00", solution_id=4),
    ]
    countries = {"FCO": "IT", "ADD": "ET", "NBO": "KE", "WDH": "NA"}
    country_names = [
        ("IT", "Italy"),
        ("KE", "Kenya"),
        ("ET", "Ethiopia"),
        ("ET", "Etiopia"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("staged"),
        staged_segments=segments,
        airport_entries=[
            {"code": code, "city": code, "name": f"{code} Airport"}
            for code in countries
        ],
        city_entries=[
            {"code": code, "country": country} for code, country in countries.items()
        ],
        carrier_entries=[{"code": "X", "name": "Ex"}],
        country_sheet=[{"code": code, "name": name} for code, name in country_names],
    )


def test_process_staged_segments_handles_edge_cases(spark, staged_dir):
    published_df = processing.process_staged_segments(spark, staged_dir)
    assert collect_sorted_values(
        published_df,
        "solution_id",
        "flights",
        "num_stops",
        "airline_names",
        "via_iata",
        "duration",
    ) == [
        (1, "X1", 1, "Ex|Ex", "ADD", 4.01),
        *[(2, "X1", 1, "Ex", None, -0.5)] * 2,
        *[(3, "X1|X1", 2, "Ex|Ex", None, 1.0)] * 2,
    ]
    assert collect_sorted_values(
        published_df,
        "solution_id",
        "origin_country",
        "destination_country",
        "via_airport_name",
    ) == [
        (1, "Italy", "Kenya", "ADD Airport"),
        (2, "Ethiopia", "Kenya", "NBO Airport"),
        (2, "Etiopia", "Kenya", "NBO Airport"),
        (3, "Italy", "Ethiopia", "ADD Airport"),
        (3, "Italy", "Etiopia", "ADD Airport"),
    ]
    assert collect_sorted_values(
        published_df.where("solution_id = 1"),
        "departure_dt",
        "arrival_dt",
        "duration_dt",
    ) == [("2026-03-15 13:00:00+03:00", "2026-03-15 14:00:18+00:00", 14418.0)]


def test_reports_inconsistent_itineraries(spark, staged_dir):
    inconsistent_df = reports.damaged_itineraries(spark, staged_dir)
    assert collect_sorted_values(inconsistent_df, *inconsistent_df.columns[4:]) == [
        (2, 2, 1, 0, 2, "???", "NBO", "ADD", "NBO"),
        (3, 1, 0, 1, 2, "FCO", "ADD", "FCO", "ADD"),
        (4, 1, 0, 0, 0, "FCO", "WDH", None, None),
    ]


def test_onward_flights_depart_1_to_24_hours_after_arrival(spark, tmp_path):
    segments = [
        leg("A", "B", "15T08:00", "15T10:00"),
        leg("B", "too soon", "15T10:59:59", "15T12:00"),
        *[leg("B", "C", "15T11:00", "15T12:00")] * 2,
        leg("B", "A", "15T13:00", "15T14:00"),
        leg("B", "backwards", "15T13:00", "15T13:00"),
        leg("B", "C", "16T10:00", "16T12:00"),
        leg("B", "too late", "16T10:00:01", "16T12:00"),
    ]
    connections_df = schedules.onward_connections(
        spark, write_tables(tmp_path, staged_segments=segments)
    )
    actual = collect_sorted_values(
        connections_df,
        "origin",
        "onward_flights",
        "onward_destinations",
        "first_onward_at",
    )
    assert actual == [("A", 2, 1, datetime(2026, 3, 15, 11)), *[("B", 0, 0, None)] * 5]


def test_pareto_dominance_considers_departure_arrival_and_stops(spark, tmp_path):
    options = [
        ("10:00", "14:00", "2"),
        ("10:00", "14:00", "2"),
        ("10:00", "14:00", "3"),
        ("09:59", "14:00", "2"),
        ("10:00", "14:01", "2"),
        ("06:00", "20:00", "1"),
        ("10:01", "23:00", "9"),
        ("12:00", "12:00", "1"),
    ]
    route = {"flight_type": "J", "origin_iata": "A", "destination_iata": "B"}
    lake_rows = [
        {
            "departure_dt": at(f"15T{departure}"),
            "arrival_dt": at(f"15T{arrival}"),
            "num_stops": stops,
            **route,
        }
        for departure, arrival, stops in options
    ]
    undominated_df = offers.undominated_itineraries(
        spark, write_tables(tmp_path, lake_itineraries=lake_rows)
    )
    assert collect_sorted_values(undominated_df, "row_id", "itineraries") == [
        (1, 2),
        (6, 1),
        (7, 1),
    ]


def test_alternate_airports_are_within_300_km_including_across_antimeridian(
    spark, tmp_path
):
    """One degree of longitude at the equator is 111.195 km, so 2.69 degrees is within the radius and 2.7 is not."""
    longitudes = {
        "HOME": "179.5",
        "IDLE": "179.6",
        "B": "-179.5",
        "A": "-179.5",
        "EDGE": "176.81",
        "OUT": "176.8",
    }
    data_dir = write_tables(
        tmp_path,
        airport_entries=[
            {"code": code, "latitude": "0", "longitude": lon}
            for code, lon in longitudes.items()
        ],
        staged_segments=[{"origin": code} for code in ("A", "B", "B", "EDGE", "OUT")],
    )
    alternates_df = schedules.nearest_alternate_airports(spark, data_dir).where(
        "airport in ('HOME', 'IDLE')"
    )
    assert collect_sorted_values(
        alternates_df,
        "airport",
        "rank",
        "alternate",
        "distance_km",
        "departing_segments",
    ) == [
        ("HOME", 1, "A", pytest.approx(111.195, abs=0.001), 1),
        ("HOME", 2, "B", pytest.approx(111.195, abs=0.001), 2),
        ("HOME", 3, "EDGE", pytest.approx(299.114, abs=0.001), 1),
        ("IDLE", 1, "A", pytest.approx(100.075, abs=0.001), 1),
        ("IDLE", 2, "B", pytest.approx(100.075, abs=0.001), 2),
    ]


def test_detects_changes_between_consecutive_runs(spark, tmp_path):
    runs = {
        1: [("stays", None), ("changes", None), ("goes", "Jet")],
        5: [
            ("stays", None),
            ("stays", "a later row"),
            ("changes", ""),
            ("comes", "Jet"),
        ],
        6: [("None", "a run without offers")],
    }
    offer = {"flight_type": "J", "departure_dt": "soon"}
    lake_rows = [
        {
            "updated": f"2026-03-0{day} 00:00:00",
            "flights": flights,
            "aircrafts": aircraft,
            **offer,
        }
        for day, rows in runs.items()
        for flights, aircraft in rows
    ]
    changes_df = offers.run_to_run_changes(
        spark, write_tables(tmp_path, lake_itineraries=lake_rows)
    )
    actual = collect_sorted_values(
        changes_df,
        "updated",
        "previous_updated",
        "flights",
        "change",
        "old_aircrafts",
        "new_aircrafts",
    )
    assert [
        (updated[9], previous_updated[9], *rest)
        for updated, previous_updated, *rest in actual
    ] == [
        ("5", "1", "changes", "changed", None, ""),
        ("5", "1", "comes", "added", None, "Jet"),
        ("5", "1", "goes", "removed", "Jet", None),
        ("6", "5", "changes", "removed", "", None),
        ("6", "5", "comes", "removed", "Jet", None),
        ("6", "5", "stays", "removed", None, None),
    ]


def test_hash_collisions_are_not_treated_as_duplicate_itineraries(
    spark, tmp_path, monkeypatch
):
    flights = {
        1: ["X1", "X2"],
        2: ["X1", "X2"],
        3: ["X2", "X1"],
        4: ["X1"],
        5: [None],
        6: [""],
    }
    segments = [
        {"solution_id": solution_id, "flight_no": flight_no}
        for solution_id, flight_numbers in flights.items()
        for flight_no in flight_numbers
    ]
    original_hash = itineraries._leg_hash
    monkeypatch.setattr(
        itineraries,
        "_leg_hash",
        lambda part: lit(0) if part < 2 else original_hash(part),
    )
    duplicates_df = reports.twice_found_itineraries(
        spark, write_tables(tmp_path, staged_segments=segments)
    )
    assert collect_sorted_values(duplicates_df, "solution_id", "copies", "is_kept") == [
        (1, 2, True),
        (2, 2, False),
    ]
