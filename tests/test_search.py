"""Tests for flight search and pagination."""

import json
import re

import pytest

from legwork.operators.headings import HEADING_TO_COLUMN
from legwork.operators.search import ROUTE_COLUMNS, InvalidSearchError, Search
from legwork.operators.search_log import ERROR_MESSAGES
from legwork.plans import serving
from legwork.plans.serving_sql import ANSWER_SEARCH_CALLS_SQL
from legwork.sources.tables import read_lake
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    collect_sorted_values,
    write_tables,
)


def test_response_contains_second_page_as_strings(spark, any_dir):
    lake_rows = sorted(
        read_table_rows(any_dir, "lake_itineraries"), key=lambda row: row["row_id"]
    )
    matches = [row for row in lake_rows if row["flight_type"] == "J"]
    page_rows = matches[100:200]
    total_pages = max(1, -(-len(matches) // 100))

    def to_response_item(row):
        hours = (
            row["duration"]
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", row["duration"] or "")
            else ""
        )
        fields = {
            name: row[name] or ""
            for name in (*ROUTE_COLUMNS, "departure_dt", "arrival_dt")
        }
        return fields | {
            "airlines": row["airline_names"] or "",
            "duration_hours": hours,
        }

    [response] = collect_rows(serving.search_response_json(spark, any_dir))
    assert json.loads(response.pop("body")) == {
        "page": 2,
        "pageSize": 100,
        "totalPages": total_pages,
        "data": list(map(to_response_item, page_rows)),
    }
    assert response == {
        "page": 2,
        "page_size": 100,
        "total_pages": total_pages,
        "row_ids": [row["row_id"] for row in page_rows],
    }


@pytest.mark.parametrize("page", [1, 10, 11, 37, 60, 61, 999999999])
def test_shallow_and_deep_pagination(spark, sample_dir, page):
    row_ids = sorted(
        row["row_id"] for row in read_table_rows(sample_dir, "lake_itineraries")
    )
    page_rows = serving.search_flights(spark, sample_dir, {"page": str(page)}).collect()
    assert [row.row_id for row in page_rows] == row_ids[(page - 1) * 100 : page * 100]


def test_keyset_pagination_matches_offset_pagination(spark, sample_dir):
    last_row_ids = dict(
        collect_sorted_values(
            serving.search_page_index(spark, sample_dir), "page", "last_row_id"
        )
    )
    for page in (1, 12, len(last_row_ids)):
        keyset_df = serving.search_flights(
            spark, sample_dir, {"flight_type": "J"}, after=last_row_ids[page]
        )
        offset_df = serving.search_flights(
            spark, sample_dir, {"flight_type": "J", "page": str(page + 1)}
        )
        assert keyset_df.collect() == offset_df.collect()


def test_rejected_calls_match_calls_with_error_status(spark, any_dir):
    responses = collect_rows(run_sql(any_dir, ANSWER_SEARCH_CALLS_SQL))
    expected = sorted(
        (row["call_id"],) for row in responses if row["status"] == "error"
    )
    assert (
        collect_sorted_values(serving.rejected_search_calls(spark, any_dir), "call_id")
        == expected
    )


def test_error_response_includes_message_and_query_params(spark, tmp_path):
    error_codes = {
        '{"sort": "x"}': "unknown_filter",
        '{"page": "0", "sort": "x"}': "bad_page",
        '{"page": 1}': "malformed",
    }
    data_dir = write_tables(
        tmp_path,
        search_calls=[{"params": params} for params in (*error_codes, "{cut", None)],
    )
    bodies = collect_sorted_values(
        serving.rejected_search_calls(spark, data_dir), "call_id", "body"
    )
    assert [json.loads(body) for _, body in bodies] == [
        *(
            {"error": ERROR_MESSAGES[code], "query_params": json.loads(params)}
            for params, code in error_codes.items()
        ),
        {"error": ERROR_MESSAGES["malformed"], "query_params": None},
    ]


def test_filter_aliases_resolve_to_column_names():
    params = {
        "origin": "a",
        "Airline Name(s)": "b",
        "freighter_capacity_%_change": "c",
        "page": "03",
    }
    assert Search.from_params(params) == Search(
        (
            ("origin_country", "a"),
            ("airline_names", "b"),
            ("freighter_capacity_pct_change", "c"),
        ),
        3,
    )
    assert Search.from_params(None) == Search()


@pytest.mark.parametrize(
    "params",
    [
        {"sort": "x"},
        {"Origin": "Italy"},
        {"row_id": "1"},
        {"origin": None},
        *({"page": page} for page in ("0", "-1", "1.5", "", "٣", "1\n")),
    ],
)
def test_invalid_params_are_rejected(params):
    with pytest.raises(InvalidSearchError):
        Search.from_params(params)


def test_filter_values_are_safe_from_sql_injection(spark, tmp_path):
    # Synthetic payload that would match extra rows if it were interpolated into SQL.
    payload = "x' OR '1'='1"
    data_dir = write_tables(
        tmp_path,
        lake_itineraries=[{"origin_country": "Italy"}, {"origin_country": payload}],
    )
    assert collect_sorted_values(
        serving.search_flights(spark, data_dir, {"origin": payload}), "row_id"
    ) == [(2,)]


def test_lake_view_supports_sql_with_headings_as_column_names(spark, messy_dir):
    sql = """SELECT "origin country" AS origin_country, "destination country" AS destination_country,
        count(*) AS route_count FROM flights.published
        WHERE ("origin country", "destination country") = ('Italy', 'Kenya') GROUP BY ALL"""
    route_counts_df = serving.headed_lake_view(
        spark, messy_dir, sql, table="flights.published"
    )
    assert_same_rows(
        route_counts_df, serving.routes_between_countries(spark, messy_dir)
    )


def test_headings_map_back_to_original_column_names(spark, messy_dir):
    view_df = serving.headed_lake_view(spark, messy_dir)
    assert {
        "Via ISO Country Code",
        "Aircraft(s)",
        "Freighter Capacity % Change Num",
        "Mode",
    } < set(view_df.columns)
    column_names = [
        HEADING_TO_COLUMN.get(heading.lower(), heading) for heading in view_df.columns
    ]
    assert_same_rows(view_df.toDF(*column_names), read_lake(spark, messy_dir))
