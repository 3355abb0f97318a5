"""Check every job that can be expressed in SQL against its reference query."""

import importlib
import json
import pkgutil

import pytest

from legwork import plans
from legwork.operators.groups import GROUP_LIMIT_SETTING
from legwork.schemas import PUBLISHED_COLUMNS
from legwork.session import settings
from tests.support import NO_BROADCAST, assert_same_rows, run_sql, write_tables


def find_jobs_with_sql() -> dict:
    """Return ``{name: (job, sql)}`` for each job with a ``NAME_SQL`` constant in its sibling ``_sql`` module."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            statements = vars(importlib.import_module(module.name))
            for name, job in vars(
                importlib.import_module(module.name.removesuffix("_sql"))
            ).items():
                if f"{name.upper()}_SQL" in statements:
                    jobs[name] = job, statements[f"{name.upper()}_SQL"]
    return jobs


JOBS_WITH_SQL = find_jobs_with_sql()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, any_dir, empty_dir, name):
    job, sql = JOBS_WITH_SQL[name]
    expected = run_sql(any_dir, sql)
    assert (
        expected.num_rows or any_dir == empty_dir
    ), "the tables don't exercise this job"
    assert_same_rows(job(spark, any_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "answer_search_calls",
        "country_pair_matrix",
        "duration_outliers",
        "process_staged_segments",
        "processing_stage_report",
        "run_to_run_changes",
        "search_all_pages",
        "twice_found_itineraries",
    ],
)
def test_job_matches_sql_with_broadcast_disabled(spark, messy_dir, name):
    job, sql = JOBS_WITH_SQL[name]
    with settings(spark, NO_BROADCAST):
        assert_same_rows(job(spark, messy_dir), run_sql(messy_dir, sql))


@pytest.mark.parametrize(
    "name",
    [
        "duration_outliers",
        "itinerary_rollup",
        "itinerary_rule_violations",
        "layover_stats",
        "pooled_published_itineraries",
        "pooled_solution_rollup",
        "process_staged_segments",
        "stream_itinerary_assembly",
        "twice_found_itineraries",
    ],
)
def test_job_matches_sql_when_large_groups_are_split(spark, messy_dir, name):
    job, sql = JOBS_WITH_SQL[name]
    with settings(
        spark, {GROUP_LIMIT_SETTING: "2", "spark.sql.shuffle.partitions": "40"}
    ):
        assert_same_rows(job(spark, messy_dir), run_sql(messy_dir, sql))


def _make_large_role_sheet() -> list[dict]:
    marks = [{"origin_mark": "X"}] * 28 + [
        {"destination_mark": "X"},
        {"origin_mark": "X", "destination_mark": "X"},
    ]
    return [{"iata_code": f"A{n % 700}", **marks[n % 30]} for n in range(800)]


def _make_call_per_column() -> dict[str, list[dict]]:
    calls = [
        {"params": json.dumps({name: "a", "flights": "a"})}
        for name in PUBLISHED_COLUMNS
    ]
    lake_rows = [
        dict.fromkeys(PUBLISHED_COLUMNS[:column_count], "a")
        for column_count in range(len(PUBLISHED_COLUMNS))
    ]
    return {"search_calls": calls, "lake_itineraries": lake_rows}


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        pytest.param(
            "airline_combinations",
            {"staged_segments": [{"airline_code": c} for c in "AB"]},
            id="one basket",
        ),
        pytest.param(
            "requested_pair_coverage",
            {"role_sheet": _make_large_role_sheet()},
            id="a workbook of several shards",
        ),
        pytest.param(
            "answer_search_calls", _make_call_per_column(), id="filters on every column"
        ),
    ],
)
def test_job_matches_sql_on_edge_cases(spark, tmp_path, name, tables):
    job, sql = JOBS_WITH_SQL[name]
    data_dir = write_tables(tmp_path, **tables)
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, sql))
