"""DuckDB SQL equivalents of the output read back by the jobs in :mod:`legwork.plans.publishing`."""

from collections.abc import Callable

from legwork.plans.sql_forms import LATEST_RUNS, RUN_DAY, number, unless_missing, whole


def _build_select_list(build_expr: Callable[[str], str], column_names: str) -> str:
    return ", ".join(f"{build_expr(name)} AS {name}" for name in column_names.split())


_CSV_COLUMNS = """flight_type flights num_stops origin_iata origin_airport_name origin_iso_country_code origin_latitude
    via_iata destination_iata destination_airport_name destination_country airline_names departure_dt arrival_dt
    duration updated"""

PUBLISH_DATED_CSV_SQL = f"""
SELECT row_id, workbook_id, run_day, {_build_select_list("nullif({}, '')".format, _CSV_COLUMNS)}
FROM (
    SELECT *, {RUN_DAY} AS run_day FROM lake_itineraries
    QUALIFY updated = max(updated) OVER (PARTITION BY workbook_id, run_day))
"""

_LATEST_COLUMNS = """row_id workbook_id flight_type flights num_stops origin_iata origin_country via_iata
    destination_iata destination_country airline_names departure_dt arrival_dt duration_dt duration message updated"""

PUBLISH_LATEST_PARQUET_SQL = f"""
SELECT {_build_select_list("coalesce(CAST({} AS VARCHAR), 'None')".format, _LATEST_COLUMNS)} FROM {LATEST_RUNS}
"""

REFRESH_DATABASE_TABLE_SQL = f"""
SELECT row_id, workbook_id, {_build_select_list(unless_missing, "flight_type flights")}, {_build_select_list(whole, "num_stops")},
    {_build_select_list(unless_missing, "origin_iata")}, {_build_select_list(number, "origin_latitude origin_longitude")},
    {_build_select_list(unless_missing, "via_iata")}, {_build_select_list(number, "via_latitude via_longitude")},
    {_build_select_list(unless_missing, "destination_iata")}, {_build_select_list(number, "destination_latitude destination_longitude")},
    {_build_select_list(unless_missing, "airline_names departure_dt arrival_dt duration_dt")}, {_build_select_list(number, "duration")}, updated
FROM {LATEST_RUNS}
"""
