"""DuckDB SQL reference queries for :mod:`legwork.plans.serving`, using its default parameters."""

from legwork.operators.headings import HEADINGS
from legwork.plans.sql_forms import (
    parse_utc_time,
    parse_local_time,
    number,
    unless_missing,
    whole,
)
from legwork.schemas import PUBLISHED_COLUMNS

_ITALY_TO_KENYA = "origin_country = 'Italy' AND destination_country = 'Kenya'"
_ROUTE_COLUMNS = "flight_type, origin_iata, origin_country, destination_iata, destination_country, num_stops"
_RESULT_COLUMNS = f"{_ROUTE_COLUMNS}, {number('duration')} AS duration_hours, departure_dt, arrival_dt, airline_names AS airlines"

TYPED_LAKE_VIEW_SQL = f"""
SELECT row_id, workbook_id,
    {unless_missing("flight_type")} AS flight_type,
    string_split({unless_missing("flights")}, '|') AS flights,
    {whole("num_stops")} AS num_stops,
    {unless_missing("origin_iata")} AS origin_iata,
    {unless_missing("origin_iso_country_code")} AS origin_iso_country_code,
    {number("origin_latitude")} AS origin_latitude,
    {number("origin_longitude")} AS origin_longitude,
    {unless_missing("via_iata")} AS via_iata,
    {unless_missing("destination_iata")} AS destination_iata,
    {unless_missing("destination_country")} AS destination_country,
    {number("destination_latitude")} AS destination_latitude,
    {number("destination_longitude")} AS destination_longitude,
    string_split({unless_missing("airline_names")}, '|') AS airline_names,
    {parse_utc_time("departure_dt")} AS departure_at,
    {parse_utc_time("arrival_dt")} AS arrival_at,
    CAST({parse_local_time("departure_dt")} AS DATE) AS departure_local_date,
    {number("duration_dt")} AS duration_dt,
    {number("duration")} AS duration,
    CAST(updated AS TIMESTAMP) AS updated_at
FROM lake_itineraries
"""

_HEADING_ALIASES = ", ".join(
    f'{name} AS "{heading}"' for name, heading in HEADINGS.items()
)

HEADED_LAKE_VIEW_SQL = (
    f"SELECT row_id, workbook_id, {_HEADING_ALIASES} FROM lake_itineraries"
)

ROUTES_BETWEEN_COUNTRIES_SQL = f"""
SELECT origin_country, destination_country, count(*) AS route_count
FROM lake_itineraries WHERE {_ITALY_TO_KENYA} GROUP BY ALL
"""

FLIGHT_DETAILS_BETWEEN_COUNTRIES_SQL = f"""
SELECT row_id, {_ROUTE_COLUMNS}, {number("duration")} AS duration_hours,
    {parse_utc_time("departure_dt")} AS departure_dt, {parse_utc_time("arrival_dt")} AS arrival_dt
FROM lake_itineraries WHERE {_ITALY_TO_KENYA} ORDER BY row_id LIMIT 10
"""

AIRLINE_DURATION_STATS_SQL = f"""
SELECT airline, count(*) AS flight_count, avg(hours) AS avg_duration_hours,
    min(hours) AS min_duration_hours, max(hours) AS max_duration_hours
FROM (SELECT unnest(string_split(airline_names, '|')) AS airline, {number("duration")} AS hours FROM lake_itineraries)
WHERE hours IS NOT NULL GROUP BY airline HAVING count(*) > 5 ORDER BY avg_duration_hours DESC
"""

SEARCH_FLIGHTS_SQL = f"""
SELECT row_id, {_RESULT_COLUMNS} FROM lake_itineraries
WHERE {_ITALY_TO_KENYA} AND flight_type = 'J' ORDER BY row_id LIMIT 100
"""

SEARCH_ALL_PAGES_SQL = f"""
SELECT row_id, earlier // 100 + 1 AS page, CAST(earlier % 100 + 1 AS INTEGER) AS position,
    max(earlier) OVER () // 100 + 1 AS total_pages, {_RESULT_COLUMNS}
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS earlier FROM lake_itineraries WHERE flight_type = 'J')
"""

SEARCH_PAGE_INDEX_SQL = f"""
SELECT page, count(*) AS matches, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM ({SEARCH_ALL_PAGES_SQL}) GROUP BY page
"""

_CALLS_AND_MEMBERS_CTES = """
calls AS (SELECT DISTINCT call_id, coalesce(params, '{}') AS params FROM search_calls),
objects AS MATERIALIZED (
    SELECT DISTINCT params FROM calls WHERE CASE WHEN json_valid(params) THEN json_type(params) = 'OBJECT' END),
members AS (
    SELECT params, m.key AS name, CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END AS wanted,
        CASE WHEN m.key IN ('origin', 'destination') THEN m.key || '_country'
            ELSE translate(replace(lower(m.key), '%', 'pct'), ' ()', '_') END AS column_name
    FROM objects, json_each(params) m)"""

ANSWER_SEARCH_CALLS_SQL = f"""
WITH {_CALLS_AND_MEMBERS_CTES},
good AS (
    SELECT params, coalesce(max({whole("wanted")}) FILTER (name = 'page'), 1) AS page,
        count(name) FILTER (name <> 'page') AS filters
    FROM objects LEFT JOIN members USING (params) GROUP BY params
    HAVING bool_and(CASE WHEN name IS NULL THEN true WHEN name = 'page' THEN coalesce({whole("wanted")}, 0) > 0
        ELSE wanted IS NOT NULL AND list_contains({PUBLISHED_COLUMNS}, column_name) END)),
cells AS (UNPIVOT lake_itineraries ON COLUMNS(* EXCLUDE (row_id, workbook_id)) INTO NAME column_name VALUE wanted),
matches AS (
    SELECT params, row_id FROM good JOIN members USING (params) JOIN cells USING (column_name, wanted)
    GROUP BY params, row_id, filters HAVING count(*) = filters
    UNION ALL SELECT params, unnest((SELECT list(row_id) FROM lake_itineraries)) FROM good WHERE filters = 0),
answers AS (
    SELECT params, page, count(row_id) AS total_rows,
        coalesce(list(row_id ORDER BY row_id) FILTER (row_id IS NOT NULL), []) AS found
    FROM good LEFT JOIN matches USING (params) GROUP BY params, page)
SELECT call_id, CASE WHEN page IS NULL THEN 'error' ELSE 'ok' END AS status, page, total_rows,
    CASE WHEN total_rows = 0 THEN 1 ELSE (total_rows + 99) // 100 END AS total_pages,
    found[page::BIGINT * 100 - 99 : page::BIGINT * 100] AS row_ids
FROM calls LEFT JOIN answers USING (params)
"""
