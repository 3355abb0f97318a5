"""DuckDB SQL batch reference queries for the final output tables of :mod:`legwork.plans.streams`."""

from legwork.plans.processing_sql import CITY_DIMENSION_SQL, build_rollup_sql
from legwork.plans.sql_forms import (
    DISTINCT_TIMED_SEGMENTS,
    ITINERARY_KEY_SQL,
    LATEST_RUNS,
    SEGMENTS,
    to_naive_utc,
)

STREAM_LAKE_DISCOVERY_SQL = f"""
SELECT workbook_id, origin_country, destination_country, updated, count(*) AS route_count
FROM {LATEST_RUNS} GROUP BY ALL
"""

STREAM_SEGMENT_WINDOWS_SQL = f"""
SELECT date_trunc('hour', {to_naive_utc("staged_at")}) AS window_start, flight_type, query_type, count(*) AS segments,
    count(*) FILTER (origin IS NULL OR origin = '') AS empty_origins,
    count(*) FILTER (departure_at IS NULL OR arrival_at IS NULL) AS unreadable_times
FROM (SELECT DISTINCT * FROM {SEGMENTS}) GROUP BY ALL
"""

STREAM_ITINERARY_ASSEMBLY_SQL = f"""
SELECT {ITINERARY_KEY_SQL}, legs, flights, origin_iata, destination_iata, departure_at, arrival_at
FROM ({build_rollup_sql(DISTINCT_TIMED_SEGMENTS)})
"""

STREAM_AIRPORT_DICTIONARY_SQL = f"""
SELECT a.code, a.city, a.name, a.latitude, a.longitude, c.country, count(*) AS mentions,
    min(a.entry_id) AS first_entry_id
FROM airport_entries a JOIN ({CITY_DIMENSION_SQL}) c ON a.city = c.code GROUP BY ALL
"""

STREAM_SEARCH_DEMAND_SQL = f"""
WITH readable AS MATERIALIZED (SELECT * FROM search_calls WHERE json_valid(params)),
demand AS (
    SELECT {to_naive_utc("called_at")}::DATE AS call_day, params ->> '$.origin' AS origin_country,
        params ->> '$.destination' AS destination_country, count(DISTINCT call_id) AS calls
    FROM readable WHERE json_type(params, '$.origin') = 'VARCHAR' AND json_type(params, '$.destination') = 'VARCHAR'
    GROUP BY ALL)
SELECT call_day, origin_country, destination_country, calls, count(row_id) AS itineraries
FROM demand LEFT JOIN lake_itineraries USING (origin_country, destination_country) GROUP BY ALL
"""
