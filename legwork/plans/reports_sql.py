"""DuckDB SQL reference queries for the reports in :mod:`legwork.plans.reports`."""

from legwork.flight_types import FLIGHT_TYPES
from legwork.plans.planning_sql import AIRPORT_ROLES_SQL, PARAMETER_VALUE_CHECK_SQL
from legwork.plans.processing_sql import (
    AIRPORT_DIMENSION_SQL,
    CARRIER_DIMENSION_SQL,
    ENRICHED_SEGMENTS_SQL,
    ITINERARIES_WITHOUT_COUNTRIES_SQL,
    PROCESS_STAGED_SEGMENTS_SQL,
)
from legwork.plans.sql_forms import (
    ITINERARY_KEY_SQL,
    LEGS_WITH_NEXT,
    SEGMENTS,
    SERVED_PAIRS,
    parse_utc_time,
    number,
    all_present,
    seconds,
    unless_missing,
    whole,
)
from legwork.schemas import TABLE_SCHEMAS

_DESCRIPTIONS = " ".join(
    f"WHEN '{code}' THEN '{label}'" for code, label in FLIGHT_TYPES.items()
)

FLIGHT_STATISTICS_REPORT_SQL = f"""
SELECT CASE grouping(flight_type, query_type) WHEN 3 THEN 'overall' WHEN 1 THEN 'flight_type' ELSE 'query_type' END
        AS level,
    flight_type, query_type, CASE flight_type {_DESCRIPTIONS} END AS description,
    count(*) AS segments, count(DISTINCT ({ITINERARY_KEY_SQL})) AS itineraries,
    count(DISTINCT solution_id) AS solution_ids, count(DISTINCT batch_number) AS batch_numbers,
    count(DISTINCT [origin]) AS origins, count(DISTINCT [destination]) AS destinations,
    segments / nullif(itineraries, 0) AS avg_segments
FROM staged_segments GROUP BY ROLLUP (flight_type, query_type)
"""

BATCH_DISTRIBUTION_SQL = """
SELECT *, CAST(row_number() OVER (kind ORDER BY segments DESC, batch_number) AS INTEGER) AS rank,
    rank <= 3 AND count(*) OVER kind > 1 AS is_top
FROM (SELECT flight_type, query_type, batch_number, count(*) AS segments FROM staged_segments GROUP BY ALL)
WINDOW kind AS (PARTITION BY flight_type, query_type)
"""

TOP_ROUTES_SQL = """
SELECT flight_type, query_type, CAST(row_number() OVER busiest AS INTEGER) AS rank, origin, destination, segments
FROM (SELECT flight_type, query_type, origin, destination, count(*) AS segments FROM staged_segments GROUP BY ALL)
WHERE origin IS NOT NULL AND destination IS NOT NULL
WINDOW busiest AS (PARTITION BY flight_type, query_type ORDER BY segments DESC, origin, destination)
QUALIFY rank <= 3
"""

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT 'nulls', '{name}', count(*) - count({name}) FROM staged_segments"
    for name in TABLE_SCHEMAS["staged_segments"].names
)

SEGMENT_PROFILE_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY section ORDER BY row_count DESC, item) AS INTEGER) AS rank
FROM (
    SELECT 'flight_type' AS section, flight_type AS item, count(*) AS row_count FROM staged_segments GROUP BY item
    UNION ALL {_NULL_COUNTS})
WHERE row_count > 0 QUALIFY section = 'nulls' OR rank <= 5
"""

CLEANING_REPORT_SQL = """
SELECT workbook_id, count(*) AS rows_before, count(*) FILTER (origin = '') AS rows_removed,
    rows_before - rows_removed AS rows_after, 100 * rows_removed / rows_before AS pct_removed,
    count(*) FILTER (origin = '' OR origin IS NULL) AS empty_origins,
    count(DISTINCT flight_type) AS flight_types, count(DISTINCT solution_id) AS solution_ids
FROM staged_segments GROUP BY workbook_id
"""

UNKNOWN_JOIN_KEYS_SQL = f"""
SELECT role, code,
    CASE WHEN role <> 'carrier' AND code IN (SELECT code FROM airport_entries) THEN 'no_city' ELSE 'unlisted' END
        AS cause,
    count(*) AS segments
FROM (
    SELECT unnest(['origin', 'destination', 'carrier']) AS role, unnest([origin, destination, airline_code]) AS code
    FROM staged_segments WHERE origin IS DISTINCT FROM '')
WHERE CASE WHEN role = 'carrier' THEN code IN (SELECT code FROM carrier_entries)
    ELSE code IN (SELECT code FROM ({AIRPORT_DIMENSION_SQL})) END IS NOT TRUE
GROUP BY role, code
"""

PROCESSING_STAGE_REPORT_SQL = f"""
WITH airports AS ({AIRPORT_DIMENSION_SQL}), carriers AS ({CARRIER_DIMENSION_SQL}),
s1 AS (SELECT * FROM {SEGMENTS} WHERE origin IS DISTINCT FROM ''),
s2 AS (SELECT s1.* FROM s1 JOIN airports ON origin = code),
s3 AS (SELECT s2.* FROM s2 JOIN airports ON destination = code),
s4 AS (SELECT s3.* FROM s3 JOIN carriers ON airline_code = code),
s5 AS (SELECT * FROM s4 WHERE departure_at IS NOT NULL AND arrival_at IS NOT NULL),
s6 AS ({ITINERARIES_WITHOUT_COUNTRIES_SQL}),
s7 AS (SELECT s6.* FROM s6 JOIN country_sheet ON origin_iso_country_code = code),
s8 AS (SELECT s7.* FROM s7 JOIN country_sheet ON destination_iso_country_code = code),
stages(step, stage, rows_out, rows_lost) AS (
    SELECT 1, 'clean', (SELECT count(*) FROM s1), count(*) FROM staged_segments WHERE origin = ''
    UNION ALL SELECT 2, 'origin_airport', (SELECT count(*) FROM s2), count(*)
        FROM s1 ANTI JOIN airports ON origin = code
    UNION ALL SELECT 3, 'destination_airport', (SELECT count(*) FROM s3), count(*)
        FROM s2 ANTI JOIN airports ON destination = code
    UNION ALL SELECT 4, 'carrier', (SELECT count(*) FROM s4), count(*)
        FROM s3 ANTI JOIN carriers ON airline_code = code
    UNION ALL SELECT 5, 'times', (SELECT count(*) FROM s5), count(*)
        FROM s4 WHERE departure_at IS NULL OR arrival_at IS NULL
    UNION ALL SELECT 6, 'rollup', count(*), 0 FROM s6
    UNION ALL SELECT 7, 'origin_country', (SELECT count(*) FROM s7), count(*)
        FROM s6 ANTI JOIN country_sheet ON origin_iso_country_code = code
    UNION ALL SELECT 8, 'destination_country', (SELECT count(*) FROM s8), count(*)
        FROM s7 ANTI JOIN country_sheet ON destination_iso_country_code = code)
SELECT step, stage, rows_in, rows_out, rows_lost, 100 * (rows_out - rows_in) / nullif(rows_in, 0) AS pct_change
FROM (SELECT *, coalesce(lag(rows_out) OVER (ORDER BY step), rows_out + rows_lost) AS rows_in FROM stages)
"""

TRANSFORMATION_REPORT_SQL = f"""
SELECT workbook_id, segments, itineraries_before, segments / itineraries_before AS avg_segments,
    coalesce(published, 0) AS itineraries_after
FROM (
    SELECT workbook_id, count(*) AS segments, count(DISTINCT ({ITINERARY_KEY_SQL})) AS itineraries_before
    FROM ({ENRICHED_SEGMENTS_SQL}) GROUP BY workbook_id)
LEFT JOIN (SELECT workbook_id, count(*) AS published FROM ({PROCESS_STAGED_SEGMENTS_SQL}) GROUP BY workbook_id)
    USING (workbook_id)
"""

TWICE_FOUND_ITINERARIES_SQL = f"""
SELECT {ITINERARY_KEY_SQL}, count(*) OVER alike AS copies, min(starts_at) OVER alike AS first_segment_id,
    starts_at = first_segment_id AS is_kept
FROM (
    SELECT {ITINERARY_KEY_SQL}, min(segment_id) AS starts_at,
        list([flight_no, origin, destination, departure_time, arrival_time] ORDER BY segment_id) AS legs
    FROM (SELECT DISTINCT * FROM staged_segments) GROUP BY ALL)
WINDOW alike AS (PARTITION BY workbook_id, flight_type, legs) QUALIFY copies > 1
"""

REQUESTED_PAIR_COVERAGE_SQL = f"""
WITH roles AS ({AIRPORT_ROLES_SQL}),
wanted AS (
    SELECT o.workbook_id, o.iata_code AS origin, d.iata_code AS destination,
        bool_or(o.role = 'origin_only')::INTEGER + bool_or(d.role = 'destination_only')::INTEGER AS times_requested
    FROM roles o JOIN roles d ON o.workbook_id = d.workbook_id AND o.iata_code <> d.iata_code
    WHERE o.role IN ('origin_only', 'both') AND d.role IN ('destination_only', 'both') GROUP BY ALL)
SELECT workbook_id, origin, destination, times_requested, count(solution_id) AS itineraries
FROM wanted LEFT JOIN {SERVED_PAIRS} USING (workbook_id, origin, destination) GROUP BY ALL
"""

ITINERARY_RULE_VIOLATIONS_SQL = f"""
WITH limits AS (
    SELECT workbook_id, max({whole("param_value")}) FILTER (element_name = 'maxStopCount') AS most_stops,
        max({whole("param_value")}) FILTER (element_name = 'minConnectionTime') AS least_minutes
    FROM ({PARAMETER_VALUE_CHECK_SQL}) GROUP BY workbook_id)
SELECT {ITINERARY_KEY_SQL}, count(*) AS legs, coalesce(count(*) - 1 > max(most_stops), false) AS too_many_stops,
    count(*) FILTER (gap / 60 < least_minutes) AS short_connections,
    count(*) FILTER (gap IS NOT NULL AND (destination = next_origin AND destination <> '') IS NOT TRUE) AS broken_links,
    count(*) FILTER (arrival_at <= departure_at) AS backward_legs
FROM {LEGS_WITH_NEXT} LEFT JOIN limits USING (workbook_id) GROUP BY {ITINERARY_KEY_SQL}
HAVING too_many_stops OR short_connections + broken_links + backward_legs > 0
"""

STOPS_DISTRIBUTION_SQL = f"""
SELECT *, 100 * itineraries / sum(itineraries) OVER (PARTITION BY workbook_id, updated) AS pct
FROM (
    SELECT workbook_id, updated, {whole("num_stops")} AS num_stops, count(*) AS itineraries
    FROM lake_itineraries GROUP BY ALL)
"""

DURATION_SUMMARY_SQL = f"""
SELECT workbook_id, updated, count(*) AS itineraries, count(hours) AS with_duration,
    avg(hours) AS avg_hours, min(hours) AS min_hours, max(hours) AS max_hours
FROM (SELECT *, {number("duration")} AS hours FROM lake_itineraries) GROUP BY ALL
"""


def _list_length(text: str) -> str:
    return f"coalesce(len(string_split({unless_missing(text)}, '|')), 0)"


LAKE_CONSISTENCY_AUDIT_SQL = f"""
WITH lake AS (
    SELECT *, {_list_length("flights")} AS legs, {seconds(parse_utc_time("departure_dt"), parse_utc_time("arrival_dt"))} AS seconds
    FROM lake_itineraries)
SELECT row_id, workbook_id, 'stops' AS problem FROM lake WHERE {whole("num_stops")} IS DISTINCT FROM legs
UNION ALL SELECT row_id, workbook_id, 'lists' FROM lake
    WHERE {_list_length("airline_codes")} <> legs OR {_list_length("airline_names")} <> legs
        OR {_list_length("aircrafts")} <> legs OR {_list_length("widths")} <> legs
UNION ALL SELECT row_id, workbook_id, 'times' FROM lake WHERE seconds IS NULL OR seconds <= 0
UNION ALL SELECT row_id, workbook_id, 'duration' FROM lake
    WHERE seconds IS NOT NULL AND coalesce(abs({number("duration")} - seconds / 3600) > 0.015, true)
UNION ALL SELECT row_id, workbook_id, 'country' FROM lake WHERE NOT {all_present("origin_country", "destination_country")}
"""

DAMAGED_ITINERARIES_SQL = f"""
WITH found AS (
    SELECT {ITINERARY_KEY_SQL}, count(DISTINCT segment_id) AS found_legs,
        first(origin ORDER BY segment_id) AS found_origin, last(destination ORDER BY segment_id) AS found_destination
    FROM staged_segments GROUP BY {ITINERARY_KEY_SQL}),
enriched AS (
    SELECT {ITINERARY_KEY_SQL}, count(*) AS copies, count(DISTINCT segment_id) AS legs
    FROM ({ENRICHED_SEGMENTS_SQL}) GROUP BY {ITINERARY_KEY_SQL}),
published AS (
    SELECT {ITINERARY_KEY_SQL}, count(*) AS n, min(origin_iata) AS published_origin,
        min(destination_iata) AS published_destination
    FROM ({PROCESS_STAGED_SEGMENTS_SQL}) GROUP BY {ITINERARY_KEY_SQL})
SELECT {ITINERARY_KEY_SQL}, found_legs, found_legs - coalesce(legs, 0) AS lost_legs, coalesce(copies - legs, 0) AS extra_legs,
    coalesce(n, 0) AS published_rows, found_origin, found_destination, published_origin, published_destination
FROM found LEFT JOIN enriched USING ({ITINERARY_KEY_SQL}) LEFT JOIN published USING ({ITINERARY_KEY_SQL})
WHERE lost_legs > 0 OR extra_legs > 0 OR published_rows <> 1
"""
