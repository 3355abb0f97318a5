"""DuckDB SQL equivalents of the jobs in :mod:`legwork.plans.processing`."""

from legwork.plans.sql_forms import (
    ITINERARY_KEY_SQL,
    SEGMENTS,
    TIMED_SEGMENTS,
    hours,
    to_naive_utc,
    offset,
    seconds,
    format_zoned_time,
)
from legwork.schemas import AIRPORT_DETAILS


def _first(column: str) -> str:
    return f"first({column} ORDER BY leg) FILTER ({column} IS NOT NULL)"


def _last(column: str) -> str:
    return f"last({column} ORDER BY leg) FILTER ({column} IS NOT NULL)"


def _string_agg(column: str) -> str:
    return f"coalesce(string_agg({column}, '|' ORDER BY leg), '')"


def _number_legs(segments: str, partition_key: str, tie_breakers: str = "") -> str:
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {partition_key} ORDER BY departure_at, segment_id {tie_breakers}) AS leg
    FROM {segments} WHERE origin IS DISTINCT FROM '')"""


_VIA = f"nullif({_first('destination')}, {_last('destination')})"
_DURATION_SECONDS = seconds(_first("departure_at"), _last("arrival_at"))

CITY_DIMENSION_SQL = """
SELECT code, entry_id, country, name FROM city_entries
WHERE code IS NOT NULL QUALIFY entry_id = min(entry_id) OVER (PARTITION BY code)
"""

AIRPORT_DIMENSION_SQL = f"""
SELECT DISTINCT a.code, a.city, a.name, a.latitude, a.longitude, c.country
FROM airport_entries a JOIN ({CITY_DIMENSION_SQL}) c ON a.city = c.code
"""

CARRIER_DIMENSION_SQL = "SELECT code, name, short_name, count(*) AS mentions FROM carrier_entries GROUP BY ALL"

DUPLICATE_DICTIONARY_CODES_SQL = """
SELECT kind, code, count(*) AS mentions, count(DISTINCT description) AS versions,
    count(DISTINCT description) > 1 AS conflicting, min(entry_id) AS first_entry_id
FROM (
    SELECT 'airport' AS kind, code, entry_id, [city, name, latitude, longitude] AS description FROM airport_entries
    UNION ALL SELECT 'city', code, entry_id, [country, name] FROM city_entries
    UNION ALL SELECT 'carrier', code, entry_id, [name, short_name] FROM carrier_entries)
WHERE code IS NOT NULL GROUP BY kind, code HAVING count(*) > 1
"""

SEGMENT_TIMES_SQL = f"""
SELECT DISTINCT segment_id,
    departure_at, CASE WHEN departure_at IS NOT NULL THEN {offset("departure_time")} END AS departure_offset,
    {format_zoned_time("departure_time")} AS departure_dt,
    arrival_at, CASE WHEN arrival_at IS NOT NULL THEN {offset("arrival_time")} END AS arrival_offset,
    {format_zoned_time("arrival_time")} AS arrival_dt,
    {seconds("departure_at", "arrival_at")} AS seconds
FROM {SEGMENTS}
"""

UNREADABLE_TIME_SEGMENTS_SQL = f"""
SELECT * EXCLUDE (departure_at, arrival_at) REPLACE ({to_naive_utc("staged_at")} AS staged_at),
    CASE WHEN departure_at IS NULL THEN 'departure_time' ELSE 'arrival_time' END AS reason
FROM {SEGMENTS} WHERE origin IS DISTINCT FROM '' AND (departure_at IS NULL OR arrival_at IS NULL)
"""

ENRICHED_SEGMENTS_SQL = f"""
SELECT s.* EXCLUDE (staged_at),
    o.name AS origin_airport_name, o.country AS origin_iso_country_code,
    o.latitude AS origin_latitude, o.longitude AS origin_longitude,
    d.name AS destination_airport_name, d.country AS destination_iso_country_code,
    d.latitude AS destination_latitude, d.longitude AS destination_longitude, c.name AS airline_name
FROM {TIMED_SEGMENTS} s
JOIN ({AIRPORT_DIMENSION_SQL}) o ON s.origin = o.code
JOIN ({AIRPORT_DIMENSION_SQL}) d ON s.destination = d.code
JOIN ({CARRIER_DIMENSION_SQL}) c ON s.airline_code = c.code
WHERE s.origin <> ''
"""


def build_rollup_sql(segments: str) -> str:
    """Build the query that aggregates segments with parsed timestamps into itineraries."""
    return f"""
SELECT {ITINERARY_KEY_SQL}, count(*) AS legs, count(flight_no) AS num_stops, {_string_agg("flight_no")} AS flights,
    {_string_agg("airline_code")} AS airline_codes, {_string_agg("aircraft")} AS aircrafts, {_string_agg("width")} AS widths,
    {_first("origin")} AS origin_iata, {_VIA} AS via_iata, {_last("destination")} AS destination_iata,
    {_first("departure_at")} AS departure_at, {_last("arrival_at")} AS arrival_at,
    {_DURATION_SECONDS}::DOUBLE AS duration_dt, {hours(_DURATION_SECONDS)} AS duration
FROM {_number_legs(segments, ITINERARY_KEY_SQL)} GROUP BY {ITINERARY_KEY_SQL}
"""


ITINERARY_ROLLUP_SQL = build_rollup_sql(TIMED_SEGMENTS)

POOLED_SOLUTION_ROLLUP_SQL = f"""
SELECT workbook_id, solution_id, count(DISTINCT (flight_type, query_type, batch_number)) AS merged_itineraries,
    {_first("flight_type")} AS flight_type, count(flight_no) AS num_stops, {_string_agg("flight_no")} AS flights,
    {_first("origin")} AS origin_iata, {_VIA} AS via_iata, {_last("destination")} AS destination_iata,
    {hours(_DURATION_SECONDS)} AS duration
FROM {_number_legs(TIMED_SEGMENTS, "workbook_id, solution_id")} GROUP BY workbook_id, solution_id
"""

_ENRICHMENT_COLUMNS = [
    *[
        f"{prefix}_{field}"
        for prefix in ("origin", "destination")
        for field in AIRPORT_DETAILS
    ],
    "airline_name",
]


def _build_enriched_rollup_sql(group_key: str, id_columns: str) -> str:
    return f"""
SELECT {id_columns}, {_string_agg("flight_no")} AS flights, count(flight_no) AS num_stops,
    {_first("origin")} AS origin_iata,
    {", ".join(f"{_first('origin_' + field)} AS origin_{field}" for field in AIRPORT_DETAILS)},
    {_VIA} AS via_iata,
    {", ".join(f"{_first('destination_' + field)} AS via_{field}" for field in AIRPORT_DETAILS)},
    {_last("destination")} AS destination_iata,
    {", ".join(f"{_last('destination_' + field)} AS destination_{field}" for field in AIRPORT_DETAILS)},
    {_string_agg("airline_code")} AS airline_codes, {_string_agg("airline_name")} AS airline_names,
    {_string_agg("aircraft")} AS aircrafts, {_string_agg("width")} AS widths,
    first({format_zoned_time("departure_time")} ORDER BY leg) AS departure_dt,
    last({format_zoned_time("arrival_time")} ORDER BY leg) AS arrival_dt, {_DURATION_SECONDS} AS seconds
FROM {_number_legs(f"({ENRICHED_SEGMENTS_SQL})", group_key, "".join(f", {name} NULLS FIRST" for name in _ENRICHMENT_COLUMNS))}
GROUP BY {group_key}
"""


def _build_published_sql(itineraries_sql: str) -> str:
    return f"""
SELECT i.* EXCLUDE (seconds), o.name AS origin_country, d.name AS destination_country,
    seconds::DOUBLE AS duration_dt, {hours("seconds")} AS duration, '2026-03-15 23:00:00' AS updated
FROM ({itineraries_sql}) i
JOIN country_sheet o ON origin_iso_country_code = o.code
JOIN country_sheet d ON destination_iso_country_code = d.code
"""


ITINERARIES_WITHOUT_COUNTRIES_SQL = _build_enriched_rollup_sql(
    ITINERARY_KEY_SQL, ITINERARY_KEY_SQL
)

PROCESS_STAGED_SEGMENTS_SQL = _build_published_sql(ITINERARIES_WITHOUT_COUNTRIES_SQL)

POOLED_PUBLISHED_ITINERARIES_SQL = _build_published_sql(
    _build_enriched_rollup_sql(
        "workbook_id, solution_id",
        f"workbook_id, solution_id, {_first('flight_type')} AS flight_type",
    )
)
