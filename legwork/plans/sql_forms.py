"""SQL fragments shared by the ``*_sql`` modules.

Those modules define each job's expected output in plain DuckDB SQL, over views named after the input
tables. They favour readability over performance, and the tests compare job results against them.
"""

ITINERARY_KEY_SQL = "workbook_id, flight_type, query_type, batch_number, solution_id"


def number(text: str) -> str:
    return rf"(CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({text} AS DOUBLE) END)"


def whole(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,9}}') THEN TRY_CAST({text} AS INTEGER) END)"


def all_present(*texts: str) -> str:
    return (
        "("
        + " AND ".join(
            f"coalesce({text}, '') NOT IN ('', 'None', 'nan', 'NaT')" for text in texts
        )
        + ")"
    )


def all_non_empty(*texts: str) -> str:
    return "(" + " AND ".join(f"coalesce({text}, '') <> ''" for text in texts) + ")"


def unless_missing(text: str) -> str:
    return f"(CASE WHEN {all_present(text)} THEN {text} END)"


def is_known_flight_type(code: str) -> str:
    return f"coalesce(regexp_full_match({code}, '[A-HJ-MO-X]'), false)"


def parse_local_time(text: str) -> str:
    """Build SQL that parses the local time from a zoned timestamp string, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    padded = f"substr(regexp_replace({text}, '(Z|[+-]..:..)$', '') || ':00', 1, 19)"
    is_zoned_timestamp = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"(CASE WHEN {is_zoned_timestamp} THEN TRY_CAST({padded} AS TIMESTAMP) END)"


def offset(text: str) -> str:
    """Build SQL that extracts the offset of a zoned timestamp string, in minutes east of UTC."""
    abs_minutes = (
        f"(TRY_CAST({text}[-5:-4] AS INTEGER) * 60 + TRY_CAST({text}[-2:] AS INTEGER))"
    )
    return f"(CASE WHEN {text} LIKE '%Z' THEN 0 WHEN {text}[-6] = '-' THEN -{abs_minutes} ELSE {abs_minutes} END)"


def parse_utc_time(text: str) -> str:
    return f"({parse_local_time(text)} - to_minutes({offset(text)}))"


def format_zoned_time(text: str) -> str:
    zone = f"CASE WHEN {offset(text)} = 0 THEN '+00:00' ELSE {text}[-6:] END"
    return f"(strftime({parse_local_time(text)}, '%Y-%m-%d %H:%M:%S') || {zone})"


def to_naive_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def seconds(start: str, end: str) -> str:
    return f"date_diff('second', {start}, {end})"


def hours(duration_seconds: str) -> str:
    return f"(round({duration_seconds} / 36.0) / 100)"


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    lat_haversine = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_haversine = f"pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    return f"(2 * 6371 * asin(sqrt(least(1, {lat_haversine} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_haversine}))))"


RUN_DAY = "CAST(updated[:10] AS DATE)"

LATEST_RUNS = "(SELECT * FROM lake_itineraries QUALIFY updated = max(updated) OVER (PARTITION BY workbook_id))"

SEGMENTS = f"""(
    SELECT *, {parse_utc_time("departure_time")} AS departure_at, {parse_utc_time("arrival_time")} AS arrival_at
    FROM staged_segments)"""

TIMED_SEGMENTS = f"(SELECT * FROM {SEGMENTS} WHERE departure_at IS NOT NULL AND arrival_at IS NOT NULL)"

DISTINCT_TIMED_SEGMENTS = f"(SELECT DISTINCT * FROM {TIMED_SEGMENTS})"

LEGS_WITH_NEXT = f"""(
    SELECT *, lead(origin) OVER legs AS next_origin, lead(airline_code) OVER legs AS next_airline,
        {seconds("arrival_at", "lead(departure_at) OVER legs")} AS gap
    FROM {DISTINCT_TIMED_SEGMENTS}
    WINDOW legs AS (PARTITION BY {ITINERARY_KEY_SQL} ORDER BY departure_at, segment_id))"""

SERVED_PAIRS = f"""(
    SELECT {ITINERARY_KEY_SQL}, first(origin ORDER BY segment_id) AS origin,
        last(destination ORDER BY segment_id) AS destination
    FROM staged_segments GROUP BY ALL)"""
