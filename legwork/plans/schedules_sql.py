"""DuckDB SQL reference queries for :mod:`legwork.plans.schedules`."""

from legwork.plans.sql_forms import (
    DISTINCT_TIMED_SEGMENTS,
    ITINERARY_KEY_SQL,
    LEGS_WITH_NEXT,
    SEGMENTS,
    distance_km,
    all_non_empty,
    number,
)

_FLIGHT_KEY = "flight_no, origin, destination"
_IS_FLIGHT = all_non_empty("flight_no", "origin", "destination")

FLIGHT_TIMETABLE_SQL = f"""
SELECT {_FLIGHT_KEY}, departure_at, first(arrival_at ORDER BY arrival_votes DESC, arrival_at) AS arrival_at,
    count(DISTINCT arrival_at) AS arrival_versions,
    first(aircraft ORDER BY aircraft_votes DESC, aircraft) FILTER (aircraft <> '') AS aircraft,
    count(*) AS sightings, count(DISTINCT workbook_id) AS workbooks
FROM (
    SELECT *, count(*) OVER (PARTITION BY {_FLIGHT_KEY}, departure_at, arrival_at) AS arrival_votes,
        count(*) OVER (PARTITION BY {_FLIGHT_KEY}, departure_at, aircraft) AS aircraft_votes
    FROM {DISTINCT_TIMED_SEGMENTS} WHERE {_IS_FLIGHT})
GROUP BY {_FLIGHT_KEY}, departure_at
"""

LAYOVER_STATS_SQL = f"""
SELECT destination AS airport, count(*) AS connections,
    count(*) FILTER (airline_code <> next_airline) AS airline_changes, min(gap / 60) AS min_minutes,
    avg(gap / 60) AS avg_minutes, median(gap / 60) AS median_minutes, max(gap / 60) AS max_minutes
FROM {LEGS_WITH_NEXT} WHERE destination = next_origin AND destination <> '' AND gap >= 0 GROUP BY destination
"""

ONWARD_CONNECTIONS_SQL = f"""
WITH flights AS (
    SELECT DISTINCT {_FLIGHT_KEY}, departure_at, arrival_at FROM {SEGMENTS}
    WHERE {_IS_FLIGHT} AND arrival_at > departure_at)
SELECT a.*, count(b.flight_no) AS onward_flights, count(DISTINCT b.destination) AS onward_destinations,
    min(b.departure_at) AS first_onward_at
FROM flights a LEFT JOIN flights b ON b.origin = a.destination AND b.destination <> a.origin
    AND b.departure_at BETWEEN a.arrival_at + INTERVAL 60 MINUTE AND a.arrival_at + INTERVAL 24 HOUR
GROUP BY ALL
"""

AIRPORT_DAILY_MOVEMENTS_SQL = f"""
WITH flights AS (SELECT * FROM {SEGMENTS} WHERE {_IS_FLIGHT}),
movements AS (
    SELECT {_FLIGHT_KEY}, origin AS airport, departure_at AS moved_at, true AS departs FROM flights
    UNION SELECT {_FLIGHT_KEY}, destination, arrival_at, false FROM flights)
SELECT airport, moved_at::DATE AS utc_day, count(*) FILTER (departs) AS departures,
    count(*) FILTER (NOT departs) AS arrivals, max(in_next_hour) AS peak_hour_movements
FROM (
    SELECT *, count(*) OVER (PARTITION BY airport, moved_at::DATE ORDER BY moved_at
        RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING) AS in_next_hour
    FROM movements WHERE moved_at IS NOT NULL)
GROUP BY ALL
"""

AIRLINE_ROUTE_SHARE_SQL = f"""
WITH shares AS (
    SELECT origin, destination, airline_code, count(DISTINCT (flight_no, departure_at)) AS flights,
        count(DISTINCT (flight_no, departure_at)) FILTER (width = 'W') AS wide_flights,
        flights / sum(flights) OVER (PARTITION BY origin, destination) AS share
    FROM {SEGMENTS} WHERE {_IS_FLIGHT} AND airline_code <> '' AND departure_at IS NOT NULL
    GROUP BY origin, destination, airline_code)
SELECT *, sum(share * share) OVER (PARTITION BY origin, destination) AS concentration FROM shares
"""

AIRLINE_COMBINATIONS_SQL = f"""
WITH RECURSIVE flown AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY {ITINERARY_KEY_SQL}) AS itinerary, airline_code
    FROM staged_segments WHERE airline_code <> ''),
weighed AS MATERIALIZED (
    SELECT *, max(itinerary) OVER () AS total, count(*) OVER (PARTITION BY airline_code) / total AS alone FROM flown),
subsets AS (
    SELECT itinerary, total, [airline_code] AS airlines, alone AS by_chance FROM weighed
    UNION ALL SELECT s.itinerary, s.total, list_append(airlines, airline_code), by_chance * alone
    FROM subsets s JOIN weighed w ON s.itinerary = w.itinerary AND airline_code > airlines[-1])
SELECT airlines, count(*) AS itineraries, count(*) / total AS support, support / min(by_chance) AS lift
FROM subsets WHERE len(airlines) > 1 GROUP BY airlines, total HAVING count(*) >= 2 AND count(*) * 2000 >= total
"""

NEAREST_ALTERNATE_AIRPORTS_SQL = f"""
WITH airports AS (
    SELECT code, {number("latitude")} AS lat, {number("longitude")} AS lon FROM airport_entries
    WHERE code IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY code)),
active AS (
    SELECT code, lat, lon, count(DISTINCT segment_id) AS departing_segments
    FROM airports JOIN staged_segments ON code = origin GROUP BY ALL),
near AS (
    SELECT a.code AS airport, b.code AS alternate, {distance_km("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_km,
        departing_segments
    FROM airports a JOIN active b ON b.lat BETWEEN a.lat - 3 AND a.lat + 3 AND a.code <> b.code)
SELECT airport, CAST(row_number() OVER (PARTITION BY airport ORDER BY distance_km, alternate) AS INTEGER) AS rank,
    alternate, distance_km, departing_segments
FROM near WHERE distance_km <= 300 QUALIFY rank <= 3
"""
