"""DuckDB SQL equivalents of the jobs in :mod:`legwork.plans.offers`."""

from legwork.plans.sql_forms import (
    LATEST_RUNS,
    RUN_DAY,
    distance_km,
    parse_utc_time,
    number,
    all_present,
    whole,
)

_OFFER_KEY = "flight_type, flights, departure_dt"
_IS_OFFER = all_present("flight_type", "flights", "departure_dt")
_ROUTE_KEY = "flight_type, origin_iata, destination_iata"
_RUNS = """(
    SELECT *, lag(updated) OVER runs AS previous_updated, lead(updated) OVER runs AS next_updated
    FROM (SELECT DISTINCT workbook_id, updated FROM lake_itineraries)
    WINDOW runs AS (PARTITION BY workbook_id ORDER BY updated))"""

COUNTRY_PAIR_MATRIX_SQL = f"""
SELECT origin_country, destination_country, count(*) AS itineraries,
    count(*) FILTER (num_stops = '1') AS direct_itineraries,
    len(list_distinct([code FOR code IN flatten(list(string_split(airline_codes, '|'))) IF {all_present("code")}]))
        AS airlines,
    min(hours) FILTER (hours > 0) AS min_hours, avg(hours) FILTER (hours > 0) AS avg_hours
FROM (SELECT *, {number("duration")} AS hours FROM {LATEST_RUNS})
WHERE {all_present("origin_country", "destination_country")} GROUP BY origin_country, destination_country
"""

FASTEST_ITINERARIES_SQL = f"""
SELECT {_ROUTE_KEY}, CAST(row_number() OVER (PARTITION BY {_ROUTE_KEY} ORDER BY duration_hours, row_id) AS INTEGER) AS rank,
    row_id, flights, departure_dt, duration_hours
FROM (
    SELECT *, {number("duration")} AS duration_hours FROM lake_itineraries
    WHERE {all_present("flight_type", "origin_iata", "destination_iata", "flights")} AND duration_hours > 0
    QUALIFY row_number() OVER (PARTITION BY {_ROUTE_KEY}, flights ORDER BY duration_hours, row_id) = 1)
QUALIFY rank <= 3
"""

UNDOMINATED_ITINERARIES_SQL = f"""
WITH choices AS (
    SELECT {_ROUTE_KEY}, departure_at, arrival_at, stops AS num_stops, count(*) AS itineraries, min(row_id) AS row_id
    FROM (
        SELECT *, {parse_utc_time("departure_dt")} AS departure_at, {parse_utc_time("arrival_dt")} AS arrival_at,
            {whole("num_stops")} AS stops
        FROM lake_itineraries WHERE {all_present("flight_type", "origin_iata", "destination_iata")})
    WHERE arrival_at > departure_at AND stops IS NOT NULL GROUP BY ALL)
SELECT * FROM choices a WHERE NOT EXISTS (
    SELECT 1 FROM choices b
    WHERE b.flight_type = a.flight_type AND b.origin_iata = a.origin_iata AND b.destination_iata = a.destination_iata
        AND b.departure_at >= a.departure_at AND b.arrival_at <= a.arrival_at AND b.num_stops <= a.num_stops
        AND b.row_id <> a.row_id)
"""

ROUTE_DETOURS_SQL = f"""
WITH placed AS (
    SELECT row_id, origin_iata, via_iata, destination_iata,
        {number("origin_latitude")} AS o_lat, {number("origin_longitude")} AS o_lon,
        {number("via_latitude")} AS v_lat, {number("via_longitude")} AS v_lon,
        {number("destination_latitude")} AS d_lat, {number("destination_longitude")} AS d_lon
    FROM lake_itineraries WHERE {all_present("origin_iata", "via_iata", "destination_iata")})
SELECT origin_iata, via_iata, destination_iata, count(*) OVER triple AS itineraries,
    itineraries / count(*) OVER (PARTITION BY origin_iata, destination_iata) AS via_share,
    {distance_km("o_lat", "o_lon", "d_lat", "d_lon")} AS direct_km,
    {distance_km("o_lat", "o_lon", "v_lat", "v_lon")} + {distance_km("v_lat", "v_lon", "d_lat", "d_lon")} AS via_km,
    CASE WHEN direct_km >= 1 THEN via_km / direct_km END AS detour
FROM placed
WHERE abs(o_lat) <= 90 AND abs(v_lat) <= 90 AND abs(d_lat) <= 90
    AND abs(o_lon) <= 180 AND abs(v_lon) <= 180 AND abs(d_lon) <= 180
WINDOW triple AS (PARTITION BY origin_iata, via_iata, destination_iata) QUALIFY row_id = min(row_id) OVER triple
"""

DURATION_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT *, median(seconds) OVER route AS median_seconds
    FROM (SELECT row_id, origin_iata, destination_iata, {number("duration_dt")} AS seconds FROM lake_itineraries)
    WHERE {all_present("origin_iata", "destination_iata")} AND seconds IS NOT NULL
    WINDOW route AS (PARTITION BY origin_iata, destination_iata) QUALIFY count(*) OVER route >= 10)
SELECT *, median(abs(seconds - median_seconds)) OVER (PARTITION BY origin_iata, destination_iata) AS mad_seconds
FROM centred QUALIFY mad_seconds > 0 AND abs(seconds - median_seconds) > 5 * mad_seconds
"""

RUN_TO_RUN_CHANGES_SQL = f"""
WITH offers AS (
    SELECT * FROM lake_itineraries JOIN {_RUNS} USING (workbook_id, updated) WHERE {_IS_OFFER}
    QUALIFY row_id = min(row_id) OVER (PARTITION BY workbook_id, updated, {_OFFER_KEY})),
this_run AS (
    SELECT workbook_id, updated, {_OFFER_KEY}, previous_updated, row_id, arrival_dt, aircrafts
    FROM offers WHERE previous_updated IS NOT NULL),
run_before AS (
    SELECT workbook_id, next_updated AS updated, {_OFFER_KEY}, updated AS previous_updated, row_id, arrival_dt, aircrafts
    FROM offers WHERE next_updated IS NOT NULL)
SELECT workbook_id, updated, {_OFFER_KEY}, previous_updated,
    CASE WHEN b.row_id IS NULL THEN 'added' WHEN t.row_id IS NULL THEN 'removed'
        WHEN b.arrival_dt IS DISTINCT FROM t.arrival_dt OR b.aircrafts IS DISTINCT FROM t.aircrafts THEN 'changed' END
        AS change,
    b.arrival_dt AS old_arrival_dt, t.arrival_dt AS new_arrival_dt,
    b.aircrafts AS old_aircrafts, t.aircrafts AS new_aircrafts
FROM this_run t FULL JOIN run_before b USING (workbook_id, updated, {_OFFER_KEY}, previous_updated)
WHERE change IS NOT NULL
"""

ROUTE_AVAILABILITY_SPELLS_SQL = f"""
WITH offered AS (
    SELECT workbook_id, origin_iata, destination_iata, updated, previous_updated, next_updated, count(*) AS found
    FROM lake_itineraries JOIN {_RUNS} USING (workbook_id, updated)
    WHERE {all_present("origin_iata", "destination_iata")} GROUP BY ALL),
marked AS (
    SELECT *, previous_updated IS DISTINCT FROM lag(updated) OVER route AS reopens FROM offered
    WINDOW route AS (PARTITION BY workbook_id, origin_iata, destination_iata ORDER BY updated))
SELECT workbook_id, origin_iata, destination_iata, min(updated) AS first_updated, max(updated) AS last_updated,
    last(next_updated ORDER BY updated) AS closed_updated, count(*) AS runs, sum(found)::BIGINT AS itineraries
FROM (
    SELECT *, sum(reopens::INTEGER) OVER (PARTITION BY workbook_id, origin_iata, destination_iata ORDER BY updated)
        AS spell
    FROM marked)
GROUP BY workbook_id, origin_iata, destination_iata, spell
"""

CAPACITY_CHANGE_BY_COUNTRY_SQL = f"""
WITH daily AS (
    SELECT destination_country,
        CASE WHEN flight_type IN ('A', 'F', 'H', 'M', 'V') THEN 'freighter'
            WHEN flight_type IN ('B', 'C', 'G', 'J', 'L', 'Q', 'R', 'S', 'U') THEN 'passenger' END AS service,
        {RUN_DAY} AS run_day, count(DISTINCT ({_OFFER_KEY})) AS offers
    FROM lake_itineraries WHERE {all_present("destination_country")} AND {_IS_OFFER} AND service IS NOT NULL GROUP BY ALL)
SELECT a.*, coalesce(b.offers, 0) AS previous_offers, 100 * (a.offers - b.offers) / b.offers AS pct_change
FROM daily a LEFT JOIN daily b
    ON a.destination_country = b.destination_country AND a.service = b.service AND a.run_day = b.run_day + 1
"""

ITINERARY_HISTORY_UPSERT_SQL = f"""
SELECT workbook_id, {_OFFER_KEY}, min(updated) AS first_seen, max(updated) AS last_seen,
    count(DISTINCT updated) AS runs_seen,
    first(arrival_dt ORDER BY updated DESC, row_id) AS arrival_dt,
    first(aircrafts ORDER BY updated DESC, row_id) AS aircrafts,
    first(duration ORDER BY updated DESC, row_id) AS duration, bool_or(updated = newest) AS is_current
FROM (SELECT *, max(updated) OVER (PARTITION BY workbook_id) AS newest FROM lake_itineraries)
WHERE {_IS_OFFER} GROUP BY ALL
"""
