"""DuckDB SQL equivalents of the queries in :mod:`legwork.plans.planning`."""

from legwork.plans.sql_forms import is_known_flight_type
from legwork.schemas import TABLE_SCHEMAS
from legwork.sources.control_sheets import SHEETS

_WORKBOOKS = """(
    SELECT workbook_id FROM role_sheet UNION SELECT workbook_id FROM type_sheet
    UNION SELECT workbook_id FROM parameter_sheet)"""

LOAD_CONTROL_SHEETS_SQL = "\nUNION ALL ".join(
    f"SELECT '{sheet}' AS sheet, row_id, '{name}' AS column_name, nullif({name}, '') AS cell FROM {sheet}"
    for sheet in SHEETS
    for name in TABLE_SCHEMAS[sheet].names
    if name not in ("row_id", "workbook_id")
)

AIRPORT_ROLES_SQL = """
SELECT row_id, workbook_id, iata_code,
    CASE WHEN origin_mark = 'X' AND destination_mark IS NULL THEN 'origin_only'
        WHEN origin_mark IS NULL AND destination_mark = 'X' THEN 'destination_only'
        WHEN origin_mark = 'X' AND destination_mark = 'X' THEN 'both' ELSE 'none' END AS role
FROM role_sheet
"""

PARAMETER_MAPS_SQL = """
SELECT workbook_id, element_name, attribute_name, last(param_value ORDER BY row_id) AS param_value,
    count(*) AS definitions
FROM parameter_sheet WHERE element_name IN ('search', 'searchControl') AND attribute_name IS NOT NULL GROUP BY ALL
"""

PARAMETER_VALUE_CHECK_SQL = f"""
SELECT workbook_id, element_name, count(row_id) AS value_count, count(row_id) = 1 AS is_valid,
    CASE WHEN count(row_id) = 1 THEN min(param_value) END AS param_value
FROM (
    SELECT workbook_id, unnest(['minConnectionTime', 'maxStopCount', 'daysAfter', 'summarizer']) AS element_name
    FROM {_WORKBOOKS})
LEFT JOIN (SELECT * FROM parameter_sheet WHERE attribute_name IS NULL) USING (workbook_id, element_name)
GROUP BY workbook_id, element_name
"""

SELECTED_FLIGHT_TYPES_SQL = f"""
WITH marked AS (
    SELECT DISTINCT workbook_id, code, CASE WHEN {is_known_flight_type("code")} THEN 'selected' ELSE 'unknown' END AS status
    FROM type_sheet WHERE selected = 'X')
SELECT * FROM marked
UNION ALL SELECT workbook_id, unnest(['F', 'H', 'J', 'L']), 'default' FROM {_WORKBOOKS}
WHERE workbook_id NOT IN (SELECT workbook_id FROM marked WHERE status = 'selected')
"""

CONTROL_SHEET_PROBLEMS_SQL = rf"""
SELECT workbook_id, 'workbook_rejected' AS problem, element_name AS item, value_count AS count
FROM ({PARAMETER_VALUE_CHECK_SQL}) WHERE NOT is_valid
UNION ALL SELECT workbook_id, 'unknown_flight_type', code, count(*) FROM type_sheet
WHERE selected = 'X' AND NOT {is_known_flight_type("code")} GROUP BY workbook_id, code
UNION ALL SELECT workbook_id, 'attribute_left_out', attribute_name, definitions FROM ({PARAMETER_MAPS_SQL})
WHERE attribute_name = 'xmlns' OR NOT regexp_full_match(attribute_name, '[\pL_][\pL0-9_.-]*')
"""

UNBATCHED_REQUESTS_SQL = f"""
WITH planned AS (SELECT workbook_id FROM ({PARAMETER_VALUE_CHECK_SQL}) GROUP BY ALL HAVING bool_and(is_valid)),
codes AS (
    SELECT workbook_id,
        coalesce(list(iata_code ORDER BY row_id) FILTER (role = 'both'), []) AS two_way,
        coalesce(list(iata_code ORDER BY row_id) FILTER (role = 'origin_only'), []) AS outbound,
        coalesce(list(iata_code ORDER BY row_id) FILTER (role = 'destination_only'), []) AS inbound
    FROM planned LEFT JOIN (SELECT * FROM ({AIRPORT_ROLES_SQL}) WHERE iata_code IS NOT NULL) USING (workbook_id)
    GROUP BY workbook_id),
typed AS (SELECT * FROM codes JOIN ({SELECTED_FLIGHT_TYPES_SQL}) USING (workbook_id) WHERE status <> 'unknown')
SELECT workbook_id, code AS flight_type, 'ORIGIN' AS query_type, 1::BIGINT AS batch_number,
    two_way || outbound AS origins, inbound AS destinations FROM typed
UNION ALL SELECT workbook_id, code, 'DESTINATION', 1, outbound, two_way || inbound FROM typed
"""
