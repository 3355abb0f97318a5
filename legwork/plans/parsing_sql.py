"""DuckDB SQL equivalent of the file inventory in :mod:`legwork.plans.parsing`. DuckDB cannot parse XML."""

RESULT_FILE_KEYS_SQL = r"""
SELECT doc_id, workbook_id, file_name, nullif(part.flight_type, '') AS flight_type,
    nullif(part.query_type, '') AS query_type, TRY_CAST(part.batch AS BIGINT) AS batch_number,
    row_number() OVER (PARTITION BY workbook_id, file_name ORDER BY fetched_at DESC, doc_id DESC) = 1 AS is_current,
    strlen(body) AS body_bytes
FROM (
    SELECT *, regexp_extract(file_name, '^results(ORIGIN|DESTINATION)-([A-HJ-MO-X])-batch([0-9]{1,9})\.xml$',
        ['query_type', 'flight_type', 'batch']) AS part
    FROM result_documents)
"""
