"""DuckDB reference SQL for the queries that need no model, comparing the actual words instead of hashes."""

from string import ascii_lowercase, ascii_uppercase

from legwork.llm.corpus import WORD_PATTERN

# The Base32 alphabet (RFC 4648).
_BASE32 = ascii_uppercase + "234567"


def _windows_sql(width: int, text_expr: str = "text") -> str:
    """Build CTEs with a row per ``word``, its position ``place`` and the ``phrase`` of up to ``width`` words it starts."""
    return f"""
    split AS (SELECT doc_id, regexp_extract_all({text_expr}, '{WORD_PATTERN}') AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT *, array_to_string(list(word) OVER ahead, ' ') AS phrase, count(*) OVER ahead = {width} AS is_whole
        FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING))"""


def _coverage_sql(width: int, predicate: str) -> str:
    """Build CTEs that flag a word as ``is_covered`` if it lies in a full-width window matching ``predicate``."""
    return f"""{_windows_sql(width)},
    marked AS (SELECT doc_id, place, word, is_whole AND {predicate} AS is_marked FROM windows),
    covered AS (
        SELECT *, bool_or(is_marked) OVER (PARTITION BY doc_id ORDER BY place ROWS {width - 1} PRECEDING) AS is_covered
        FROM marked)"""


NEAR_DUPLICATE_LINK_COUNTS_SQL = f"""
WITH RECURSIVE {_windows_sql(5, f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")},
    shingles AS (SELECT DISTINCT doc_id, phrase FROM windows WHERE is_whole OR place = 1),
    sizes AS (SELECT doc_id, count(phrase) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS partner
        FROM sized a JOIN sized b ON a.phrase = b.phrase AND a.doc_id != b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other)
SELECT doc_id, n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

NEAR_DUPLICATE_COMPONENTS_SQL = NEAR_DUPLICATE_LINK_COUNTS_SQL

ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    digested AS (
        SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
            min(page_id) OVER (PARTITION BY payload) AS first_id
        FROM payloads)
SELECT page_id, payload_bytes,
    array_to_string([
        substr('{_BASE32}', ((('0x' || substr(digest, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5)) & 31) + 1, 1)
        FOR n IN range(32)], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM digested
"""

QUALITY_MEASURES_SQL = f"""
WITH {_coverage_sql(5, "count(*) OVER (PARTITION BY doc_id, phrase) > 1")},
    counted AS (
        SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
            coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
            count(*) FILTER (is_covered) AS n_repeat_words
        FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id),
    lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents),
    repeats AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
        FROM lines WHERE regexp_matches(line, '{WORD_PATTERN}') GROUP BY doc_id)
SELECT doc_id, n_words, word_chars, n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM counted LEFT JOIN repeats USING (doc_id)
"""

RECURRING_PASSAGE_REMOVAL_SQL = f"""
WITH {_coverage_sql(50, "min(doc_id) OVER (PARTITION BY phrase) < doc_id")}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_covered) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_covered), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
