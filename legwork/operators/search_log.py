"""Evaluate a log of search calls in bulk, using joins instead of one query per call.

Calls with identical filters share one *search*, identified by ``search_id``. Searches are joined to lake rows
on a *fingerprint*, the XOR of the hashes of the filter column values, then verified column by column.
"""

import operator
from collections.abc import Iterable
from functools import reduce
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_list,
    create_map,
    exists,
    explode,
    explode_outer,
    get,
    isnull,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_values,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    substring,
    to_json,
    transform,
    transform_values,
    translate,
    try_element_at,
    try_parse_json,
    when,
    xxhash64,
)

from legwork.functions.columns import (
    alias_columns,
    coalesce_zero,
    named_struct,
    with_columns_evaluated_once,
)
from legwork.functions.text import whole_number
from legwork.operators.lookups import MeasuredCheckpoint, lookup, measure
from legwork.operators.ranking import (
    compute_bucket_rank_ranges,
    with_ranks,
    with_range_buckets,
)
from legwork.operators.salting import salted_join
from legwork.operators.search import (
    HEADING_REPLACEMENTS,
    PAGE,
    FILTER_ALIASES,
    page_count,
    page_of_rank,
)
from legwork.schemas import PUBLISHED_COLUMNS
from legwork.storage import WorkFolder, checkpoint

ERROR_MESSAGES = {
    "malformed": "The parameters must be a JSON object of strings",
    "bad_page": "The page must be a positive integer",
    "unknown_filter": "A filter names no published column",
}

_PAGE_KEY = ["search_id", "page"]


def parse_params_json(params_col: str) -> Column:
    """Parse a JSON object into a map, with null for non-string values. Return null if it is not an object."""
    param_map = try_parse_json(coalesce(params_col, lit("{}"))).try_cast(
        "map<string,variant>"
    )
    return transform_values(
        param_map,
        lambda _, value: when(to_json(value).startswith('"'), value.cast("string")),
    )


def _resolve_column(name: Column) -> Column:
    normalized = translate(name, ascii_uppercase, ascii_lowercase)
    for old, new in HEADING_REPLACEMENTS.items():
        normalized = replace(normalized, lit(old), lit(new))
    return coalesce(
        try_element_at(create_map(*map(lit, chain(*FILTER_ALIASES.items()))), name),
        normalized,
    )


def _distinct_params(calls: DataFrame) -> DataFrame:
    """Replace null ``params`` with an empty JSON object and deduplicate."""
    return calls.fillna("{}", "params").distinct()


def decode_params(calls: DataFrame) -> DataFrame:
    """Parse each distinct ``params`` into its ``page``, sorted ``filters`` and, if invalid, a ``fault`` code."""
    param_map = col("members")
    page = when(
        map_contains_key(param_map, PAGE), whole_number(param_map[PAGE])
    ).otherwise(1)
    filters = transform(
        map_entries(map_filter(param_map, lambda name, _: name != PAGE)),
        lambda entry: named_struct(
            column=_resolve_column(entry["key"]), value=entry["value"]
        ),
    )
    error_code = (
        when(param_map.isNull() | exists(map_values(param_map), isnull), "malformed")
        .when(coalesce_zero("page") < 1, "bad_page")
        .when(
            size(array_except("filters.column", lit(PUBLISHED_COLUMNS))) > 0,
            "unknown_filter",
        )
    )
    parsed = with_columns_evaluated_once(
        _distinct_params(calls.select("params")), members=parse_params_json("params")
    )
    decoded = with_columns_evaluated_once(
        parsed, filters=sort_array(array_distinct(filters)), page=page
    )
    return with_columns_evaluated_once(decoded, fault=error_code).drop("members")


def rejected_calls(calls: DataFrame) -> DataFrame:
    """Return each invalid call with its ``fault`` code and the JSON ``body`` of its error response."""
    errors = lookup(decode_params(calls).select("params", "fault").dropna())
    message = create_map(*map(lit, chain(*ERROR_MESSAGES.items())))[col("fault")]
    body = to_json(
        named_struct(error=message, query_params=try_parse_json("params")),
        {"ignoreNullFields": "false"},
    )
    rejected = _distinct_params(calls.join(errors, "params"))
    return rejected.select(
        "call_id", "called_at", "params", "fault", body.alias("body")
    )


def _column_bit(column: str) -> int:
    return 1 << PUBLISHED_COLUMNS.index(column)


def _cell_hash(column: str, value: Column) -> Column:
    return when(value.isNotNull(), xxhash64(lit(_column_bit(column)), value))


def _fingerprint(hashes: Iterable[Column]) -> Column:
    return reduce(
        lambda acc, cell_hash: acc.bitwiseXOR(coalesce_zero(cell_hash)),
        hashes,
        lit(0).cast("long"),
    )


def _build_searches(queries: DataFrame, columns: list[str]) -> DataFrame:
    """Return each search with a nullable ``wanted_`` filter value per column, a column ``mask`` and a fingerprint.

    ``anchor`` is the hash of the first filter value. Searches with conflicting filters on a column are dropped.
    """
    filters = col("filters")
    filter_values = {
        name: get(filters["value"], array_position(filters["column"], name) - 1)
        for name in columns
    }
    hashes = [_cell_hash(name, col(f"wanted_{name}")) for name in columns]
    join_keys = {
        "mask": _fingerprint(
            when(col(f"wanted_{name}").isNotNull(), _column_bit(name))
            for name in columns
        ),
        "anchor": coalesce(*hashes, lit(0).cast("long")),
        "fingerprint": _fingerprint(hashes),
    }
    return (
        queries.where(size(array_distinct(filters["column"])) == size(filters))
        .select(
            "search_id",
            *[value.alias(f"wanted_{name}") for name, value in filter_values.items()],
        )
        .distinct()
        .withColumns(join_keys)
    )


def _match_searches(
    bucketed_lake: DataFrame, searches: MeasuredCheckpoint, columns: list[str]
) -> DataFrame:
    """Return every matching pair of search and lake row, using only equi-joins.

    Each row is joined on its cell hashes to find candidate column masks, then joined to searches on its
    fingerprint for each mask. The cost per row scales with the number of masks, not the number of calls.
    """
    cell_hashes = col("cells")
    hash_array = array(
        *[_cell_hash(name, col(name)) for name in columns], lit(0).cast("long")
    )
    masked_hashes = [
        when(col("mask").bitwiseAND(_column_bit(name)) != 0, cell_hashes[index])
        for index, name in enumerate(columns)
    ]
    predicates = [
        col(f"wanted_{name}").isNull() | (col(f"wanted_{name}") == col(name))
        for name in columns
    ]
    exploded = bucketed_lake.withColumn("cells", hash_array).withColumn(
        "anchor", explode_outer(cell_hashes)
    )
    masks = measure(searches.rows.select("anchor", "mask").distinct())
    rows_with_masks = salted_join(
        exploded.dropna(subset="anchor"), masks, ["anchor"], ["row_id"]
    )
    fingerprinted = rows_with_masks.select(
        "row_id",
        "slice",
        *columns,
        "mask",
        _fingerprint(masked_hashes).alias("fingerprint"),
    )
    candidates = salted_join(
        fingerprinted, searches, ["mask", "fingerprint"], ["row_id"]
    )
    return candidates.where(reduce(operator.and_, predicates, lit(True))).select(
        "search_id", "row_id", "slice"
    )


def _build_responses(queries: MeasuredCheckpoint, matched: DataFrame) -> DataFrame:
    """Return the totals and the requested page for each distinct ``params``.

    Matches are first counted per search and range bucket. Only the buckets that overlap a
    requested page are then shuffled and sorted.
    """
    requested_pages = queries.lookup.select(*_PAGE_KEY)
    rank_ranges = checkpoint(compute_bucket_rank_ranges(matched, ["search_id"]))
    requested_ranges = (
        rank_ranges.withColumn(
            "page",
            explode(sequence(page_of_rank("first_rank"), page_of_rank("last_rank"))),
        )
        .join(requested_pages, _PAGE_KEY, "left_semi")
        .drop("page")
        .distinct()
    )
    pages = (
        with_ranks(matched, requested_ranges, ["search_id"], "row_id")
        .withColumn("page", page_of_rank("rank"))
        .join(requested_pages, _PAGE_KEY, "left_semi")
        .groupBy(*_PAGE_KEY)
        .agg(sort_array(collect_list("row_id")).alias("row_ids"))
    )
    totals = rank_ranges.where(col("first_rank") == 1).select("search_id", "total_rows")
    return (
        queries.rows.join(totals, "search_id", "left")
        .join(pages, _PAGE_KEY, "left")
        .select(
            "params",
            "page",
            *alias_columns(
                total_rows=coalesce_zero("total_rows"),
                row_ids=coalesce("row_ids", array()),
            ),
        )
        .withColumn("total_pages", page_count("total_rows"))
    )


def evaluate_search_calls(calls: DataFrame, lake: DataFrame) -> DataFrame:
    """Return each call's status, match count, page count and the ``row_ids`` on its requested page.

    The lake is read once, pruned to the filter columns, and matched once to produce a table of IDs.
    """
    calls = calls.select("call_id", "params")
    valid_params = decode_params(calls).where(col("fault").isNull())
    valid_params = valid_params.withColumn(
        "search_id", substring(sha2(to_json("filters"), 256), 1, 32)
    )
    # Encode the filter columns as a bitmask so that those used by any call can be collected in the same pass.
    column_bits = create_map(
        *chain(
            *[
                (lit(name), lit(_column_bit(name)).cast("long"))
                for name in PUBLISHED_COLUMNS
            ]
        )
    )
    mask = aggregate(
        "filters.column",
        lit(0).cast("long"),
        lambda acc, name: acc.bitwiseOR(column_bits[name]),
    )
    queries = measure(valid_params, in_use=coalesce_zero(bit_or(mask)))
    columns = [
        name
        for name in PUBLISHED_COLUMNS
        if queries.aggregates["in_use"] & _column_bit(name)
    ]
    with WorkFolder(lake.sparkSession, "matches") as work_folder:
        bucketed_lake = with_range_buckets(
            work_folder.store(lake.select("row_id", *columns)), "row_id"
        )
        matched = work_folder.store(
            _match_searches(
                bucketed_lake, measure(_build_searches(queries.rows, columns)), columns
            )
        )
        responses = measure(_build_responses(queries, matched))
    status = when(col("page").isNull(), "error").otherwise("ok")
    call_responses = salted_join(
        _distinct_params(calls), responses, ["params"], ["call_id"], "left"
    )
    return call_responses.select(
        "call_id",
        status.alias("status"),
        "page",
        "total_rows",
        "total_pages",
        "row_ids",
    )
