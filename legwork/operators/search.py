"""Filtered, paginated search over the lake. Filter values are passed as literals, never interpolated into SQL."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    to_json,
    when,
)

from legwork.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    coalesce_zero,
    named_struct,
    integer_divide,
)
from legwork.functions.text import NUMBER_PATTERN, UNSIGNED_INT_PATTERN, matches, number
from legwork.operators.headings import HEADING_TO_COLUMN
from legwork.operators.ranking import (
    compute_bucket_rank_ranges,
    with_ranks,
    with_range_buckets,
)
from legwork.schemas import PUBLISHED_COLUMNS

PAGE = "page"
PAGE_SIZE = 100
FILTER_ALIASES = {"origin": "origin_country", "destination": "destination_country"}
# Callers may refer to a column by its dashboard heading, such as 'Airline Name(s)'.
HEADING_REPLACEMENTS = {" ": "_", "%": "pct", "(": "", ")": ""}

ROUTE_COLUMNS = [
    "flight_type",
    "origin_iata",
    "origin_country",
    "destination_iata",
    "destination_country",
    "num_stops",
]

# Pages up to this one use a per-task top-N; deeper pages would leave too many rows to merge.
_LAST_SHALLOW_PAGE = 10


class InvalidSearchError(ValueError):
    """Raised when a search call has an invalid filter or page number."""


def _resolve_column(name: str) -> str:
    normalized = name.lower().translate(str.maketrans(HEADING_REPLACEMENTS))
    column = FILTER_ALIASES.get(name) or HEADING_TO_COLUMN.get(name.lower(), normalized)
    if column not in PUBLISHED_COLUMNS:
        raise InvalidSearchError(f"Unknown filter {name!r}")
    return column


@dataclass(frozen=True)
class Search:
    """A validated search call: ``(column, value)`` equality filters and the requested page."""

    filters: tuple[tuple[str, str], ...] = ()
    page: int = 1

    @classmethod
    def from_params(cls, params: Mapping[str, str] | None) -> "Search":
        params = dict(params or {})
        page = str(params.pop(PAGE, 1))
        if not re.fullmatch(UNSIGNED_INT_PATTERN, page) or int(page) < 1:
            raise InvalidSearchError(
                f"The page must be a positive integer, not {page!r}"
            )
        for name, value in params.items():
            if not isinstance(value, str):
                raise InvalidSearchError(
                    f"The value of {name!r} must be text, not {value!r}"
                )
        return cls(
            tuple((_resolve_column(name), value) for name, value in params.items()),
            int(page),
        )


def page_of_rank(rank: ColumnOrName) -> Column:
    return integer_divide(as_column(rank) + PAGE_SIZE - 1, PAGE_SIZE)


def page_count(total_rows: ColumnOrName) -> Column:
    """Return the number of pages. A search with no matches has one empty page."""
    return greatest(page_of_rank(total_rows), lit(1))


def apply_search_filters(lake: DataFrame, search: Search) -> DataFrame:
    """Return all matching rows. The equality predicates are pushed down to the scan."""
    for column, value in search.filters:
        lake = lake.where(col(column) == lit(value))
    return lake


def _result_columns() -> dict[str, ColumnOrName]:
    return {
        **{name: name for name in ROUTE_COLUMNS},
        "duration_hours": number("duration"),
        "departure_dt": "departure_dt",
        "arrival_dt": "arrival_dt",
        "airlines": "airline_names",
    }


def _get_page_rows(lake: DataFrame, search: Search) -> DataFrame:
    matched = apply_search_filters(lake, search)
    if search.page <= _LAST_SHALLOW_PAGE:
        return (
            matched.orderBy("row_id")
            .offset((search.page - 1) * PAGE_SIZE)
            .limit(PAGE_SIZE)
        )
    bucketed = with_range_buckets(matched, "row_id")
    overlaps_page = lit(search.page).between(
        page_of_rank("first_rank"), page_of_rank("last_rank")
    )
    rank_ranges = compute_bucket_rank_ranges(bucketed, []).where(overlaps_page)
    page_rows = with_ranks(bucketed, rank_ranges, [], "row_id").where(
        page_of_rank("rank") == search.page
    )
    return page_rows.orderBy("row_id").limit(PAGE_SIZE)


def get_result_page(lake: DataFrame, search: Search) -> DataFrame:
    """Return the requested page of matches, ordered by ascending ``row_id``."""
    return _get_page_rows(lake, search).select(
        "row_id", *alias_columns(**_result_columns())
    )


def get_page_after(lake: DataFrame, search: Search, row_id: int) -> DataFrame:
    """Return the page after ``row_id`` using keyset pagination. The scan skips earlier rows at any page depth."""
    return get_result_page(lake.where(col("row_id") > row_id), Search(search.filters))


def paginate_matches(lake: DataFrame, search: Search) -> DataFrame:
    """Return every match with its page number and position on the page, avoiding a single-partition sort."""
    bucketed = with_range_buckets(apply_search_filters(lake, search), "row_id")
    pagination_cols = alias_columns(
        page=page_of_rank("rank"),
        position=((col("rank") - 1) % PAGE_SIZE + 1).cast("int"),
        total_pages=page_count("total_rows"),
    )
    ranked = with_ranks(
        bucketed, compute_bucket_rank_ranges(bucketed, []), [], "row_id"
    )
    return ranked.select(
        "row_id", *pagination_cols, *alias_columns(**_result_columns())
    )


def page_index(lake: DataFrame, search: Search) -> DataFrame:
    """Return each page's size and first and last ``row_id``; the last is the cursor for :func:`get_page_after`."""
    page_stats = alias_columns(
        matches=count("*"), first_row_id=F.min("row_id"), last_row_id=F.max("row_id")
    )
    return paginate_matches(lake, search).groupBy("page").agg(*page_stats)


def response(lake: DataFrame, search: Search) -> DataFrame:
    """Return one row with the JSON response ``body``. All result fields are strings, and nulls become ''."""
    fields = {
        **_result_columns(),
        "duration_hours": when(matches("duration", NUMBER_PATTERN), col("duration")),
    }
    result = named_struct(
        **{name: coalesce(value, lit("")) for name, value in fields.items()}
    )
    page_rows = _get_page_rows(lake, search).select(
        named_struct(row_id="row_id", result=result).alias("listed")
    )
    total = apply_search_filters(lake, search).agg(count("*").alias("total_rows"))
    aggregated = page_rows.unionByName(total, allowMissingColumns=True).agg(
        sort_array(collect_list("listed")).alias("listed"),
        page_count(coalesce_zero(F.max("total_rows"))).alias("total_pages"),
    )
    page = lit(search.page)
    page_size = lit(PAGE_SIZE)
    body = to_json(
        named_struct(
            page=page,
            pageSize=page_size,
            data="listed.result",
            totalPages="total_pages",
        )
    )
    pagination_cols = alias_columns(
        page=page, page_size=page_size, total_pages="total_pages"
    )
    return aggregated.select(
        *pagination_cols, *alias_columns(row_ids="listed.row_id", body=body)
    )
