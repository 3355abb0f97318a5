"""User-facing queries and searches over the published itineraries."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import headings, lake, offers, search, search_log
from legwork.operators.search import Search
from legwork.sources.tables import read_lake, read_table

# Sample query parameters used as defaults.
SAMPLE_ORIGIN = "Italy"
SAMPLE_DESTINATION = "Kenya"
NARROW_SEARCH_PARAMS = MappingProxyType(
    {"origin": SAMPLE_ORIGIN, "destination": SAMPLE_DESTINATION, "flight type": "J"}
)
BROAD_SEARCH_PARAMS = MappingProxyType({"flight_type": "J", "page": "2"})


def typed_lake_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the lake's string columns to numbers, timestamps and arrays, converting null sentinels to null."""
    return lake.typed_view(read_lake(spark, data_dir))


def headed_lake_view(
    spark: SparkSession,
    data_dir: str,
    sql: str = "SELECT * FROM headed_lake",
    table: str = "headed_lake",
) -> DataFrame:
    """Register the lake under its dashboard headings, and run SQL that quotes them, as in "Origin Country"."""
    return headings.query_by_headings(read_lake(spark, data_dir), sql, table)


def routes_between_countries(
    spark: SparkSession,
    data_dir: str,
    origin: str = SAMPLE_ORIGIN,
    destination: str = SAMPLE_DESTINATION,
) -> DataFrame:
    """Count the published itineraries from one country to another. The result is empty if there are none."""
    return offers.route_counts(
        offers.filter_by_country_pair(read_lake(spark, data_dir), origin, destination)
    )


def flight_details_between_countries(
    spark: SparkSession,
    data_dir: str,
    origin: str = SAMPLE_ORIGIN,
    destination: str = SAMPLE_DESTINATION,
    limit: int = 10,
) -> DataFrame:
    """Return the first ``limit`` published itineraries from one country to another, with typed duration and times."""
    return offers.get_flight_details(
        offers.filter_by_country_pair(read_lake(spark, data_dir), origin, destination),
        limit,
    )


def airline_duration_stats(
    spark: SparkSession, data_dir: str, leg_threshold: int = 5
) -> DataFrame:
    """Summarise leg counts and itinerary durations for airlines with more than ``leg_threshold`` legs, slowest first."""
    return offers.summarise_airline_durations(read_lake(spark, data_dir), leg_threshold)


def search_flights(
    spark: SparkSession,
    data_dir: str,
    params: Mapping[str, str] = NARROW_SEARCH_PARAMS,
    after: int | None = None,
) -> DataFrame:
    """Return one page of itineraries matching the given equality filters.

    Uses the page number in ``params``, or keyset pagination if the row id ``after`` is given.
    """
    lake_df = read_lake(spark, data_dir)
    request = Search.from_params(params)
    return (
        search.get_result_page(lake_df, request)
        if after is None
        else search.get_page_after(lake_df, request, after)
    )


def search_response_json(
    spark: SparkSession, data_dir: str, params: Mapping[str, str] = BROAD_SEARCH_PARAMS
) -> DataFrame:
    """Return one page of search results as the endpoint's JSON response."""
    return search.response(read_lake(spark, data_dir), Search.from_params(params))


def search_all_pages(
    spark: SparkSession, data_dir: str, params: Mapping[str, str] = BROAD_SEARCH_PARAMS
) -> DataFrame:
    """Return all search matches with their page number and position, ignoring the requested page."""
    return search.paginate_matches(
        read_lake(spark, data_dir), Search.from_params(params)
    )


def search_page_index(
    spark: SparkSession, data_dir: str, params: Mapping[str, str] = BROAD_SEARCH_PARAMS
) -> DataFrame:
    """Return the first and last row id of each result page, so any page can be served without an offset scan."""
    return search.page_index(read_lake(spark, data_dir), Search.from_params(params))


def rejected_search_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged calls that the endpoint rejects, each with its cause and JSON error response."""
    return search_log.rejected_calls(read_table(spark, data_dir, "search_calls"))


def answer_search_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged call with its own filters and page. An invalid call does not affect the others."""
    return search_log.evaluate_search_calls(
        read_table(spark, data_dir, "search_calls"), read_lake(spark, data_dir)
    )
