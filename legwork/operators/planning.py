"""Build search requests from control sheets.

The number of workbooks is unbounded, but each is entered manually and a request repeats its workbook's
full list of codes, so lists are collected per workbook and never across workbooks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from legwork.flight_types import DEFAULT_TYPES, is_known_type
from legwork.functions import xml_text
from legwork.functions.columns import named_struct, explode_records
from legwork.functions.text import all_non_empty, matches
from legwork.schemas import BATCH_KEY, ROUTE
from legwork.session import get_parallelism

SELECTION_MARK = "X"
BATCH_SIZE = 15

# Request elements populated from the parameter sheet, in serialization order.
ATTRIBUTE_ELEMENTS = ["search", "searchControl"]
SLICE_PARAMETERS = ["minConnectionTime", "maxStopCount", "daysAfter"]
SINGLE_PARAMETERS = [*SLICE_PARAMETERS, "summarizer"]

_ROLES = ["both", "origin_only", "destination_only"]
_AIRPORTS_PER_SHARD = 256
_BATCHES_PER_SHARD = 16


@dataclass(frozen=True)
class ControlSheets:
    """The sheets that configure a run, each holding rows from any number of workbooks."""

    roles: DataFrame
    types: DataFrame
    parameters: DataFrame

    def workbook_mentions(self) -> DataFrame:
        """Return the ``workbook_id`` of every row in all sheets, since a workbook may be absent from some."""
        roles, types, parameters = (
            sheet.select("workbook_id")
            for sheet in (self.roles, self.types, self.parameters)
        )
        return roles.union(types).union(parameters)


def with_roles(role_sheet: DataFrame) -> DataFrame:
    """Add ``role``: 'origin_only', 'destination_only', 'both', or 'none' for any other marks."""
    origin = col("origin_mark")
    destination = col("destination_mark")
    return role_sheet.withColumn(
        "role",
        when((origin == SELECTION_MARK) & (destination == SELECTION_MARK), "both")
        .when((origin == SELECTION_MARK) & destination.isNull(), "origin_only")
        .when(origin.isNull() & (destination == SELECTION_MARK), "destination_only")
        .otherwise("none"),
    )


def searched_airports(role_sheet: DataFrame) -> DataFrame:
    """Return the rows used in requests: those with an IATA code and a role other than 'none'."""
    return with_roles(role_sheet).where(
        col("iata_code").isNotNull() & (col("role") != "none")
    )


def request_attributes(parameter_sheet: DataFrame) -> DataFrame:
    """Deduplicate by workbook, element and attribute, keeping the last definition even if it is blank."""
    return (
        parameter_sheet.where(
            col("element_name").isin(ATTRIBUTE_ELEMENTS)
            & col("attribute_name").isNotNull()
        )
        .groupBy("workbook_id", "element_name", "attribute_name")
        .agg(
            max_by("param_value", "row_id").alias("param_value"),
            F.count("*").alias("definitions"),
        )
    )


def _validate_attributes(parameter_sheet: DataFrame) -> DataFrame:
    """Add ``is_writable``. A namespace prefix must be declared on the same element or an enclosing one."""
    name = col("attribute_name")
    prefix = substring_index(name, ":", 1)
    local_name = substring_index(name, ":", -1)
    is_declaration = (
        matches(name, "xmlns:[^:]+")
        & ~local_name.isin("xml", "xmlns")
        & all_non_empty("param_value")
    )
    depth = array_position(lit(ATTRIBUTE_ELEMENTS), col("element_name"))
    prefixes = collect_set(when(is_declaration, local_name)).over(
        Window.partitionBy("workbook_id").orderBy(depth)
    )
    is_bound = (
        ~name.contains(":")
        | (prefix == "xml")
        | is_declaration
        | array_contains(prefixes, prefix)
    )
    return request_attributes(parameter_sheet).withColumn(
        "is_writable", xml_text.is_valid_xml_name(name) & is_bound
    )


def find_invalid_attributes(parameter_sheet: DataFrame) -> DataFrame:
    """Return the attributes omitted from requests because their names would produce invalid XML."""
    return (
        _validate_attributes(parameter_sheet)
        .where("not is_writable")
        .drop("is_writable")
    )


def single_parameters(parameter_sheet: DataFrame) -> DataFrame:
    """Return one row per workbook with a ``struct<count, value>`` per single-valued parameter.

    The value is null unless the parameter is defined exactly once.
    """

    def aggregate_parameter(name: str) -> Column:
        is_match = (col("element_name") == name) & col("attribute_name").isNull()
        count = count_if(is_match)
        return named_struct(
            count=count,
            value=when(count == 1, F.max(when(is_match, col("param_value")))),
        )

    return parameter_sheet.groupBy("workbook_id").agg(
        *[aggregate_parameter(name).alias(name) for name in SINGLE_PARAMETERS]
    )


def check_single_parameters(sheets: ControlSheets) -> DataFrame:
    """Return one row per workbook and single-valued parameter, marked valid if it is defined exactly once."""
    parameters = sheets.parameters.unionByName(
        sheets.workbook_mentions(), allowMissingColumns=True
    )
    checks = [
        named_struct(
            element_name=lit(name),
            value_count=f"{name}.count",
            is_valid=col(f"{name}.count") == 1,
            param_value=f"{name}.value",
        )
        for name in SINGLE_PARAMETERS
    ]
    return single_parameters(parameters).select("workbook_id", explode_records(*checks))


def _get_selected_types(type_sheet: DataFrame) -> DataFrame:
    return type_sheet.where(col("selected") == SELECTION_MARK).select(
        "workbook_id", "code"
    )


def type_selection(sheets: ControlSheets) -> DataFrame:
    """Return each workbook's flight types with ``status`` 'selected', 'unknown' or 'default'."""
    selected = _get_selected_types(sheets.types).distinct()
    is_known = is_known_type("code")
    defaults = (
        sheets.workbook_mentions()
        .unionByName(_get_selected_types(sheets.types), allowMissingColumns=True)
        .groupBy("workbook_id")
        .agg(bool_or(is_known).alias("has_chosen"))
        .where(~col("has_chosen"))
        .select(
            "workbook_id",
            explode(lit(DEFAULT_TYPES)).alias("code"),
            lit("default").alias("status"),
        )
    )
    return selected.withColumn(
        "status", when(is_known, "selected").otherwise("unknown")
    ).unionByName(defaults)


def sheet_problems(sheets: ControlSheets) -> DataFrame:
    """Return validation errors for workbook owners to fix: the ``problem``, the ``item`` and its ``count``."""

    def format_problems(
        df: DataFrame, name: str, item_col: str, count_col: str
    ) -> DataFrame:
        return df.select("workbook_id", lit(name), item_col, count_col).toDF(
            "workbook_id", "problem", "item", "count"
        )

    invalid_parameters = check_single_parameters(sheets).where(~col("is_valid"))
    unknown_types = (
        _get_selected_types(sheets.types)
        .where(~is_known_type("code"))
        .groupBy("workbook_id", "code")
        .count()
    )
    invalid_attributes = find_invalid_attributes(sheets.parameters)
    return (
        format_problems(
            invalid_parameters, "workbook_rejected", "element_name", "value_count"
        )
        .union(format_problems(unknown_types, "unknown_flight_type", "code", "count"))
        .union(
            format_problems(
                invalid_attributes,
                "attribute_left_out",
                "attribute_name",
                "definitions",
            )
        )
    )


def _codes_by_role(role_sheet: DataFrame) -> DataFrame:
    """Collect each workbook's airport codes into one array per role, in sheet order."""

    def collect_codes(role: str) -> Column:
        airports = collect_list(
            when(col("role") == role, struct("row_id", "iata_code"))
        )
        return sort_array(airports)["iata_code"].alias(role)

    return (
        searched_airports(role_sheet)
        .groupBy("workbook_id")
        .agg(*map(collect_codes, _ROLES))
    )


def _build_attribute_xml(parameter_sheet: DataFrame) -> DataFrame:
    """Serialize each workbook's valid attributes into one XML attribute string per element."""

    def serialize_attributes(element: str) -> Column:
        attribute_xml = when(
            col("element_name") == element,
            xml_text.attribute("attribute_name", "param_value"),
        )
        return array_join(sort_array(collect_list(attribute_xml)), "").alias(element)

    valid_attributes = _validate_attributes(parameter_sheet).where("is_writable")
    return valid_attributes.groupBy("workbook_id").agg(
        *map(serialize_attributes, ATTRIBUTE_ELEMENTS)
    )


def _valid_workbooks(sheets: ControlSheets) -> DataFrame:
    """Return one row per valid workbook with all the inputs needed to build its requests."""
    is_valid = least(*[col(f"{name}.count") == 1 for name in SINGLE_PARAMETERS])
    selected_types = _get_selected_types(sheets.types).where(is_known_type("code"))
    return (
        single_parameters(sheets.parameters)
        .where(is_valid)
        .join(
            selected_types.groupBy("workbook_id").agg(
                collect_set("code").alias("types")
            ),
            "workbook_id",
            "left",
        )
        .join(_codes_by_role(sheets.roles), "workbook_id", "left")
        .join(_build_attribute_xml(sheets.parameters), "workbook_id", "left")
    )


def _code_elements(codes_col: str, *, are_batched: bool) -> Column:
    are_origins = (col("query_type") == "ORIGIN") == are_batched
    origins, destinations = (xml_text.text_elements(tag, codes_col) for tag in ROUTE)
    return when(are_origins, origins).otherwise(destinations)


def _slice_xml(search_date: str) -> Column:
    return xml_text.element(
        "slice",
        xml_text.text_element("date", lit(search_date)),
        *[xml_text.text_element(name, f"{name}.value") for name in SLICE_PARAMETERS],
        _code_elements("batched", are_batched=True),
        "whole_xml",
    )


def _request_xml() -> Column:
    service_type = xml_text.text_element("permittedServiceType", "flight_type")
    control = xml_text.element(
        "searchControl", service_type, "slice_xml", attributes="searchControl"
    )
    summarizer = xml_text.text_element("summarizer", "summarizer.value")
    search = xml_text.element(
        "search", xml_text.element("inputs", control), summarizer, attributes="search"
    )
    return concat(lit(xml_text.DECLARATION), search)


def _split_into_batches(queries: DataFrame, batch_size: int) -> DataFrame:
    """Split ``batched`` into numbered batches, sharding it first to distribute long lists across tasks."""

    def explode_chunks(df: DataFrame, size: int, index_col: str) -> DataFrame:
        indexed = df.withColumn(
            index_col, explode(sequence(lit(0), ceil(F.size("batched") / size) - 1))
        )
        return indexed.withColumn(
            "batched", F.slice("batched", (col(index_col) * size + 1).cast("int"), size)
        )

    shards = explode_chunks(
        queries.where(F.size("batched") > 0), batch_size * _BATCHES_PER_SHARD, "shard"
    )
    batches = explode_chunks(
        shards.repartition(
            get_parallelism(queries.sparkSession), "workbook_id", "shard"
        ),
        batch_size,
        "in_shard",
    )
    return batches.withColumn(
        "batch_number", col("shard") * _BATCHES_PER_SHARD + col("in_shard") + 1
    )


def plan_requests(
    sheets: ControlSheets, search_date: str, batch_size: int | None = BATCH_SIZE
) -> DataFrame:
    """Build one request per valid workbook, flight type, query type and batch of codes.

    An ORIGIN request searches from a batch of the two-way and origin-only airports to all
    destination-only airports; a DESTINATION request mirrors that. If ``batch_size`` is None, there is
    always exactly one batch, even if it is empty.
    """
    if batch_size is not None and batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")

    def get_codes(role: str) -> Column:
        return coalesce(role, array())

    def build_query(query_type: str, batched_role: str, unbatched_role: str) -> Column:
        batched = concat(get_codes("both"), get_codes(batched_role))
        return named_struct(
            query_type=lit(query_type), batched=batched, whole=get_codes(unbatched_role)
        )

    query_records = explode_records(
        build_query("ORIGIN", "origin_only", "destination_only"),
        build_query("DESTINATION", "destination_only", "origin_only"),
    )
    # Build each shared XML fragment once, before exploding into the rows that reuse it.
    queries = _valid_workbooks(sheets).select("*", query_records)
    queries = queries.withColumn(
        "whole_xml", _code_elements("whole", are_batched=False)
    )
    batches = (
        _split_into_batches(queries, batch_size)
        if batch_size
        else queries.withColumn("batch_number", lit(1).cast("long"))
    )
    is_origin_query = col("query_type") == "ORIGIN"
    return (
        batches.withColumn("slice_xml", _slice_xml(search_date))
        .withColumn("flight_type", explode(coalesce("types", lit(DEFAULT_TYPES))))
        .withColumn(
            "origins", when(is_origin_query, col("batched")).otherwise(col("whole"))
        )
        .withColumn(
            "destinations",
            when(is_origin_query, col("whole")).otherwise(col("batched")),
        )
        .select(
            *BATCH_KEY, "origins", "destinations", _request_xml().alias("request_xml")
        )
    )


def get_requested_pairs(role_sheet: DataFrame) -> DataFrame:
    """Return each workbook's origin-destination pairs with the number of query types that cover them.

    Pairs of two-way airports are covered by neither query type, and pairs of one-way airports by both.
    The output requires a per-workbook Cartesian product, so a large workbook's origins are hashed into
    shards that are joined in separate tasks.
    """
    role_flags = [
        F.max((col("role") == role).cast("int")).alias(role) for role in _ROLES
    ]
    num_shards = ceil(
        F.count("*").over(Window.partitionBy("workbook_id")) / _AIRPORTS_PER_SHARD
    )
    airports = (
        searched_airports(role_sheet)
        .groupBy("workbook_id", "iata_code")
        .agg(*role_flags)
        .withColumn("shards", num_shards)
    )

    def shard_airports(endpoint: str, shard: Column) -> DataFrame:
        eligible = airports.where(col("both") + col(f"{endpoint}_only") > 0)
        sharded = eligible.select(
            "workbook_id",
            shard.alias("shard"),
            col("iata_code").alias(endpoint),
            f"{endpoint}_only",
        )
        return sharded.repartition(
            get_parallelism(role_sheet.sparkSession), "workbook_id", "shard"
        )

    times_requested = col("origin_only") + col("destination_only")
    return (
        shard_airports("origin", pmod(xxhash64("iata_code"), "shards"))
        .join(
            shard_airports("destination", explode(sequence(lit(0), col("shards") - 1))),
            ["workbook_id", "shard"],
        )
        .where(col("origin") != col("destination"))
        .select("workbook_id", *ROUTE, times_requested.alias("times_requested"))
    )
