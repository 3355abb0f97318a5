"""Column lists and table schemas shared by all jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BATCH_KEY = ["workbook_id", "flight_type", "query_type", "batch_number"]
# Solution ids restart in every result document, so they identify an itinerary only within its batch.
ITINERARY_KEY = [*BATCH_KEY, "solution_id"]
POOLED_KEY = ["workbook_id", "solution_id"]
RUN_KEY = ["workbook_id", "updated"]
# Natural key that identifies a published offer across runs.
OFFER_KEY = ["flight_type", "flights", "departure_dt"]
ROUTE = ["origin", "destination"]
AIRPORT_PAIR = ["origin_iata", "destination_iata"]
COUNTRY_PAIR = ["origin_country", "destination_country"]

LEG_COLUMNS = [
    *ROUTE,
    "flight_no",
    "airline_code",
    "aircraft",
    "width",
    "departure_time",
    "arrival_time",
]

# Columns of each entity type referenced in the result documents.
ENTRY_COLUMNS = {
    "carrier": ["code", "name", "short_name"],
    "city": ["code", "country", "name"],
    "airport": ["code", "city", "name", "latitude", "longitude"],
    "aircraft": ["code", "name", "width"],
}

STOPS = ["origin", "via", "destination"]
AIRPORT_DETAILS = ["airport_name", "iso_country_code", "latitude", "longitude"]
COORDINATE_COLUMNS = [
    f"{stop}_{axis}" for stop in STOPS for axis in ("latitude", "longitude")
]

ITINERARY_COLUMNS = [
    "flights",
    "num_stops",
    *[f"{stop}_{field}" for stop in STOPS for field in ("iata", *AIRPORT_DETAILS)],
    "airline_codes",
    "airline_names",
    "aircrafts",
    "widths",
    "departure_dt",
    "arrival_dt",
    *COUNTRY_PAIR,
    "duration_dt",
    "duration",
]

# Columns that dashboards expect in the published data, although no search populates them.
PLACEHOLDER_COLUMNS = [
    "departure_time_local",
    "arrival_time_local",
    "flight_num",
    "airline_iata",
    "arrival_time_hour",
    "origin_closed",
    "destination_closed",
    "country_alert_updated",
    "alert_date",
    "alert_time",
    "message",
    "transport_mode",
    "current_capacity_status",
    "current_capacity_status_ind",
    "passenger_flight_capacity_pct_change",
    "passenger_flight_capacity_pct_change_num",
    "freighter_capacity_pct_change",
    "freighter_capacity_pct_change_num",
    "dummy_column_4",
    "dummy_column_5",
    "dummy_column_6",
]

PUBLISHED_COLUMNS = ["flight_type", *ITINERARY_COLUMNS, *PLACEHOLDER_COLUMNS, "updated"]

# The type of every published column in the reporting table.
REPORTING_TYPES = {
    **dict.fromkeys(PUBLISHED_COLUMNS, "string"),
    **dict.fromkeys([*COORDINATE_COLUMNS, "duration"], "double"),
    "num_stops": "int",
}

_NON_STRING_TYPES: dict[str, DataType] = {
    **dict.fromkeys(
        ["row_id", "doc_id", "segment_id", "entry_id", "call_id", "reply_id"],
        LongType(),
    ),
    **dict.fromkeys(
        ["workbook_id", "batch_number", "solution_id", "elapsed_ms"], LongType()
    ),
    **dict.fromkeys(["fetched_at", "staged_at", "called_at"], TimestampType()),
    **dict.fromkeys(["origins", "destinations"], ArrayType(StringType())),
    "http_status": IntegerType(),
}


def _build_schema(*names: str) -> StructType:
    return StructType(
        [StructField(name, _NON_STRING_TYPES.get(name, StringType())) for name in names]
    )


TABLE_SCHEMAS = {
    "role_sheet": _build_schema(
        "row_id", "workbook_id", "iata_code", "origin_mark", "destination_mark"
    ),
    "type_sheet": _build_schema("row_id", "workbook_id", "code", "selected"),
    "parameter_sheet": _build_schema(
        "row_id", "workbook_id", "element_name", "attribute_name", "param_value"
    ),
    "country_sheet": _build_schema("row_id", "code", "name"),
    "result_documents": _build_schema(
        "doc_id", "workbook_id", "file_name", "fetched_at", "body"
    ),
    "staged_segments": _build_schema(
        "segment_id", *ITINERARY_KEY, *LEG_COLUMNS, "staged_at"
    ),
    "airport_entries": _build_schema("entry_id", *ENTRY_COLUMNS["airport"]),
    "city_entries": _build_schema("entry_id", *ENTRY_COLUMNS["city"]),
    "carrier_entries": _build_schema("entry_id", *ENTRY_COLUMNS["carrier"]),
    "lake_itineraries": _build_schema("row_id", "workbook_id", *PUBLISHED_COLUMNS),
    "search_calls": _build_schema("call_id", "called_at", "params"),
    "service_replies": _build_schema(
        "reply_id",
        "workbook_id",
        "flight_type",
        "origins",
        "destinations",
        "http_status",
        "elapsed_ms",
        "body",
    ),
}
