"""File naming conventions for search requests and responses."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_extract

from legwork.flight_types import FLIGHT_TYPES
from legwork.functions.text import UNSIGNED_INT_PATTERN

REQUEST_PREFIX = "query"
RESULT_PREFIX = "results"
WORKBOOK_FOLDER_PREFIX = "workbook_id="

_RESULT_NAME_PATTERN = rf"\A{RESULT_PREFIX}(ORIGIN|DESTINATION)-([{''.join(FLIGHT_TYPES)}])-batch({UNSIGNED_INT_PATTERN})\.xml\z"


def _batch_file_name(prefix: str) -> Column:
    return concat(
        lit(prefix),
        "query_type",
        lit("-"),
        "flight_type",
        lit("-batch"),
        "batch_number",
        lit(".xml"),
    )


def request_file_name() -> Column:
    """Build the request file name for the row's batch."""
    return _batch_file_name(REQUEST_PREFIX)


def result_file_name() -> Column:
    """Build the response file name for the row's batch."""
    return _batch_file_name(RESULT_PREFIX)


def workbook_file_path(file_name: Column) -> Column:
    """Prefix a file name with its workbook directory, since file names are not unique across workbooks."""
    return concat(lit(WORKBOOK_FOLDER_PREFIX), "workbook_id", lit("/"), file_name)


def extract_workbook_id(path: Column | str) -> Column:
    """Extract the ID from the innermost workbook directory in a path, or return null if there is none."""
    return regexp_extract(path, f".*/{WORKBOOK_FOLDER_PREFIX}(-?[0-9]+)/", 1).try_cast(
        "long"
    )


def parse_result_file_name(file_name: str) -> dict[str, Column]:
    """Parse the batch key columns from a response file name. All are null if the name does not match."""

    def extract_group(group: int) -> Column:
        return nullif(regexp_extract(file_name, _RESULT_NAME_PATTERN, group), lit(""))

    return {
        "flight_type": extract_group(2),
        "query_type": extract_group(1),
        "batch_number": extract_group(3).cast("long"),
    }
