"""Read control sheets from input tables or CSV exports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from legwork.functions.columns import alias_columns
from legwork.functions.file_names import WORKBOOK_FOLDER_PREFIX, extract_workbook_id
from legwork.operators.planning import ControlSheets
from legwork.schemas import TABLE_SCHEMAS
from legwork.sinks.csv_files import READ_OPTIONS
from legwork.sources.tables import read_table
from legwork.storage import glob_literal

WORKBOOK_SHEETS = ["role_sheet", "type_sheet", "parameter_sheet"]
SHEETS = [*WORKBOOK_SHEETS, "country_sheet"]

# Maps each column name to its header in the control workbook.
SHEET_HEADINGS = {
    "role_sheet": {
        "iata_code": "IATA Code",
        "origin_mark": "Origin",
        "destination_mark": "Destination",
    },
    "type_sheet": {"code": "Code", "selected": "Selected"},
    "parameter_sheet": {
        "element_name": "Element",
        "attribute_name": "Attribute",
        "param_value": "Value",
    },
    "country_sheet": {"code": "code", "name": "name"},
}


class MissingColumnsError(ValueError):
    """Raised when a sheet is missing required columns."""


def read_control_sheets(spark: SparkSession, data_dir: str) -> ControlSheets:
    return ControlSheets(
        *(read_table(spark, data_dir, name) for name in WORKBOOK_SHEETS)
    )


def _read_csv_as_strings(
    spark: SparkSession, pattern: str, sheet_name: str, required_cols: Iterable[str]
) -> DataFrame:
    """Read CSV without type inference, preserving values like '02' and 'NA' (Namibia). Only blank cells are null."""
    header = spark.read.options(**READ_OPTIONS).csv(pattern).columns
    missing_cols = [column for column in required_cols if column not in header]
    if missing_cols:
        raise MissingColumnsError(
            f"{sheet_name} at {pattern} lacks the columns {', '.join(missing_cols)}"
        )
    string_schema = StructType([StructField(column, StringType()) for column in header])
    return (
        spark.read.options(**READ_OPTIONS, enforceSchema=False)
        .schema(string_schema)
        .csv(pattern)
    )


def load_sheet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the CSV export of table ``name``. Columns may be in any order, and extra columns are ignored."""
    raw_df = _read_csv_as_strings(
        spark, glob_literal(path), name, TABLE_SCHEMAS[name].names
    )
    return raw_df.select(
        *[col(field.name).cast(field.dataType) for field in TABLE_SCHEMAS[name]]
    )


def load_spreadsheet_exports(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read manual exports of sheet ``name``, which use the spreadsheet's headers and have no id columns.

    The files are ``workbook_id=<id>/<name>.csv``, or ``country_sheet.csv``, which is shared by all workbooks.
    Each file is read sequentially by a single task, so the generated row ids preserve sheet order.
    """
    subfolder = f"{WORKBOOK_FOLDER_PREFIX}*/" if name in WORKBOOK_SHEETS else ""
    raw_df = _read_csv_as_strings(
        spark,
        f"{glob_literal(folder)}/{subfolder}{name}.csv",
        name,
        SHEET_HEADINGS[name].values(),
    )
    id_cols = alias_columns(
        row_id=monotonically_increasing_id(),
        workbook_id=extract_workbook_id("_metadata.file_path"),
    )
    return raw_df.select(*id_cols, *alias_columns(**SHEET_HEADINGS[name])).select(
        *TABLE_SCHEMAS[name].names
    )


def unpivot_sheet(sheet: DataFrame, name: str) -> DataFrame:
    """Unpivot the sheet's string columns into one row per cell."""
    string_cols = [column for column, dtype in sheet.dtypes if dtype == "string"]
    return sheet.unpivot("row_id", string_cols, "column_name", "cell").select(
        lit(name).alias("sheet"), "*"
    )
