"""Read saved search responses from a folder of XML files, one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index, xxhash64

from legwork.functions.columns import alias_columns
from legwork.sources.tables import read_documents
from legwork.sources.whole_files import read_whole_files


def read_result_files(
    spark: SparkSession, folder: str, workbook_id: int | None = None
) -> DataFrame:
    """Read the files under ``folder`` into the columns of ``result_documents``, with a binary ``body``.

    ``doc_id`` is a hash of the path relative to ``folder``, so it stays stable when a file is overwritten.
    """
    columns = alias_columns(
        doc_id=xxhash64("path"),
        workbook_id="workbook_id",
        file_name=substring_index("path", "/", -1),
        fetched_at="modified",
        body="content",
    )
    return read_whole_files(spark, folder, workbook_id).select(*columns)


def read_responses(
    spark: SparkSession, data_dir: str, xml_dir: str | None, workbook_id: int | None
) -> DataFrame:
    """Read the XML files under ``xml_dir`` if given, otherwise the ``result_documents`` table."""
    return (
        read_result_files(spark, xml_dir, workbook_id)
        if xml_dir
        else read_documents(spark, data_dir)
    )
