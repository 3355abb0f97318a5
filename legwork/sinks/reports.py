"""Write reports and quarantine tables alongside a job's output."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from legwork.sinks.versions import DataSet

log = logging.getLogger(__name__)


def write_report(rows: DataFrame, folder: str, *, level: int = logging.INFO) -> int:
    """Overwrite the report in ``folder``, log at ``level`` if it is non-empty, and return the row count.

    Reports can be as large as the input data, so only the row count and path are logged.
    """
    observation = Observation()
    DataSet(rows.sparkSession, folder).replace(
        rows.observe(observation, F.count("*").alias("rows"))
    )
    count = observation.get["rows"]
    if count:
        log.log(level, "%d rows reported in %s", count, folder)
    return count


def write_findings(rows: DataFrame, folder: str) -> int:
    """Write a report of problems, logging a warning if it is non-empty."""
    return write_report(rows, folder, level=logging.WARNING)
