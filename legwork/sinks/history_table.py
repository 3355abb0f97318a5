"""The history table of all published itineraries."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import history
from legwork.schemas import RUN_KEY
from legwork.sinks.versions import DataSet, KeyedTable

# Loads update offers that are still on sale, so partitions for past departure weeks are not rewritten.
_DEPARTURE_WEEK_PARTITION_EXPR = (
    "unix_date(try_cast(left(departure_dt, 10) as date)) div 7"
)


class HistoryTable:
    """One row per workbook and offer. Merging lake rows is idempotent and order-independent."""

    def __init__(self, spark: SparkSession, folder: str):
        self.newest_runs = DataSet(spark, f"{folder}/newest_runs")
        self.offers = KeyedTable(
            spark,
            f"{folder}/offers",
            history.HISTORY_KEY,
            _DEPARTURE_WEEK_PARTITION_EXPR,
        )

    def merge(self, lake_df: DataFrame) -> None:
        """Upsert offers and mark those missing from a newer run as not current.

        Both writes are atomic and idempotent, so an interrupted merge can be retried with the same rows.
        """
        runs = lake_df.select(*RUN_KEY)
        if self.newest_runs.exists():
            runs = runs.unionByName(self.newest_runs.read())
        self.newest_runs.replace(history.get_latest_update_times(runs))
        existing_df = (
            history.filter_merge_candidates(self.offers.read(), lake_df)
            if self.offers.exists()
            else None
        )
        self.offers.upsert(
            history.compute_history_upserts(
                existing_df, lake_df, self.newest_runs.read()
            )
        )

    def read(self) -> DataFrame:
        return history.history_view(self.offers.read())
