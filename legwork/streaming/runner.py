"""Run streaming queries over the data that has arrived since their last run."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from legwork.session import bind_to_session
from legwork.storage import Location, checkpoint

# Arbitrarily late rows are accepted, so state never expires. RocksDB keeps it off-heap and
# checkpoints only each micro-batch's changes. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Pass the new or updated rows of ``stream`` to ``process_batch``, one micro-batch at a time, then stop.

    Progress is checkpointed under ``folder``. After a restart the last micro-batch may be replayed with
    the same batch ID, so ``process_batch`` must be idempotent. Batch IDs start at 1; if no data has ever
    arrived, an empty batch 0 is processed so that the job's tables always exist.
    """
    spark = stream.sparkSession
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1))
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
    )
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        query = writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not Location(spark, folder).glob("progress/commits/[0-9]*"):
        process_batch(spark.createDataFrame([], stream.schema), 0)


def process_available_updates(
    aggregate: DataFrame, folder: str, process_updates: Callable[[DataFrame], None]
) -> None:
    """Run :func:`process_available` on a streaming aggregate, checkpointing its updates so they can be reread.

    The updates are bound to the caller's session, as a stateful stream's session disables adaptive query execution.
    """
    process_available(
        aggregate,
        folder,
        lambda df, _: process_updates(
            bind_to_session(aggregate.sparkSession, checkpoint(df))
        ),
    )
