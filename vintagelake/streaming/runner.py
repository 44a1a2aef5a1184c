"""Run a streaming query until all available data is processed, then stop."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from vintagelake.session import get_parallelism, scoped_settings
from vintagelake.storage.table import Progress, Table

BatchHandler = Callable[[DataFrame, Progress], object]

# State grows with the number of keys, so store it on disk rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BATCH_BYTES_PER_TASK = 256 * 2**20


def default_batch_bytes(spark: SparkSession) -> int:
    """Return a batch input size in bytes that the cluster can cache and afford to reprocess after a crash."""
    return BATCH_BYTES_PER_TASK * get_parallelism(spark)


def process_available_batches(
    stream_df: DataFrame,
    target: Table,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each micro-batch not yet processed for ``target``.

    Offsets and state are checkpointed with the target table, so a later call resumes where this one
    stopped. After a crash the last batch is replayed with the same progress marker.
    An exception from ``handler`` stops the stream and propagates to the caller unchanged.
    """
    checkpoint = target.stream_checkpoint
    handler_errors: list[Exception] = []

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, {checkpoint.name: batch_id})
        except Exception as error:
            handler_errors.append(error)
            raise

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .foreachBatch(handle_batch)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if handler_errors:
            raise handler_errors[0] from None
        raise


def process_aggregate_updates(
    aggregate_df: DataFrame, target: Table, handler: BatchHandler
) -> None:
    """Run :func:`process_available_batches` in update mode for a high-cardinality aggregation.

    Each batch contains only the groups that changed. ``handler`` must consume the whole batch,
    even on a replay, because that is what commits the state.
    """
    with scoped_settings(aggregate_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        process_available_batches(aggregate_df, target, handler, "update")
