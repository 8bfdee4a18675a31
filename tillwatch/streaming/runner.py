"""Run streaming queries that commit each micro-batch to a warehouse exactly once."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.session import is_local
from tillwatch.sources.warehouse import WriteTransaction, Warehouse

# Data that a stream appends to and reads in every batch is compacted above this directory count.
MAX_DIRS_READ = 32

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A stream copies the session config on startup, so streams must not start concurrently.
_STREAM_START_LOCK = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[WriteTransaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch and commit its writes with the batch ID.

    Spark replays a batch if it stops between the write and its own checkpoint commit. The batch ID
    stored in the warehouse identifies replays, which makes the writes idempotent.

    Args:
        stream_name: Identifies this stream's checkpoint and progress marker in the warehouse.
        trigger_interval: Processing-time trigger interval, such as '1 minute'. If omitted, the
            stream processes all available data and stops.
    """
    progress_key = f"last_batch:{stream_name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.snapshot().marks.get(progress_key, -1):
            # The output is already committed, but stateful operators must still process the rows.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.change() as write_txn:
            process_batch(write_txn, batch_df)
            write_txn.marks[progress_key] = batch_id

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    with _STREAM_START_LOCK, _stream_defaults(stream_df.sparkSession):
        return writer.start(
            checkpointLocation=f"{warehouse.root.path}/streams/{stream_name}"
        )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``msg_id``, no matter how late they are redelivered.

    ``dropDuplicates`` would shuffle every duplicate of a message to one task, whereas an aggregation
    combines them map-side first. A message is new if all its occurrences so far came in one batch.
    In a stream, ``current_timestamp`` returns the batch timestamp, even when the batch is replayed.
    """
    grouped = messages.withColumn("batch_time", F.current_timestamp()).groupBy("msg_id")
    deduplicated_df = grouped.agg(
        F.any_value(F.struct(*messages.columns)).alias("message"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return deduplicated_df.filter("is_new").select("message.*")


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for config keys that the session has not set.

    State is never evicted, so it needs a disk-backed store and incremental changelog checkpointing.
    In local mode, Spark's default of 200 state stores per operator would only slow each batch down.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
