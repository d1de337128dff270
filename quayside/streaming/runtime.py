"""Sources, triggers and state store settings shared by the streaming jobs."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.schemas import ORDER_UPDATES

# Input size per micro-batch, which bounds the work to redo after an interruption.
BYTES_PER_BATCH = 64 * 2**30

# State grows with the number of orders, so keep it on disk in RocksDB rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()

# Number of salt buckets per key in the first deduplication stage.
_DEDUP_BUCKETS = 256


def stream_updates(
    spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream raw order updates from a Parquet file, or recursively from a directory.

    A backlog is processed in micro-batches of about ``bytes_per_batch``, or of one larger file.
    """
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": bytes_per_batch}
    return spark.readStream.schema(ORDER_UPDATES).options(**options).parquet(path)


def deduplicate_stream(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by key, emitting each key in the micro-batch where it first appears.

    Duplicates are first dropped within salt buckets, so a heavily repeated key does not bottleneck
    a single task.
    """
    salted_df = df.withColumn("lane", F.spark_partition_id() % _DEDUP_BUCKETS)
    return (
        salted_df.dropDuplicates([*keys, "lane"])
        .dropDuplicates(list(keys))
        .drop("lane")
    )


def build_stream_writer(
    df: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with a trigger interval such as '1 minute', or ``availableNow`` if None."""
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries copy them on start."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_aggregate(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's updated groups and batch ID to ``write_batch``.

    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent.
    """
    writer = (
        build_stream_writer(df, checkpoint, every)
        .outputMode("update")
        .foreachBatch(write_batch)
    )
    with _start_lock, _state_store_defaults(df.sparkSession):
        return writer.start()
