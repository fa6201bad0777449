"""Shared streaming utilities: the file source, micro-batch processing and deduplication across batches."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetroll.operators.batching import split_by_range
from fleetroll.session import session_settings
from fleetroll.workspace import new_scratch_path

BatchHandler = Callable[[DataFrame, str], None]

STATE_PARTITIONS_SETTING = "spark.fleetroll.stream.statePartitions"

_DEFAULT_STATE_PARTITIONS = "64"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_as_stream(
    df: DataFrame, order_by: Column, num_batches: int = 3
) -> DataFrame:
    """Replay a static DataFrame as micro-batches ordered by ``order_by`` to backfill a streaming job."""
    spark = df.sparkSession
    inbox_path = new_scratch_path(spark, "inbox")
    for batch_df in split_by_range(df, order_by, num_batches):
        batch_df.write.parquet(inbox_path, mode="append")
    num_files = spark.read.load(inbox_path, format="binaryFile").count()
    return read_inbox(spark, inbox_path, df.schema, math.ceil(num_files / num_batches))


def consume_batches(
    stream_df: DataFrame, target: str, handler: BatchHandler, every: str | None = None
) -> None:
    """Call ``handler`` with each batch of new or updated rows and a load ID that is stable across restarts.

    Table writes are idempotent per load ID, so a batch replayed after a restart creates no duplicates. Returns
    once all available input is processed, unless ``every`` sets a trigger interval (such as ``"5 minutes"``).
    """
    await_all_queries(start(stream_df, f"{target}/checkpoint", handler, every))


def start(
    stream_df: DataFrame, checkpoint_path: str, handler: BatchHandler, every: str | None
) -> StreamingQuery:
    """Start a query like :func:`consume_batches` without blocking, for jobs that run concurrent streams."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark cannot cache a batch that has a sort order. This drops the order and keeps every partition.
        batch_df = batch_df.coalesce(2**31 - 1)
        try:
            # count() forces the stateful operators to process the whole batch, regardless of what the handler reads.
            batch_df.persist().count()
            handler(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with session_settings(
        stream_df.sparkSession, _state_settings(stream_df.sparkSession)
    ):
        return writer.foreachBatch(handle_batch).start()


def await_all_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a row repeated
    millions of times does not cause task skew. The batch timestamp is constant, even on replay.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    first_seen_df = timestamped_df.groupBy(*stream_df.columns).agg(
        F.min("_batch_time").alias("_first_seen")
    )
    return first_seen_df.where(col("_first_seen") == current_timestamp()).drop(
        "_first_seen"
    )


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, defaulting to disk-backed RocksDB because state grows with the key count.

    A checkpoint permanently fixes the number of state partitions, so it is never derived from the available
    cores. It comes from the stream setting, falling back to the session's shuffle partitions and then to 64.
    """
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    partitions_key = "spark.sql.shuffle.partitions"
    return {
        provider_key: spark.conf.get(provider_key, _ROCKSDB_STATE_STORE),
        partitions_key: spark.conf.get(
            STATE_PARTITIONS_SETTING,
            spark.conf.get(partitions_key, _DEFAULT_STATE_PARTITIONS),
        ),
    }
