"""Micro-batch plumbing shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.store import latest_path, publish, published_path, read_version

# Key of a state version that exists before the first micro-batch.
INITIAL_KEY = f"{0:012d}"

# What a stream has seen is kept on disk, with only a part of it in executor
# memory, and a micro-batch saves its changes to it instead of all of it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
PARTITIONS = "spark.sql.shuffle.partitions"


def batch_key(batch_id: int) -> str:
    """Version key of the state after micro-batch ``batch_id`` (sorts after INITIAL_KEY)."""
    return f"{batch_id + 1:012d}"


def read_file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet folder read as a stream; new files become new micro-batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def append_step(table: str, reduce: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler: add ``reduce(batch)`` to ``table`` as the batch's own version.

    A micro-batch writes no more than its own rows, however much came before;
    readers merge all versions.  A replayed batch finds its key committed and
    writes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish(reduce(batch), table, key=batch_key(batch_id))

    return handle


def run_replayed(batch: DataFrame, table: str, key: str) -> None:
    """Run a batch whose result is already in ``table``, without keeping its output.

    After a stop between publishing and Spark's own commit, Spark replays the
    batch.  Nothing is published again, but operators that keep state must
    still see the rows, or the restarted stream fails.
    """
    if published_path(batch.sparkSession, table, key):
        batch.write.format("noop").mode("overwrite").save()


def run_to_end(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Start ``stream`` into ``handler``; with ``available_now`` and ``wait`` wait until the feed is drained.

    Every micro-batch opens and saves every partition of the stream's state,
    so a new stream gets no more partitions than the cluster has cores.  A
    restarted stream keeps the number it began with.
    """
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    conf, cores = stream.sparkSession.conf, stream.sparkSession.sparkContext.defaultParallelism
    settings = STATE_SETTINGS | {PARTITIONS: str(min(int(conf.get(PARTITIONS)), cores))}
    previous = {name: conf.get(name, None) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)  # a stream takes its settings over when it starts
    try:
        query = writer.start()
    finally:
        for name, value in previous.items():
            conf.unset(name) if value is None else conf.set(name, value)
    if available_now and wait:
        query.awaitTermination()
    return query


def read_state(spark: SparkSession, state_table: str, schema: T.StructType) -> DataFrame | None:
    path = latest_path(spark, state_table)
    return None if path is None else read_version(spark, path, schema)
