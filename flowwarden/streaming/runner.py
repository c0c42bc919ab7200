"""Shared helpers for running streaming queries and deduplicating streams."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowwarden.sources.workspace import Workspace

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Starting a query temporarily changes the session config, so queries must start one at a time.
_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Streaming query settings: trigger every `interval` until stopped, or run until caught up if it is unset.

    `state_partitions` is fixed when a query first starts. It defaults to the session's
    `spark.sql.shuffle.partitions`, or to the core count in a local session where that is unset.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None

    def source_options(self) -> dict[str, str]:
        """Return the reader options for a file source."""
        return (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )

    def trigger(self) -> dict:
        """Return the keyword arguments for `DataStreamWriter.trigger`."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


CATCH_UP = Pace()


def foreach_batch_writer(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's new or updated rows and its batch ID to `write_batch`."""
    return stream_df.writeStream.outputMode("update").foreachBatch(write_batch)


def run_streams(
    workspace: Workspace,
    pace: Pace,
    on_idle: Callable[[], object] = lambda: None,
    **writers: DataStreamWriter
) -> None:
    """Run the named streaming queries, each with its own checkpoint.

    In catch-up mode they run sequentially, so a later query sees all output of an earlier one. With
    a trigger interval they run concurrently until one fails or is stopped. `on_idle` is called
    whenever no query has data left to process.
    """
    queries: list[StreamingQuery] = []
    try:
        for name, writer in writers.items():
            configured = writer.option(
                "checkpointLocation", workspace.checkpoint_path(name)
            ).trigger(**pace.trigger())
            with _START_LOCK, _stream_settings(workspace.spark, pace):
                queries.append(configured.start())
            if not pace.interval:
                queries[-1].awaitTermination()
        if not pace.interval:
            on_idle()
        while not any(query.awaitTermination(1) for query in queries):
            if all(map(_is_idle, queries)):
                on_idle()
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives, regardless of lateness.

    Unlike a streaming `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a
    hot key can't overload the task that holds its state. `current_timestamp` is the micro-batch
    timestamp, which stays the same when the batch is replayed.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _is_idle(query: StreamingQuery) -> bool:
    """Return whether an active query has reported progress and found no new data on its latest trigger."""
    has_progress = query.lastProgress is not None
    status = query.status
    return (
        has_progress
        and not (status["isDataAvailable"] or status["isTriggerActive"])
        and query.isActive
    )


@contextmanager
def _stream_settings(spark: SparkSession, pace: Pace) -> Iterator[None]:
    """Temporarily apply the stream config and defaults for unset session keys. A query copies them at startup."""
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # State with one entry per alert or flow outgrows the heap, so it is kept on disk.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.sparkContext.master.partition("[")[0] == "local":
        # Limit overhead: each partition has its own state store, and each new file would get its own listing task.
        defaults |= {
            _SHUFFLE_PARTITIONS_KEY: cores,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        }
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if pace.state_partitions:
        settings[_SHUFFLE_PARTITIONS_KEY] = pace.state_partitions
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
