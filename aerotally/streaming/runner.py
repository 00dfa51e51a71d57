"""Trigger, checkpoint and session configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aerotally.sinks.table import Batch
from aerotally.workspace import CHECKPOINT_SETTING, scratch_folder

DEFAULT_INTERVAL_SECONDS = 10

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark's query ID, which is stable across restarts from the same checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming job.

    A job restarted with the same ``checkpoint`` resumes where it stopped. It triggers a micro-batch
    every ``interval_seconds`` (the job's default if unset) until it is stopped. With
    ``until_caught_up``, it processes all available input and terminates instead.
    """

    checkpoint: str
    interval_seconds: int | None = None
    until_caught_up: bool = False

    def usually_every(self, seconds: int) -> Self:
        """Return a copy whose trigger interval defaults to ``seconds`` if unset."""
        return replace(self, interval_seconds=self.interval_seconds or seconds)

    def stage(self, name: str) -> Self:
        """Return a copy with its own checkpoint subdirectory, for one stage of a job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, Batch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` on each micro-batch. A batch is replayed after a failure.

        For aggregations, set ``mode`` to ``complete`` for all rows or ``update`` for changed rows.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            write_batch(batch_df, Batch(query_id or self.checkpoint, batch_id))

        return self._start(df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def append_files(
        self, df: DataFrame, path: str, fmt: str = "parquet"
    ) -> StreamingQuery:
        """Append rows to a file sink at ``path``, with exactly-once semantics for Spark readers."""
        return self._start(df.writeStream.format(fmt).option("path", path))

    def send_to_topic(
        self, lines: DataFrame, brokers: str, topic: str
    ) -> StreamingQuery:
        """Send each ``line`` at least once to a Kafka topic. Requires Spark's Kafka connector."""
        options = {"kafka.bootstrap.servers": brokers, "topic": topic}
        values = lines.selectExpr("line AS value")
        return self._start(values.writeStream.format("kafka").options(**options))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        else:
            seconds = self.interval_seconds or DEFAULT_INTERVAL_SECONDS
            writer = writer.trigger(processingTime=f"{seconds} seconds")
        return writer.option("checkpointLocation", self.checkpoint).start()


def stream_session(
    spark: SparkSession,
    state_partitions: int | None = None,
    state_on_disk: bool = False,
) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus stream-specific overrides.

    A query's shuffle partition count is fixed at its first start, and each partition writes a state
    file per batch. Thousands of partitions suit a shuffle of raw flights; use fewer
    ``state_partitions`` for aggregates over a few thousand routes. ``state_on_disk`` enables the
    RocksDB state store, so state can exceed available memory.
    """
    settings = spark.conf.getAll | (_ROCKSDB_STATE_SETTINGS if state_on_disk else {})
    # Spark rejects this setting at runtime; the session inherits it from the SparkContext instead.
    settings.pop(CHECKPOINT_SETTING, None)
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    session = spark.newSession()
    for name, value in settings.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session


def available_now_run(spark: SparkSession) -> StreamRun:
    """Create a run with a new checkpoint that processes all available input and terminates."""
    return StreamRun(scratch_folder(spark, "progress"), until_caught_up=True)
