"""Streaming readers for flight messages, from a Kafka topic or its Parquet log."""

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from aerotally.operators.broadcast import broadcast_if_small
from aerotally.schema import MESSAGE_SCHEMA
from aerotally.sinks.table import Table
from aerotally.sources.dataset import table_path
from aerotally.sources.files import StreamOptions, open_files


def read_kafka_stream(
    spark: SparkSession,
    brokers: str,
    topic: str = "flights",
    from_end: bool = False,
    messages_per_batch: int = 1_000_000_000,
    messages_per_task: int = 1_000_000,
) -> DataFrame:
    """Stream a Kafka topic from its earliest or latest offsets. Requires Spark's Kafka connector.

    The starting offsets only apply to the first run; a restart resumes from the checkpoint.
    One source reads all partitions and splits large ones across tasks. Do not union several
    sources for the same topic to increase throughput: each would deliver every message.
    """
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "latest" if from_end else "earliest",
        "maxOffsetsPerTrigger": messages_per_batch,
        "maxRecordsPerPartition": messages_per_task,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message log schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        col("timestamp").alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def read_log_stream(
    spark: SparkSession, path: str, follow: StreamOptions | None = None
) -> DataFrame:
    """Stream messages from a Parquet log as its files arrive."""
    return open_files(spark, path, "parquet", MESSAGE_SCHEMA, follow or StreamOptions())


def read_log_stream_from_latest(
    spark: SparkSession, path: str, end_offsets: Table
) -> DataFrame:
    """Stream only the messages appended to a Parquet log after the first call.

    The first call saves each partition's last offset in ``end_offsets``. Later calls reuse the
    saved offsets, so messages sent while a job was stopped still count as new.
    """
    if not end_offsets.exists():
        history = open_files(spark, path, "parquet", MESSAGE_SCHEMA, None)
        end_offsets.overwrite(
            history.groupBy("msg_partition").agg(F.max("msg_offset").alias("end"))
        )
    messages = read_log_stream(spark, path)
    return (
        messages.join(broadcast_if_small(end_offsets.read()), "msg_partition", "left")
        .filter(isnull("end") | (col("msg_offset") > col("end")))
        .select(*messages.columns)
    )


def read_message_stream(
    spark: SparkSession, uri: str, end_offsets: Table | None = None
) -> DataFrame:
    """Stream messages from ``kafka://HOST:PORT,HOST:PORT/TOPIC`` or from a Parquet log path.

    With ``end_offsets``, a new job skips the backlog; see :func:`read_log_stream_from_latest`.
    """
    parts = urlparse(uri)
    if parts.scheme == "kafka":
        return read_kafka_stream(
            spark, parts.netloc, parts.path.strip("/"), from_end=end_offsets is not None
        )
    return (
        read_log_stream(spark, uri)
        if end_offsets is None
        else read_log_stream_from_latest(spark, uri, end_offsets)
    )


def read_dataset_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's message log as a stream."""
    return read_log_stream(spark, table_path(data_dir, "flight_messages"))
