"""Sessionize each airport's delayed departures into bursts to detect ongoing disruptions.

Spark's session windows would either drop late reports or keep every burst in state indefinitely,
and would sort all of a hub airport's reports in one task. Bursts are merged in a table instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.clock import month_start, utc_date, utc_hour
from aerotally.schema import LATE_MINUTES
from aerotally.sinks.table import Batch, Table
from aerotally.sources.messages import read_dataset_stream
from aerotally.streaming.airport_activity import reported_departures
from aerotally.streaming.runner import StreamRun, available_now_run
from aerotally.workspace import scratch_folder

# Session gap: a burst ends when no delayed departure is reported for longer than this.
_BURST_GAP = "INTERVAL 1 HOUR"


def start_delay_bursts(
    messages: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain bursts of delayed departures in ``output``; read them with :func:`read_bursts`.

    Reports in the same clock hour always share a burst, so they are pre-aggregated to one interval
    per airport and hour before sorting. Stored bursts are split at month boundaries, so a
    micro-batch only touches the monthly partitions it has reports for.
    """
    table = Table(messages.sparkSession, output, date_column="month")

    def merge_bursts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return _merge_intervals(existing.unionByName(updates), ["airport", "month"])

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        intervals = batch_df.groupBy("airport", utc_hour("msg_time").alias("hour")).agg(
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
            count("*").alias("flights"),
            F.max("dep_delay").alias("max_dep_delay"),
        )
        updates = intervals.withColumn("month", month_start(utc_date("hour"))).drop(
            "hour"
        )
        table.merge(updates, merge_bursts, batch)

    delayed_flights = reported_departures(messages).filter(
        col("dep_delay") >= LATE_MINUTES
    )
    return run.for_each_batch(
        delayed_flights.select("airport", "msg_time", "dep_delay"), write_batch
    )


def read_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Read the bursts written by :func:`start_delay_bursts`, merged across month boundaries."""
    return _merge_intervals(Table(spark, path).read(), ["airport"])


def stream_delay_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's delayed departure reports, grouped into bursts."""
    messages = read_dataset_stream(spark, data_dir)
    output = scratch_folder(spark, "bursts")
    start_delay_bursts(messages, output, available_now_run(spark)).awaitTermination()
    return read_bursts(spark, output)


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's time intervals that overlap or are at most ``_BURST_GAP`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    previous_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = coalesce(
        col("first_time") > previous_max_end + expr(_BURST_GAP), lit(True)
    )
    return (
        intervals.withColumn("_opens", is_burst_start)
        .withColumn("_burst", count_if("_opens").over(window))
        .groupBy(*keys, "_burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("flights").alias("flights"),
            F.max("max_dep_delay").alias("max_dep_delay"),
        )
        .drop("_burst")
    )
