"""Hourly, daily and all-time traffic and departure delay metrics per airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    date_diff,
    lit,
    make_dt_interval,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.clock import utc_date, utc_hour
from aerotally.functions.numbers import mean_minutes, mean_per_flight, sum_minutes
from aerotally.operators.filters import has_values
from aerotally.operators.quantiles import approx_quantiles
from aerotally.operators.records import parse_messages
from aerotally.operators.totals import merge_totals, traffic_totals
from aerotally.schema import LATE_MINUTES
from aerotally.sinks.table import Batch, Table
from aerotally.sources.messages import read_dataset_stream
from aerotally.streaming.runner import StreamRun, available_now_run
from aerotally.streaming.stragglers import register_late_data_listener
from aerotally.workspace import cached, scratch_folder


def reported_departures(messages: DataFrame) -> DataFrame:
    """Return parsed messages that have a departure delay and an origin, renamed to ``airport``."""
    departures = parse_messages(messages).filter(has_values("origin", "dep_delay"))
    return departures.withColumnRenamed("origin", "airport")


def start_hourly_traffic(
    messages: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain reported departure and arrival counts per airport and UTC hour in ``output``."""
    keys = ("day", "hour_start", "airport")
    table = Table(messages.sparkSession, output, keys, date_column="day")
    hour_start = utc_hour("msg_time").alias("hour_start")
    routes = parse_messages(messages).select(hour_start, "origin", "dest")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        counts = traffic_totals(batch_df, "hour_start").drop("flights")
        table.add(counts.withColumn("day", utc_date("hour_start")), batch)

    return run.for_each_batch(routes, write_batch)


def start_daily_delays(
    messages: DataFrame,
    output: str,
    overdue_output: str,
    run: StreamRun,
    max_lateness_days: int = 7,
) -> StreamingQuery:
    """Maintain departure delay totals per airport and flight date in ``output``.

    Reports sent over ``max_lateness_days`` after the flight date are only counted as overdue and
    copied to ``overdue_output``. Lateness is based on ``msg_time``, not on processing time.
    """
    spark = messages.sparkSession
    keys = ("airport", "dep_date")
    daily_table = Table(spark, output, keys, "dep_date")
    overdue_table = Table(spark, overdue_output)
    is_overdue = col("overdue_message").isNotNull()

    def merge_daily_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        totals = merge_totals(
            existing.drop("mean_dep_delay").unionByName(updates), keys
        )
        return totals.withColumn(
            "mean_dep_delay", mean_per_flight("total_dep_delay", "flights")
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            totals = batch_df.groupBy(*keys).agg(
                count_if(~is_overdue).alias("flights"),
                sum_minutes(when(~is_overdue, col("dep_delay"))).alias(
                    "total_dep_delay"
                ),
                count_if(is_overdue).alias("overdue"),
            )
            daily_table.merge(totals, merge_daily_totals, batch)
            overdue_table.append(
                batch_df.filter(is_overdue).select("overdue_message.*"), batch
            )

    departures = reported_departures(messages).filter(has_values("dep_date"))
    is_past_cutoff = date_diff(utc_date("msg_time"), "dep_date") > max_lateness_days
    overdue_message = when(is_past_cutoff, struct(*messages.columns)).alias(
        "overdue_message"
    )
    return run.for_each_batch(
        departures.select(*keys, "dep_delay", overdue_message), write_batch
    )


def start_finalized_hourly_delays(
    messages: DataFrame,
    output: str,
    quarantine: str,
    run: StreamRun,
    watermark_minutes: int = 120,
    max_lag_days: int = 3,
) -> list[StreamingQuery]:
    """Append each airport's hourly departure delay to ``output`` once its window is finalized.

    A window is finalized when a departure is reported ``watermark_minutes`` after its end. Later
    reports for that window are dropped, so the state only holds the few open windows. Each
    micro-batch that drops late data logs it.

    One timestamp far ahead would advance the watermark past all earlier windows, so a timestamp is
    only valid if it is not in the future and at most ``max_lag_days`` after the flight date. A
    second query appends the original messages of all other departures to ``quarantine``.
    """
    departures = reported_departures(messages)
    is_within_max_lag = date_diff(utc_date("msg_time"), "dep_date") <= max_lag_days
    # Tolerate clock skew from producers whose clocks run slightly ahead.
    max_timestamp = current_timestamp() + make_dt_interval(mins=lit(watermark_minutes))
    has_valid_timestamp = (
        is_within_max_lag & (col("msg_time") <= max_timestamp)
    ).eqNullSafe(True)
    hourly_delays = (
        departures.filter(has_valid_timestamp)
        .select("msg_time", "airport", "dep_delay")
        .withWatermark("msg_time", f"{watermark_minutes} minutes")
        .groupBy(window("msg_time", "1 hour"), "airport")
        .agg(
            count("*").alias("flights"),
            count_if(col("dep_delay") >= LATE_MINUTES).alias("late_flights"),
            mean_minutes("dep_delay").alias("mean_dep_delay"),
        )
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )
    hourly_query = run.stage("hours").append_files(hourly_delays, output)
    register_late_data_listener(messages.sparkSession, hourly_query)
    invalid_messages = departures.filter(~has_valid_timestamp).select(*messages.columns)
    return [
        hourly_query,
        run.stage("doubtful").append_files(invalid_messages, quarantine),
    ]


def start_delay_percentiles(
    messages: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain each airport's approximate p50 and p90 departure delay in ``output``."""
    table = Table(messages.sparkSession, output, ["airport"])
    quantiles = {"p50": 0.5, "p90": 0.9}
    estimates = approx_quantiles(
        reported_departures(messages), ["airport"], "dep_delay", quantiles
    )
    return run.for_each_batch(
        estimates, lambda batch_df, batch: table.upsert(batch_df), "update"
    )


def stream_hourly_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported departure and arrival counts per airport and hour."""
    messages = read_dataset_stream(spark, data_dir)
    output = scratch_folder(spark, "hourly_traffic")
    start_hourly_traffic(messages, output, available_now_run(spark)).awaitTermination()
    return Table(spark, output).read().drop("day")


def stream_daily_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure delays per airport and flight date, excluding reports over a week late."""
    output = scratch_folder(spark, "daily_delays")
    overdue_output = scratch_folder(spark, "overdue")
    messages = read_dataset_stream(spark, data_dir)
    start_daily_delays(
        messages, output, overdue_output, available_now_run(spark)
    ).awaitTermination()
    daily_delays = Table(spark, output).read()
    return daily_delays.select(
        "airport", "dep_date", "flights", "mean_dep_delay", "overdue"
    )


def stream_closed_hour_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's departure delay for every finalized hour in the message log."""
    messages = read_dataset_stream(spark, data_dir)
    output = scratch_folder(spark, "closed_hours")
    quarantine = scratch_folder(spark, "doubtful")
    for query in start_finalized_hourly_delays(
        messages, output, quarantine, available_now_run(spark)
    ):
        query.awaitTermination()
    return spark.read.parquet(output)


def stream_approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming estimates of each airport's median and 90th percentile departure delay."""
    messages = read_dataset_stream(spark, data_dir)
    output = scratch_folder(spark, "percentiles")
    start_delay_percentiles(
        messages, output, available_now_run(spark)
    ).awaitTermination()
    return Table(spark, output).read()
