"""Carrier leaderboard history: month-end snapshots and sliding windows.

Both jobs store one sum and count per carrier and ``msg_time`` period, so state grows by a few
thousand rows a year regardless of volume. A late message is aggregated into its event-time period
and corrects every snapshot or window that includes that period.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.clock import month_start, utc_date, utc_midnight
from aerotally.functions.numbers import mean_per_flight, sum_minutes
from aerotally.operators.ranking import top_k_per_group
from aerotally.operators.totals import merge_totals, delay_totals
from aerotally.plans.rankings.leaderboards import MOST_PUNCTUAL_FIRST
from aerotally.schema import LIST_LENGTH
from aerotally.sinks.table import Batch, Table
from aerotally.sources.messages import read_dataset_stream
from aerotally.streaming.leaderboards import reported_arrivals
from aerotally.streaming.runner import StreamRun, available_now_run
from aerotally.workspace import cached, scratch_folder

_TOTALS = ("flights", "total_arr_delay")


def start_monthly_snapshots(
    messages: DataFrame, output_path: str, run: StreamRun, k: int = LIST_LENGTH
) -> StreamingQuery:
    """Maintain a month-end snapshot of the all-time top ``k`` for each month with messages."""
    table = Table(messages.sparkSession, output_path)
    arrivals = reported_arrivals(messages).withColumn(
        "month", month_start(utc_date("msg_time"))
    )

    def write_batch(monthly_totals: DataFrame, batch: Batch) -> None:
        with cached(monthly_totals):
            table.overwrite(
                _top_carriers(_cumulative_totals(monthly_totals), "month", k)
            )

    totals = delay_totals(arrivals, ["month", "carrier"], "arr_delay")
    return run.for_each_batch(totals, write_batch, "complete")


def start_sliding_leaderboard(
    messages: DataFrame,
    output_path: str,
    run: StreamRun,
    days: int = 7,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Maintain the top ``k`` carriers per ``days``-day sliding window, aligned to UTC midnight.

    Messages are pre-aggregated by day, so only daily totals are exploded into overlapping windows.
    """
    table = Table(messages.sparkSession, output_path)
    arrivals = reported_arrivals(messages).withColumn("day", utc_date("msg_time"))
    starts = transform(sequence(date_sub("day", days - 1), "day"), utc_midnight)

    def write_batch(daily_totals: DataFrame, batch: Batch) -> None:
        exploded = daily_totals.select(
            explode(starts).alias("window_start"), "carrier", *_TOTALS
        )
        window_totals = merge_totals(exploded, ["window_start", "carrier"])
        table.overwrite(_top_carriers(window_totals, "window_start", k))

    totals = delay_totals(arrivals, ["day", "carrier"], "arr_delay")
    return run.for_each_batch(totals, write_batch, "complete")


def stream_leaderboard_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of the all-time top ten carriers."""
    messages = read_dataset_stream(spark, data_dir)
    output_path = scratch_folder(spark, "snapshots")
    start_monthly_snapshots(
        messages, output_path, available_now_run(spark)
    ).awaitTermination()
    return Table(spark, output_path).read()


def stream_sliding_carrier_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most punctual carriers per seven-day window, sliding by one day."""
    messages = read_dataset_stream(spark, data_dir)
    output_path = scratch_folder(spark, "weeks")
    start_sliding_leaderboard(
        messages, output_path, available_now_run(spark)
    ).awaitTermination()
    return Table(spark, output_path).read()


def _cumulative_totals(monthly_totals: DataFrame) -> DataFrame:
    """Compute running totals per carrier, forward-filling snapshot months where it has no data."""
    months = monthly_totals.select("month").distinct()
    last_month = lit(months.agg(F.max("month")).first()[0]).cast("date")
    carrier_window = Window.partitionBy("carrier").orderBy("month")
    valid_until = coalesce(
        add_months(lead("month").over(carrier_window), -1), last_month
    )
    running_totals = {
        "flights": F.sum("flights").over(carrier_window),
        "total_arr_delay": sum_minutes("total_arr_delay", carrier_window),
    }
    return (
        monthly_totals.withColumns({**running_totals, "until": valid_until})
        .withColumn(
            "month", explode(sequence("month", "until", expr("INTERVAL 1 MONTH")))
        )
        .join(months, "month", "left_semi")
    )


def _top_carriers(totals: DataFrame, period_col: str, k: int) -> DataFrame:
    means = totals.withColumn(
        "mean_arr_delay", mean_per_flight("total_arr_delay", "flights")
    )
    top_k = top_k_per_group(means, [period_col], MOST_PUNCTUAL_FIRST, k)
    return top_k.select(period_col, "rank", "carrier", "flights", "mean_arr_delay")
