"""Streaming all-time leaderboards of airports and carriers."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.numbers import mean_per_flight, sum_minutes
from aerotally.operators.filters import has_values, is_complete
from aerotally.operators.ranking import with_global_rank
from aerotally.operators.records import (
    decode_messages,
    parse_lines,
    parse_complete_messages,
)
from aerotally.operators.totals import delay_totals, traffic_totals, union_all
from aerotally.plans.rankings.leaderboards import (
    MOST_PUNCTUAL_FIRST,
    busiest_airports,
    most_punctual_carriers,
)
from aerotally.schema import LIST_LENGTH
from aerotally.sinks.leaderboard import AIRPORT_LINE, CARRIER_LINE, Leaderboard
from aerotally.sinks.table import Batch, Table
from aerotally.sources.dataset import read_flights, table_path
from aerotally.sources.files import StreamOptions, read_flight_lines
from aerotally.sources.messages import read_dataset_stream
from aerotally.streaming.runner import StreamRun, available_now_run
from aerotally.workspace import cached, scratch_folder

log = logging.getLogger(__name__)


def reported_arrivals(messages: DataFrame) -> DataFrame:
    """Parse complete messages and keep those with a carrier and an arrival delay."""
    return parse_complete_messages(messages).filter(has_values("carrier", "arr_delay"))


def start_airport_leaderboard(
    streams: Sequence[DataFrame],
    leaderboard: Leaderboard,
    run: StreamRun,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Publish the ``k`` busiest airports over any number of streams with a ``line`` column."""
    counts = traffic_totals(
        parse_lines(union_all(stream.select("line") for stream in streams))
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        leaderboard.publish(busiest_airports(batch_df, k), AIRPORT_LINE)

    return run.for_each_batch(counts, write_batch, "complete")


def start_carrier_leaderboard(
    messages: DataFrame, leaderboard: Leaderboard, run: StreamRun, k: int = LIST_LENGTH
) -> StreamingQuery:
    """Publish the ``k`` carriers with the lowest all-time mean arrival delay."""
    totals = delay_totals(reported_arrivals(messages), ["carrier"], "arr_delay")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        leaderboard.publish(most_punctual_carriers(batch_df, k), CARRIER_LINE)

    return run.for_each_batch(totals, write_batch, "complete")


def start_backfilled_ranking(
    history: DataFrame, messages: DataFrame, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain a ranking of all carriers at ``output_path`` from ``history`` and the stream.

    The history is aggregated on the first start and saved in the checkpoint directory. It never
    enters the streaming state, so a restart neither rereads nor double-counts it.
    """
    spark = messages.sparkSession
    ranking = Table(spark, output_path)
    baseline = Table(spark, run.stage("history").checkpoint)
    if not baseline.exists():
        baseline.overwrite(
            delay_totals(history.filter(is_complete()), ["carrier"], "arr_delay")
        )
    baseline_df = baseline.read().withColumnRenamed("flights", "history_flights")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        count_cols = ("history_flights", "stream_flights")
        with cached(
            batch_df.withColumnRenamed("flights", "stream_flights")
        ) as stream_df:
            combined = baseline_df.unionByName(
                stream_df, allowMissingColumns=True
            ).fillna(0, count_cols)
            mean = mean_per_flight(
                sum_minutes("total_arr_delay"), sum(map(F.sum, count_cols))
            )
            means = combined.groupBy("carrier").agg(
                *(F.sum(name).alias(name) for name in count_cols),
                mean.alias("mean_arr_delay")
            )
            ranking.overwrite(with_global_rank(means, MOST_PUNCTUAL_FIRST))

    totals = delay_totals(reported_arrivals(messages), ["carrier"], "arr_delay")
    return run.stage("stream").for_each_batch(totals, write_batch, "complete")


def logged_leaderboard(spark: SparkSession, banner: bool = True) -> Leaderboard:
    """Create a scratch leaderboard for a single run that logs its output."""
    return Leaderboard(
        Table(spark, scratch_folder(spark, "leaderboard")), log.info, banner
    )


def stream_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full message log and return the ten busiest airports."""
    leaderboard = logged_leaderboard(spark, banner=False)
    stream = decode_messages(read_dataset_stream(spark, data_dir))
    start_airport_leaderboard(
        [stream], leaderboard, available_now_run(spark)
    ).awaitTermination()
    return leaderboard.table.read().withColumn(
        "line", concat_ws(": ", "airport", "flights")
    )


def stream_airport_traffic_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airports over the union of the message and flight file streams."""
    leaderboard = logged_leaderboard(spark)
    streams = [
        decode_messages(read_dataset_stream(spark, data_dir)),
        read_flight_lines(
            spark, table_path(data_dir, "flight_lines"), follow=StreamOptions()
        ),
    ]
    start_airport_leaderboard(
        streams, leaderboard, available_now_run(spark)
    ).awaitTermination()
    return leaderboard.table.read()


def stream_carrier_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full message log and return the ten most punctual carriers."""
    leaderboard = logged_leaderboard(spark)
    messages = read_dataset_stream(spark, data_dir)
    start_carrier_leaderboard(
        messages, leaderboard, available_now_run(spark)
    ).awaitTermination()
    return leaderboard.table.read().drop("flights")


def stream_backfill_carrier_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all carriers over the stored flight history and the full message log."""
    history = read_flights(spark, data_dir)
    messages = read_dataset_stream(spark, data_dir)
    output_path = scratch_folder(spark, "carrier_ranking")
    start_backfilled_ranking(
        history, messages, output_path, available_now_run(spark)
    ).awaitTermination()
    return Table(spark, output_path).read()
