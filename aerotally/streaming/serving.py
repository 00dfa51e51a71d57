"""Streaming upserts from the message stream into the three serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerotally.operators.filters import has_values
from aerotally.operators.records import parse_complete_messages
from aerotally.plans.rankings.by_airport import build_airport_lists, departure_totals
from aerotally.plans.routes.delays import route_means
from aerotally.schema import (
    CARRIERS,
    DESTINATIONS,
    LIST_LENGTH,
    ROUTE_DELAY_TABLE,
    AirportRanking,
)
from aerotally.sinks.serving import ServingStore, create_scratch_store
from aerotally.sinks.table import Batch
from aerotally.sources.messages import read_dataset_stream
from aerotally.streaming.runner import StreamRun, available_now_run

ROUTE_INTERVAL_SECONDS = 30


def start_airport_lists(
    messages: DataFrame,
    ranking: AirportRanking,
    store: ServingStore,
    run: StreamRun,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Upsert each airport's ``k`` carriers or destinations with the lowest all-time mean delay.

    An airport's ranking depends on all of its means, not just those updated by a batch, so the
    full state is re-ranked on every batch. The state has one row per airport and ranked item.
    """
    totals = departure_totals(
        parse_complete_messages(messages).filter(has_values("dep_delay")), ranking
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        store.upsert(ranking.table, build_airport_lists(batch_df, ranking, k))

    return run.for_each_batch(totals, upsert_batch, "complete")


def start_route_delays(
    messages: DataFrame, store: ServingStore, run: StreamRun
) -> StreamingQuery:
    """Upsert the all-time mean arrival delay of each route updated by a batch."""
    means = route_means(parse_complete_messages(messages)).drop(
        "flights", "total_arr_delay"
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        store.upsert(ROUTE_DELAY_TABLE, batch_df)

    return run.usually_every(ROUTE_INTERVAL_SECONDS).for_each_batch(
        means, upsert_batch, "update"
    )


def stream_carriers_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return each airport's ten most punctual carriers."""
    return _served_lists(spark, data_dir, CARRIERS)


def stream_destinations_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return each airport's ten most punctual destinations."""
    return _served_lists(spark, data_dir, DESTINATIONS)


def stream_route_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return the serving table of mean arrival delay per route."""
    store = create_scratch_store(spark, data_dir, ROUTE_DELAY_TABLE)
    start_route_delays(
        read_dataset_stream(spark, data_dir), store, available_now_run(spark)
    ).awaitTermination()
    return store.read(ROUTE_DELAY_TABLE)


def _served_lists(
    spark: SparkSession, data_dir: str, ranking: AirportRanking
) -> DataFrame:
    store = create_scratch_store(spark, data_dir, ranking.table)
    messages = read_dataset_stream(spark, data_dir)
    start_airport_lists(
        messages, ranking, store, available_now_run(spark)
    ).awaitTermination()
    return store.read(ranking.table)
