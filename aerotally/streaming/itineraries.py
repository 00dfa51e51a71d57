"""Incremental updates of two-leg itineraries from the message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerotally.operators.filters import filter_by_year
from aerotally.operators.records import parse_messages
from aerotally.plans.itineraries.upkeep import ItineraryStore
from aerotally.schema import FLIGHT_COLUMNS
from aerotally.sources.messages import read_dataset_stream
from aerotally.streaming.runner import StreamRun, available_now_run
from aerotally.workspace import scratch_folder


def start_itineraries(
    messages: DataFrame, store: ItineraryStore, run: StreamRun
) -> StreamingQuery:
    """Add each micro-batch to ``store``, which retracts itineraries superseded by a better leg."""
    flights = filter_by_year(parse_messages(messages), store.rules.year).select(
        *FLIGHT_COLUMNS
    )
    return run.for_each_batch(flights, store.add_flights)


def stream_two_leg_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full message log and return the best two-leg itineraries of 2008."""
    store = ItineraryStore(spark, scratch_folder(spark, "itineraries"))
    start_itineraries(
        read_dataset_stream(spark, data_dir), store, available_now_run(spark)
    ).awaitTermination()
    return store.itineraries.read()
