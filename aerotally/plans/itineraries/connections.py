"""As-of joins to the next departure: missed connections and wait times after cancellations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, when

from aerotally.functions.clock import (
    clock_minute,
    epoch_minute,
    is_valid_clock,
    landing_minute,
)
from aerotally.functions.numbers import finite_or_null
from aerotally.operators.as_of import join_next_event
from aerotally.operators.filters import has_values
from aerotally.operators.multisets import expand_copies
from aerotally.operators.partitions import estimate_num_partitions
from aerotally.schema import ROUTE
from aerotally.sources.dataset import read_flights


def tightest_connections(
    flights: DataFrame, shortest: int = 45, longest: int = 240, transfer: int = 30
) -> DataFrame:
    """Count how often the tightest bookable connection is missed, per airport and carrier.

    The tightest connection is the carrier's first departure ``shortest`` to ``longest`` minutes
    after a scheduled arrival, with ties broken by highest delay. It is missed if the actual
    departure is less than ``transfer`` minutes after the actual arrival.
    """
    valid_flights = flights.filter(
        has_values("dep_date", "carrier", *ROUTE, "dep_delay", "arr_delay")
        & is_valid_clock("dep_time")
        & is_valid_clock("arr_time")
    )
    keys = ["airport", "carrier"]
    # The as-of join matches strictly later events, so offset by the minimum layover minus one.
    search_offset = shortest - 1
    arrival = (
        col("dest"),
        epoch_minute(landing_minute()) + search_offset,
        col("arr_delay"),
    )
    departure = col("origin"), _scheduled_departure(), lit(None)
    events = stack(lit(2), *arrival, lit(None), *departure, -col("dep_delay"))
    timeline = valid_flights.select(
        "carrier", events.alias("airport", "minute", "arr_delay", "details")
    )
    connections = join_next_event(
        timeline, keys, estimate_num_partitions(flights, growth=2)
    )

    frequency = col("copies")
    layover = col("next_minute") - col("minute") + search_offset
    next_dep_delay = -col("next_details")
    is_missed = layover + next_dep_delay - col("arr_delay") < transfer
    return (
        connections.filter(layover <= longest)
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("connections"),
            F.sum(frequency * is_missed.cast("int")).alias("missed"),
            (F.sum(frequency * layover) / F.sum(frequency)).alias("mean_layover"),
        )
    )


def replacement_flights(flights: DataFrame) -> DataFrame:
    """Join each cancelled flight to the next operated flight on its route and add the wait time."""
    flight_cols = ["dep_date", "carrier", "flight_num", *ROUTE, "dep_time"]
    scheduled = flights.filter(has_values(*flight_cols) & is_valid_clock("dep_time"))
    departed = when(has_values("dep_delay"), struct("carrier", "flight_num"))
    cancelled = when(finite_or_null("dep_delay").isNull(), struct(*flight_cols))
    timeline = scheduled.select(*ROUTE, _scheduled_departure(), cancelled, departed)
    timeline = timeline.toDF(*ROUTE, "minute", "flight", "details")
    replacements = join_next_event(timeline, ROUTE, estimate_num_partitions(flights))
    wait_times = replacements.select(
        "flight.*",
        col("next_details.carrier").alias("next_carrier"),
        col("next_details.flight_num").alias("next_flight_num"),
        (col("next_minute") - col("minute")).alias("wait_minutes"),
        "copies",
    )
    return expand_copies(wait_times)


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the tightest bookable connection is missed, per airport and carrier."""
    return tightest_connections(read_flights(spark, data_dir))


def cancelled_flight_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next operated flight on the route and the wait time for each cancelled flight."""
    return replacement_flights(read_flights(spark, data_dir))


def _scheduled_departure() -> Column:
    return epoch_minute(clock_minute("dep_time"))
