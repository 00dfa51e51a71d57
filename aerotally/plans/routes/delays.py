"""Arrival delay metrics per directed route: means, rolling means and percentiles."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, unix_date, when

from aerotally.functions.numbers import (
    round_to_four_places,
    mean_per_flight,
    sum_minutes,
)
from aerotally.operators.filters import has_values, is_complete
from aerotally.operators.quantiles import approx_quantiles
from aerotally.operators.totals import delay_totals
from aerotally.schema import ROUTE
from aerotally.sources.dataset import read_flights, read_table


def route_means(flights: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of arrival delays per route.

    The mean is rounded to four decimal places. Supports streaming DataFrames.
    """
    return delay_totals(
        flights.filter(has_values("arr_delay")), ROUTE, "arr_delay"
    ).select(
        col("origin").alias("source"),
        col("dest").alias("destination"),
        "flights",
        "total_arr_delay",
        round_to_four_places(col("mean_arr_delay")).alias("mean_arrival_delay"),
    )


def audit_route_delays(
    stored_df: DataFrame, computed_df: DataFrame, tolerance: Decimal = Decimal(1)
) -> DataFrame:
    """Reconcile stored and recomputed route delays; ``tolerance`` is in minutes."""
    join_keys = ["source", "destination"]
    stored_df, computed_df = (
        df.select(*join_keys, struct("mean_arrival_delay").alias(side))
        for df, side in ((stored_df, "stored"), (computed_df, "computed"))
    )
    stored_delay = col("stored.mean_arrival_delay")
    computed_delay = col("computed.mean_arrival_delay")
    status = (
        when(isnull("stored"), "missing")
        .when(isnull("computed"), "orphaned")
        .when(F.abs(stored_delay - computed_delay) <= tolerance, "close")
        .otherwise("drifted")
    )
    return stored_df.join(computed_df, join_keys, "full").select(
        *join_keys,
        stored_delay.alias("stored_delay"),
        computed_delay.alias("computed_delay"),
        status.alias("status"),
    )


def rolling_means(flights: DataFrame, days: int = 28) -> DataFrame:
    """Compute the ``days``-day rolling and cumulative mean arrival delay per route and day.

    Flights are pre-aggregated by day, so each route's window has one row per day.
    """
    daily_df = delay_totals(
        flights.filter(has_values("arr_delay")), [*ROUTE, "dep_date"], "arr_delay"
    )
    route_window = Window.partitionBy(*ROUTE).orderBy("_day")
    rolling = route_window.rangeBetween(1 - days, 0)
    cumulative = route_window.rowsBetween(Window.unboundedPreceding, 0)
    count = F.sum("flights")
    total = col("total_arr_delay")
    return daily_df.withColumn("_day", unix_date("dep_date")).select(
        *ROUTE,
        "dep_date",
        "flights",
        count.over(rolling).alias(f"flights_{days}d"),
        mean_per_flight(sum_minutes(total, rolling), count.over(rolling)).alias(
            f"mean_{days}d"
        ),
        mean_per_flight(sum_minutes(total, cumulative), count.over(cumulative)).alias(
            "mean_to_date"
        ),
    )


def route_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`route_means` over complete flight records."""
    return route_means(read_flights(spark, data_dir).filter(is_complete()))


def route_delay_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the serving table against recomputed means for missing, orphaned and drifted routes."""
    stored_df = read_table(spark, data_dir, "stored_route_delays")
    return audit_route_delays(stored_df, route_mean_delay(spark, data_dir))


def route_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28-day rolling and cumulative mean arrival delay per route and day."""
    return rolling_means(read_flights(spark, data_dir))


def approx_route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile arrival delay per route."""
    arrivals_df = read_flights(spark, data_dir).filter(has_values(*ROUTE, "arr_delay"))
    return approx_quantiles(
        arrivals_df, ROUTE, "arr_delay", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
