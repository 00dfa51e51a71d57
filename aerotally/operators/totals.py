"""Counts, sums and means that support map-side partial aggregation and later merging."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from aerotally.functions.numbers import finite_or_null, mean_per_flight, sum_minutes
from aerotally.operators.filters import has_values


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more batch or streaming DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def delay_totals(flights: DataFrame, keys: Sequence[str], delay_col: str) -> DataFrame:
    """Compute ``flights``, ``total_<delay_col>`` and ``mean_<delay_col>`` per group.

    Null keys and non-finite delays are excluded. Streaming state is one sum and count per group,
    so flights are weighted equally regardless of micro-batch boundaries.
    """
    agg_exprs = count(finite_or_null(delay_col)), sum_minutes(finite_or_null(delay_col))
    totals = flights.filter(has_values(*keys)).groupBy(*keys).agg(*agg_exprs)
    totals = totals.toDF(*keys, "flights", f"total_{delay_col}")
    return totals.withColumn(
        f"mean_{delay_col}", mean_per_flight(f"total_{delay_col}", "flights")
    )


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into one row per key by summing all counts and minutes."""
    sum_exprs = (
        (sum_minutes if dtype == "double" else F.sum)(name).alias(name)
        for name, dtype in totals.dtypes
        if name not in keys
    )
    return totals.groupBy(*keys).agg(*sum_exprs)


def explode_endpoints(flights: DataFrame) -> DataFrame:
    """Explode flights into one row per non-null endpoint, adding ``airport`` and ``departing``."""
    endpoints = array(
        struct(col("origin").alias("airport"), lit(True).alias("departing")),
        struct(col("dest").alias("airport"), lit(False).alias("departing")),
    )
    return flights.select("*", inline(endpoints)).filter(has_values("airport"))


def traffic_totals(flights: DataFrame, *period_cols: str) -> DataFrame:
    """Count ``departures``, ``arrivals`` and total ``flights`` by airport and ``period_cols``."""
    departing = col("departing")
    return (
        explode_endpoints(flights)
        .groupBy(*period_cols, "airport")
        .agg(
            count_if(departing).alias("departures"),
            count_if(~departing).alias("arrivals"),
        )
        .withColumn("flights", col("departures") + col("arrivals"))
    )
