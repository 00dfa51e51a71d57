"""Per-route comparisons of carriers and their services."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from aerotally.functions.clock import month_number, month_start
from aerotally.functions.numbers import finite_or_null, mean_per_flight, sum_minutes
from aerotally.operators.filters import has_values
from aerotally.operators.ranking import rank_within, top_k_per_group
from aerotally.operators.totals import delay_totals
from aerotally.plans.rankings.leaderboards import MOST_PUNCTUAL_FIRST
from aerotally.schema import LIST_LENGTH, ROUTE
from aerotally.sources.dataset import read_flights

_SERVICE_KEYS = ("carrier", "flight_num", *ROUTE)


def rank_route_carriers(flights: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each route's ``k`` carriers with the lowest mean arrival delay, and the route mean."""
    totals = delay_totals(
        flights.filter(has_values("arr_delay")), [*ROUTE, "carrier"], "arr_delay"
    )
    window = Window.partitionBy(*ROUTE)
    route_mean = mean_per_flight(
        sum_minutes("total_arr_delay", window), F.sum("flights").over(window)
    )
    best = top_k_per_group(
        totals.withColumn("route_mean_arr_delay", route_mean),
        ROUTE,
        MOST_PUNCTUAL_FIRST,
        k,
    )
    return best.select(
        *ROUTE, "rank", "carrier", "flights", "mean_arr_delay", "route_mean_arr_delay"
    )


def head_to_head(flights: DataFrame) -> DataFrame:
    """Count wins (lower mean arrival delay) and draws per carrier pair on shared routes and days.

    Flights are pre-aggregated to one mean per carrier, route and day, so the self-join's size for
    a route and day depends on the number of carriers rather than the number of flights.
    """
    join_keys = ["dep_date", *ROUTE]
    daily = delay_totals(
        flights.filter(has_values("arr_delay")), [*join_keys, "carrier"], "arr_delay"
    )
    side_a, side_b = (
        daily.select(
            *join_keys,
            col("carrier").alias(f"carrier_{side}"),
            col("mean_arr_delay").alias(f"mean_{side}"),
        )
        for side in "ab"
    )
    mean_a, mean_b = col("mean_a"), col("mean_b")
    return (
        side_a.join(side_b, join_keys)
        .filter(col("carrier_a") < col("carrier_b"))
        .groupBy("carrier_a", "carrier_b")
        .agg(
            count_distinct(*ROUTE).alias("routes"),
            count("*").alias("meetings"),
            count_if(mean_a < mean_b).alias("wins_a"),
            count_if(mean_a > mean_b).alias("wins_b"),
            count_if(mean_a == mean_b).alias("draws"),
        )
    )


def flag_chronic_delays(
    flights: DataFrame, max_delay_minutes: int = 30, min_flights: int = 10
) -> DataFrame:
    """Flag months in which most of a regular service's flights were late, with the streak length.

    A flight counts as late if its arrival delay exceeds ``max_delay_minutes`` or it never arrived.
    """
    acceptable_count = count_if(finite_or_null("arr_delay") <= max_delay_minutes)
    monthly = (
        flights.filter(has_values(*_SERVICE_KEYS, "dep_date"))
        .groupBy(*_SERVICE_KEYS, month_start("dep_date").alias("month"))
        .agg(
            count("*").alias("flights"),
            (count("*") - acceptable_count).alias("bad_flights"),
        )
        .filter(col("flights") >= min_flights)
        .withColumn("chronic", col("bad_flights") * 2 > col("flights"))
    )
    # Gaps and islands: month minus row number is constant for consecutive months with equal flags.
    streak_id = month_number("month") - rank_within(
        [*_SERVICE_KEYS, "chronic"], ["month"]
    )
    streak = rank_within([*_SERVICE_KEYS, "chronic", "_run"], ["month"])
    return (
        monthly.withColumn("_run", streak_id)
        .withColumn("streak", when(col("chronic"), streak).otherwise(0))
        .drop("_run")
    )


def carriers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's ten carriers with the lowest mean arrival delay."""
    return rank_route_carriers(read_flights(spark, data_dir))


def carrier_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins and draws for each pair of carriers, on the routes and days where both flew."""
    return head_to_head(read_flights(spark, data_dir))


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag regular services that are chronically delayed, with the number of consecutive months."""
    return flag_chronic_delays(read_flights(spark, data_dir))
