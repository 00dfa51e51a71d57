"""Leaderboards of the busiest airports and most punctual carriers, from the stored flights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from aerotally.functions.clock import month_number, month_start
from aerotally.functions.numbers import mean_minutes
from aerotally.operators.filters import has_values, is_complete
from aerotally.operators.ranking import with_global_rank, rank_within, top_k
from aerotally.operators.totals import delay_totals, traffic_totals
from aerotally.schema import LATE_MINUTES, LIST_LENGTH
from aerotally.sources.dataset import read_flights

MOST_PUNCTUAL_FIRST = ("mean_arr_delay", "carrier")


def busiest_airports(airport_counts: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the ``k`` airports with the most ``flights``, breaking ties by code."""
    return top_k(
        airport_counts.select("airport", "flights"), [-col("flights"), "airport"], k
    )


def most_punctual_carriers(
    carrier_totals: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` carriers with the lowest ``mean_arr_delay``, breaking ties by code."""
    means = carrier_totals.select("carrier", "flights", "mean_arr_delay")
    return top_k(means, MOST_PUNCTUAL_FIRST, k)


def rank_carriers_monthly(flights: DataFrame) -> DataFrame:
    """Compute each carrier's monthly punctuality and rank, with its previous month's rank."""
    by_month = Window.partitionBy("carrier").orderBy(month_number("month"))
    return (
        flights.filter(has_values("dep_date", "carrier", "arr_delay"))
        .groupBy(month_start("dep_date").alias("month"), "carrier")
        .agg(
            count("*").alias("flights"),
            mean_minutes("arr_delay").alias("mean_arr_delay"),
            avg((col("arr_delay") < LATE_MINUTES).cast("int")).alias("on_time_share"),
        )
        .withColumn("rank", rank_within(["month"], MOST_PUNCTUAL_FIRST))
        .withColumn("previous_rank", F.max("rank").over(by_month.rangeBetween(-1, -1)))
    )


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airports by departures plus arrivals."""
    return with_global_rank(
        traffic_totals(read_flights(spark, data_dir)), [-col("flights"), "airport"]
    )


def carrier_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean arrival delay over complete flight records."""
    complete = read_flights(spark, data_dir).filter(is_complete())
    return most_punctual_carriers(delay_totals(complete, ["carrier"], "arr_delay"))


def monthly_carrier_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by mean arrival delay per month, alongside their previous month's rank."""
    return rank_carriers_monthly(read_flights(spark, data_dir))
