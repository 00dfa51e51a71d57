"""Per-airport rankings of carriers, destinations and departure times by mean departure delay."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from aerotally.functions.clock import clock_hour, is_valid_clock, weekday
from aerotally.functions.numbers import finite_or_null, mean_minutes
from aerotally.functions.rank_text import format_rank_text
from aerotally.operators.filters import (
    MissingPolicy,
    apply_missing_policy,
    has_values,
    is_complete,
)
from aerotally.operators.ranking import (
    rank_within,
    collect_ranked_lists,
    top_k_per_group,
)
from aerotally.operators.records import parse_lines
from aerotally.operators.totals import delay_totals
from aerotally.schema import CARRIERS, DESTINATIONS, LIST_LENGTH, AirportRanking
from aerotally.sinks.text import write_rank_text
from aerotally.sources.dataset import read_flights, table_path
from aerotally.sources.files import read_flight_lines
from aerotally.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)


def departure_totals(flights: DataFrame, ranking: AirportRanking) -> DataFrame:
    """Aggregate departure delays per origin and ranked item. Supports streaming DataFrames."""
    return delay_totals(flights, ["origin", ranking.item], "dep_delay")


def build_airport_lists(
    totals: DataFrame, ranking: AirportRanking, k: int = LIST_LENGTH
) -> DataFrame:
    """Build serving rows from :func:`departure_totals`, ranked by ascending mean, nulls first."""
    best = top_k_per_group(totals, ["origin"], ["mean_dep_delay", ranking.item], k)
    lists = collect_ranked_lists(best, "origin", ranking.item, ranking.column)
    return lists.withColumnRenamed("origin", "airport")


def rank_by_airport(
    flights: DataFrame,
    ranking: AirportRanking,
    k: int = LIST_LENGTH,
    policy: MissingPolicy = MissingPolicy.MEASURE,
) -> DataFrame:
    """Return each airport's ``k`` carriers or destinations with the lowest mean departure delay."""
    filtered = apply_missing_policy(flights, policy, "dep_delay")
    return build_airport_lists(departure_totals(filtered, ranking), ranking, k)


def rank_files(
    spark: SparkSession,
    source: str,
    output: str,
    ranking: AirportRanking,
    pattern: str = "*",
    k: int = LIST_LENGTH,
    policy: MissingPolicy = MissingPolicy.MEASURE,
) -> DataFrame:
    """Build rankings from files matching ``pattern``, write the rank text and return the lists."""
    flights = parse_lines(read_flight_lines(spark, source, pattern))
    lists = materialize(rank_by_airport(flights, ranking, k, policy))
    log.info("%s has the schema %s", ranking.table, lists.schema.simpleString())
    write_rank_text(lists, ranking.column, output)
    return lists.withColumn(
        "rank_text", format_rank_text(col("airport"), col(ranking.column))
    )


def compare_policies(flights: DataFrame) -> DataFrame:
    """Compute carrier mean delays and ranks per airport under all three missing-value policies."""
    means = (
        flights.filter(has_values("origin", "carrier"))
        .groupBy("origin", "carrier")
        .agg(
            mean_minutes(finite_or_null("dep_delay")).alias("mean_measure"),
            mean_minutes(when(is_complete(), col("dep_delay"))).alias("mean_complete"),
        )
    )
    ranks = {}
    for policy in (MissingPolicy.MEASURE, MissingPolicy.COMPLETE):
        mean = col(f"mean_{policy}")
        rank = rank_within(["origin"], [mean.isNull(), mean, "carrier"])
        ranks[f"rank_{policy}"] = when(mean.isNotNull(), rank)
    ranks["rank_keep"] = rank_within(["origin"], ["mean_measure", "carrier"])
    return means.withColumns(ranks)


def rank_departure_slots(flights: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each airport's ``k`` (weekday, hour) slots with the lowest mean departure delay."""
    slots = flights.filter(has_values("dep_delay") & is_valid_clock("dep_time")).select(
        col("origin").alias("airport"),
        weekday("dep_date").alias("weekday"),
        clock_hour("dep_time").alias("dep_hour"),
        "dep_delay",
    )
    totals = delay_totals(slots, ["airport", "weekday", "dep_hour"], "dep_delay")
    best = top_k_per_group(
        totals, ["airport"], ["mean_dep_delay", "weekday", "dep_hour"], k
    )
    return best.select(
        "airport", "rank", "weekday", "dep_hour", "flights", "mean_dep_delay"
    )


def carriers_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's ten carriers with the lowest mean departure delay, plus rank text."""
    source = table_path(data_dir, "flight_lines")
    return rank_files(spark, source, scratch_folder(spark, "rank_text"), CARRIERS)


def destinations_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's ten destinations with lowest mean departure delay, plus rank text."""
    source = table_path(data_dir, "flight_lines")
    return rank_files(spark, source, scratch_folder(spark, "rank_text"), DESTINATIONS)


def carriers_by_airport_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's top ten carriers, ranking those with a null mean delay first."""
    source = table_path(data_dir, "flight_lines")
    output = scratch_folder(spark, "rank_text")
    return rank_files(spark, source, output, CARRIERS, policy=MissingPolicy.KEEP).drop(
        "rank_text"
    )


def missing_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's carrier ranking across the missing-value policies."""
    return compare_policies(read_flights(spark, data_dir))


def best_times_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's ten (weekday, hour) slots with the lowest mean departure delay."""
    return rank_departure_slots(read_flights(spark, data_dir))
