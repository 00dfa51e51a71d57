"""Stopover statistics, computed without enumerating individual two-leg itineraries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    struct,
)

from aerotally.functions.numbers import mean_per_flight, sum_minutes
from aerotally.operators.multisets import multiset_join
from aerotally.plans.itineraries.legs import (
    DEFAULT_RULES,
    STOPOVER_KEYS,
    TripRules,
    min_delay_per_slot,
    select_best_legs,
    first_legs,
    second_legs,
)
from aerotally.sources.dataset import read_flights
from aerotally.workspace import materialize


def choose_stopovers(flights: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Select the stopover with the lowest mean total arrival delay per origin and destination."""
    slot_delays = materialize(min_delay_per_slot(flights, rules)).withColumn(
        "copies", lit(1)
    )
    trips = multiset_join(
        first_legs(slot_delays).withColumnRenamed("arr_delay", "first_delay"),
        second_legs(slot_delays, rules.gap_days).withColumnRenamed(
            "arr_delay", "second_delay"
        ),
        STOPOVER_KEYS,
    )
    leg_delays = trips.select("*", posexplode(array("first_delay", "second_delay")))
    days = count_if(col("pos") == 0)
    stopover_stats = leg_delays.groupBy("origin", "dest", "via").agg(
        days.alias("days"),
        mean_per_flight(sum_minutes("col"), days).alias("mean_total_delay"),
    )
    return (
        stopover_stats.groupBy("origin", "dest")
        .agg(
            F.min(struct("mean_total_delay", "via", "days")).alias("best"),
            count("*").alias("stopovers"),
        )
        .select(
            "origin",
            "dest",
            "best.via",
            "best.days",
            "best.mean_total_delay",
            "stopovers",
        )
    )


def count_by_stay(
    flights: DataFrame, rules: TripRules = DEFAULT_RULES, max_stay_days: int = 7
) -> DataFrame:
    """Compute itinerary count and mean delay per stopover and stay of 1 to ``max_stay_days`` days.

    Inbound and outbound legs are pre-aggregated to daily counts and sums, then multiplied.
    """
    legs = materialize(select_best_legs(flights, rules))
    inbound, outbound = (
        leg_df.groupBy(*STOPOVER_KEYS).agg(
            F.sum("copies").alias(f"legs_{direction}"),
            sum_minutes("arr_delay", times=col("copies")).alias(f"delay_{direction}"),
        )
        for direction, leg_df in (
            ("in", first_legs(legs)),
            ("out", second_legs(legs, gap_days=0)),
        )
    )
    stay_days = explode(sequence(lit(1), lit(max_stay_days)))
    inbound_by_stay = inbound.withColumn("stay_days", stay_days).withColumn(
        "dep_date", date_add("dep_date", "stay_days")
    )
    itinerary_count = F.sum(col("legs_in") * col("legs_out"))
    delay_in = sum_minutes("delay_in", times=col("legs_out"))
    delay_out = sum_minutes("delay_out", times=col("legs_in"))
    return (
        inbound_by_stay.join(outbound, list(STOPOVER_KEYS))
        .groupBy("via", "stay_days")
        .agg(
            itinerary_count.alias("itineraries"),
            count("*").alias("start_dates"),
            mean_per_flight(delay_in + delay_out, itinerary_count).alias(
                "mean_total_delay"
            ),
        )
    )


def estimate_reach(flights: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Count connecting stopovers and estimate distinct destinations per start date and origin.

    Destinations are pre-aggregated into one HyperLogLog sketch per stopover and date, so the join
    produces one row per first leg.
    """
    slot_delays = min_delay_per_slot(flights, rules)
    outbound_groups = second_legs(slot_delays, rules.gap_days).groupBy(*STOPOVER_KEYS)
    return (
        first_legs(slot_delays)
        .join(
            outbound_groups.agg(hll_sketch_agg("dest").alias("ends")),
            list(STOPOVER_KEYS),
        )
        .groupBy("dep_date", "origin")
        .agg(
            count("*").alias("stopovers"),
            hll_sketch_estimate(hll_union_agg("ends")).alias("destinations"),
        )
    )


def best_stopover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stopover with the lowest mean total arrival delay in 2008 per airport pair."""
    return choose_stopovers(read_flights(spark, data_dir))


def itinerary_counts_by_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report itinerary counts per stopover airport for stays of one to seven days."""
    return count_by_stay(read_flights(spark, data_dir))


def approx_two_leg_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct destinations reachable in two legs per origin and date."""
    return estimate_reach(read_flights(spark, data_dir))
