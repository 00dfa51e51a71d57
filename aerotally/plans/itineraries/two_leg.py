"""Two-leg itineraries: the best morning flight from X to Y, then the best afternoon one to Z."""

from pyspark.sql import Column, DataFrame, SparkSession

from aerotally.operators.multisets import multiset_join
from aerotally.operators.records import cast_fields
from aerotally.plans.ingest.cleaning import clean_fields
from aerotally.plans.ingest.loading import store_flights
from aerotally.plans.itineraries.legs import (
    DEFAULT_RULES,
    STOPOVER_KEYS,
    TripRules,
    select_best_legs,
    first_legs,
    second_legs,
)
from aerotally.sinks.table import Table
from aerotally.sources.dataset import register_flights, table_path
from aerotally.sources.files import snapshot_raw_files
from aerotally.workspace import materialize, scratch_folder, unique_name


def pair_legs(
    legs: DataFrame, gap_days: int, period: Column | None = None
) -> DataFrame:
    """Join each first leg to all connecting second legs; ties and duplicates multiply the rows.

    ``legs`` is the materialized or cached output of :func:`select_best_legs`. If ``period`` (an
    expression over ``dep_date``) is given, each task's itineraries start in a single period.
    """
    leg1_renames, leg2_renames = (
        {"carrier": f"leg{leg_num}_carrier", "flight_num": f"leg{leg_num}_flight_num"}
        for leg_num in (1, 2)
    )
    legs = legs.drop("arr_delay")
    pairs = multiset_join(
        first_legs(legs).withColumnsRenamed(leg1_renames),
        second_legs(legs, gap_days).withColumnsRenamed(leg2_renames),
        STOPOVER_KEYS,
        section=period,
    )
    return pairs.select(
        "dep_date",
        "origin",
        "via",
        "dest",
        *leg1_renames.values(),
        *leg2_renames.values(),
    )


def find_itineraries(flights: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Find all best two-leg itineraries under ``rules`` in a single scan of one year's flights."""
    return pair_legs(materialize(select_best_legs(flights, rules)), rules.gap_days)


def store_itineraries(
    flights: DataFrame, output: str, rules: TripRules = DEFAULT_RULES
) -> Table:
    """Overwrite the table at ``output`` with the itineraries built from ``flights``."""
    table = Table(flights.sparkSession, output)
    table.overwrite(find_itineraries(flights, rules))
    return table


def build_from_raw_files(
    spark: SparkSession,
    source: str,
    flight_table: str,
    base_dir: str,
    rules: TripRules = DEFAULT_RULES,
    suffix: str = "",
) -> Table:
    """Clean and load new raw files into ``flight_table``, then write its itineraries."""
    snapshot = snapshot_raw_files(spark, source, suffix)
    loaded = store_flights(
        snapshot, lambda raw: cast_fields(clean_fields(raw)), flight_table, base_dir
    )
    return store_itineraries(loaded.read(), f"{base_dir}/itineraries", rules)


def two_leg_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the best morning flights of 2008 with the best afternoon connections two days later."""
    return find_itineraries(spark.table(register_flights(spark, data_dir)))


def raw_to_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the raw files, then write and return the 2008 itineraries."""
    source = table_path(data_dir, "ontime_raw")
    base_dir = scratch_folder(spark, "itineraries")
    return build_from_raw_files(spark, source, unique_name("flights"), base_dir).read()
