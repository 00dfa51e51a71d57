"""Select itinerary legs: the least delayed morning and afternoon flights on each route."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, when

from aerotally.operators.filters import has_values, filter_by_year
from aerotally.operators.multisets import expand_copies
from aerotally.operators.partitions import estimate_num_partitions
from aerotally.operators.ranking import group_minima
from aerotally.schema import ROUTE
from aerotally.sinks.table import Table
from aerotally.sources.dataset import read_flights
from aerotally.workspace import scratch_folder

MORNING, AFTERNOON = "morning", "afternoon"

# Grouping keys for leg selection: the best flights are chosen within each slot.
SLOT = ("dep_date", *ROUTE, "daypart")

# Join keys for first and second legs: the itinerary's start date and stopover airport.
STOPOVER_KEYS = ("dep_date", "via")


@dataclass(frozen=True)
class TripRules:
    """Trip constraints: depart before ``cutoff`` (HHMM), continue after it ``gap_days`` later.

    All flights must depart in ``year``. A flight at exactly ``cutoff`` is in neither daypart.
    """

    year: int = 2008
    cutoff: int = 1200
    gap_days: int = 2


DEFAULT_RULES = TripRules()


def leg_candidates(flights: DataFrame, cutoff: int) -> DataFrame:
    """Filter to flights that are eligible as legs and add their ``daypart``."""
    is_eligible = has_values("dep_date", *ROUTE, "arr_delay") & (
        col("dep_time") != cutoff
    )
    daypart = when(col("dep_time") < cutoff, MORNING).otherwise(AFTERNOON)
    return flights.filter(is_eligible).withColumn("daypart", daypart)


def select_best_legs(
    flights: DataFrame,
    rules: TripRules,
    detail_cols: Sequence[str] = ("carrier", "flight_num"),
) -> DataFrame:
    """Return ``detail_cols`` and ``copies`` of flights tied for a slot's lowest arrival delay."""
    candidates = leg_candidates(filter_by_year(flights, rules.year), rules.cutoff)
    return group_minima(
        candidates.select(*SLOT, *detail_cols, "arr_delay"), SLOT, "arr_delay"
    )


def min_delay_per_slot(flights: DataFrame, rules: TripRules) -> DataFrame:
    """Return the minimum ``arr_delay`` per slot, for plans that do not need flight details."""
    candidates = leg_candidates(filter_by_year(flights, rules.year), rules.cutoff)
    return candidates.groupBy(*SLOT).agg(F.min("arr_delay").alias("arr_delay"))


def first_legs(legs: DataFrame) -> DataFrame:
    """Return morning legs keyed by :data:`STOPOVER_KEYS`."""
    return (
        legs.filter(col("daypart") == MORNING)
        .drop("daypart")
        .withColumnRenamed("dest", "via")
    )


def second_legs(legs: DataFrame, gap_days: int) -> DataFrame:
    """Return afternoon legs keyed by :data:`STOPOVER_KEYS`, shifting dates to the trip start."""
    return (
        legs.filter(col("daypart") == AFTERNOON)
        .drop("daypart")
        .withColumnRenamed("origin", "via")
        .withColumn("dep_date", date_sub("dep_date", gap_days))
    )


def daily_legs_table(spark: SparkSession, path: str) -> Table:
    """Return the table that :func:`store_daily_legs` writes to ``path``."""
    return Table(spark, path, date_column="dep_date")


def store_daily_legs(
    flights: DataFrame, output: str, cutoff: int = DEFAULT_RULES.cutoff
) -> Table:
    """Write each slot's best flights and candidate count for all years, partitioned by month."""
    candidates = leg_candidates(flights, cutoff).select(
        *SLOT, "carrier", "flight_num", "dep_time", "arr_delay"
    )
    best = group_minima(
        candidates,
        SLOT,
        "arr_delay",
        size="candidates",
        tasks=estimate_num_partitions(flights),
    )
    table = daily_legs_table(flights.sparkSession, output)
    table.overwrite(expand_copies(best))
    return table


def look_up_trip(
    legs: Table,
    start_date: datetime.date,
    origin: str,
    via: str,
    dest: str,
    gap_days: int,
) -> DataFrame:
    """Look up the stored flights for both legs of a trip, reading only their month partitions."""
    end_date = start_date + datetime.timedelta(days=gap_days)

    def in_slot(*values: object) -> Column:
        return reduce(
            and_, (col(name) == v for name, v in zip(SLOT, values, strict=True))
        )

    predicate = in_slot(start_date, origin, via, MORNING) | in_slot(
        end_date, via, dest, AFTERNOON
    )
    return legs.read_between(start_date, end_date).filter(predicate)


def best_daily_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the least delayed morning and afternoon flights per route and day."""
    return store_daily_legs(
        read_flights(spark, data_dir), scratch_folder(spark, "legs")
    ).read()
