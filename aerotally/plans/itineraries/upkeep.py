"""Incremental updates of stored itineraries as new flights arrive."""

import datetime
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, greatest, lit, when

from aerotally.operators.broadcast import broadcast_if_small
from aerotally.operators.ranking import group_minima
from aerotally.operators.records import parse_lines
from aerotally.operators.totals import merge_totals
from aerotally.plans.itineraries.legs import (
    DEFAULT_RULES,
    MORNING,
    SLOT,
    STOPOVER_KEYS,
    TripRules,
    select_best_legs,
    first_legs,
    second_legs,
)
from aerotally.plans.itineraries.two_leg import pair_legs
from aerotally.sinks.ledger import open_delivery
from aerotally.sinks.table import Batch, Table, replace_by_key_sql
from aerotally.sources.dataset import read_flights, table_path
from aerotally.sources.files import SourceSnapshot, snapshot_flight_files
from aerotally.workspace import materialize, scratch_folder

# The start date and stopover of the itineraries that a leg belongs to.
_TRIP_KEYS = ["start_date", "stopover"]


class ItineraryStore:
    """Itinerary and leg tables in ``folder``, partitioned by ``period`` of the departure date.

    A superseded flight can never become a best leg again, so the legs are the only state needed
    from earlier flights. A store rejects flights if ``rules`` differ from those of its first load.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TripRules = DEFAULT_RULES,
        period: str = "month",
    ) -> None:
        self.rules = rules
        partitioning = {"date_column": "dep_date", "period": period}
        self.legs = Table(
            spark, f"{folder}/legs", settings=asdict(rules), **partitioning
        )
        self.itineraries = Table(spark, f"{folder}/itineraries", **partitioning)

    def add_history(self, flights: DataFrame) -> None:
        """Load the historical flights. Calls after a successful load are no-ops."""
        self.add_flights(flights, Batch("history", 0))

    def add_delivery(self, snapshot: SourceSnapshot) -> DataFrame:
        """Ingest new flight files after the historical load and return itinerary change counts."""
        before = self.legs.read()
        new_lines, batch = open_delivery(snapshot, self.legs)
        changed = self.add_flights(parse_lines(new_lines), batch)
        unchanged = self._with_trips(before).join(
            self._stopovers(changed), _TRIP_KEYS, "left_anti"
        )
        after = unchanged.drop(*_TRIP_KEYS).unionByName(changed)
        return count_changes(before, after, self.rules.gap_days)

    def add_flights(self, flights: DataFrame, batch: Batch) -> DataFrame:
        """Rebuild itineraries at stopovers where one of ``flights`` beats or ties the stored leg.

        Only the affected itineraries and legs are written, and no stored itinerary is read. The
        legs are written last and commit the batch, so retrying after a failure is idempotent.
        Returns the written legs, which are all legs of the affected stopovers.
        """
        if self.legs.holds(batch):
            return self.legs.read().limit(0)
        legs = materialize(select_best_legs(flights, self.rules))
        is_initial_load = not self.legs.exists()
        if not is_initial_load:
            legs = self._at_changed_stopovers(legs)
        # Partition the initial load by period before pairing: legs are far cheaper to shuffle.
        period = self.itineraries.period() if is_initial_load else None
        pairs = pair_legs(legs, self.rules.gap_days, period)
        self.itineraries.record(
            pairs, replace_by_key_sql(*STOPOVER_KEYS), gathered=is_initial_load
        )
        self.legs.record(legs, replace_by_key_sql(*SLOT), batch)
        return legs

    def _at_changed_stopovers(self, new_legs: DataFrame) -> DataFrame:
        """Return all best legs, stored or new, at stopovers where a new leg is among the best."""
        # Safe to collect: about a year of dates at most.
        days = {day for (day,) in new_legs.select("dep_date").distinct().collect()}
        gap = datetime.timedelta(days=self.rules.gap_days)
        nearby = self.legs.read_dates(
            {day + step * gap for day in days for step in (-1, 0, 1)}
        )
        stored = self._with_trips(nearby).join(
            self._stopovers(new_legs), _TRIP_KEYS, "left_semi"
        )
        stored = stored.drop(*_TRIP_KEYS).withColumn("is_new", lit(False))
        candidates = new_legs.withColumn("is_new", lit(True)).unionByName(stored)
        # Each slot belongs to one stopover, so all later steps can reuse this partitioning.
        candidates = self._with_trips(candidates.repartition(*self._trips()))
        best = group_minima(
            candidates, [*_TRIP_KEYS, *SLOT], "arr_delay", distinct=True
        )
        has_new = F.max("is_new").over(Window.partitionBy(*_TRIP_KEYS))
        changed = (
            best.withColumn("has_new", has_new)
            .filter("has_new")
            .drop("is_new", "has_new")
        )
        legs = merge_totals(
            changed, [name for name in changed.columns if name != "copies"]
        )
        return materialize(legs.drop(*_TRIP_KEYS))

    def _stopovers(self, legs: DataFrame) -> DataFrame:
        """Return a lookup of distinct trip keys: at most a row per airport and day of one year."""
        return broadcast_if_small(self._with_trips(legs).select(_TRIP_KEYS).distinct())

    def _with_trips(self, legs: DataFrame) -> DataFrame:
        return legs.withColumns(dict(zip(_TRIP_KEYS, self._trips(), strict=True)))

    def _trips(self) -> tuple[Column, Column]:
        is_first_leg = col("daypart") == MORNING
        start_date = date_sub(
            "dep_date", when(is_first_leg, 0).otherwise(self.rules.gap_days)
        )
        stopover = when(is_first_leg, col("dest")).otherwise(col("origin"))
        return start_date, stopover


def count_changes(
    legs_before: DataFrame, legs_after: DataFrame, gap_days: int
) -> DataFrame:
    """Count itineraries per start date before and after an update, and those added and removed.

    The itineraries are never built. An itinerary's copy count is the product of its legs' copy
    counts, so legs are grouped by their before and after counts and only the groups are joined.
    """
    keys = [*SLOT, "carrier", "flight_num"]
    before = legs_before.select(
        *keys, col("copies").alias("before"), lit(0).alias("after")
    )
    after = legs_after.select(
        *keys, lit(0).alias("before"), col("copies").alias("after")
    )
    copies = merge_totals(before.unionByName(after), keys)
    first, second = (
        side.groupBy(*STOPOVER_KEYS, "before", "after").count().alias(name)
        for name, side in (
            ("first", first_legs(copies)),
            ("second", second_legs(copies, gap_days)),
        )
    )
    pair_count, copies_before, copies_after = (
        col(f"first.{name}") * col(f"second.{name}")
        for name in ("count", "before", "after")
    )
    return (
        first.join(second, list(STOPOVER_KEYS))
        .groupBy("dep_date")
        .agg(
            F.sum(pair_count * copies_before).alias("rows_before"),
            F.sum(pair_count * copies_after).alias("rows_after"),
            F.sum(pair_count * greatest(copies_after - copies_before, lit(0))).alias(
                "added"
            ),
            F.sum(pair_count * greatest(copies_before - copies_after, lit(0))).alias(
                "removed"
            ),
        )
    )


def refresh_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving flight files to stored itineraries and count changes per start date."""
    store = ItineraryStore(spark, scratch_folder(spark, "itineraries"))
    store.add_history(read_flights(spark, data_dir))
    return store.add_delivery(
        snapshot_flight_files(spark, table_path(data_dir, "flight_lines"))
    )
