"""Tests that the itinerary store minimizes shuffles and stays consistent with a full rebuild."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from aerotally.plans.itineraries.two_leg import find_itineraries
from aerotally.plans.itineraries.upkeep import ItineraryStore
from aerotally.sources.files import snapshot_flight_files
from aerotally.workspace import materialize
from tests.support import (
    FLIGHT_LINES,
    create_flights_df,
    get_physical_plan,
    rows,
    write_lines,
)

# Synthetic flights: duplicates, missing values, an empty line, and a trip in another month.
EDGE_CASE_LINES = [
    *["4,2008-02-28,false,false,CMI,ORD,0700,0.00,0800,-5.00"] * 2,
    "4,2008-02-28,AA,14,false,ORD,0700,0.00,0800,-50.00",
    "4,false,AA,15,CMI,ORD,0700,0.00,0800,-50.00",
    "",
    "1,2008-06-02,AA,40,LAX,DFW,0800,0.00,1100,1.00",
    "3,2008-06-04,false,41,DFW,ORD,1400,0.00,1600,1.00",
]


def ingest_delivery(spark, store, input_dir, file_name, lines):
    write_lines(input_dir / file_name, lines)
    return store.add_delivery(snapshot_flight_files(spark, str(input_dir)))


@pytest.mark.parametrize(
    ("period", "labels"),
    [("month", ["2008-02", "2008-06"]), ("day", ["2008-02-28", "2008-06-02"])],
)
def test_partitioned_write_avoids_shuffle_after_join(
    spark, tmp_path, monkeypatch, period, labels
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    store = ItineraryStore(spark, str(tmp_path), period=period)
    store.add_history(create_flights_df(spark, FLIGHT_LINES + EDGE_CASE_LINES))
    post_join_plan, pre_join_plan = plans[0].split("SortMergeJoin")
    assert (pre_join_plan.count("Exchange"), post_join_plan.count("Exchange")) == (2, 0)
    files = (tmp_path / "itineraries").rglob("*.parquet")
    assert sorted(file.parent.name.partition("=")[2] for file in files) == labels


def test_late_legs_merge_with_stored_legs_in_one_shuffle(spark, tmp_path, monkeypatch):
    plans = []

    def materialize_spy(legs_df):
        plans.append(get_physical_plan(legs_df))
        return materialize(legs_df)

    store = ItineraryStore(spark, str(tmp_path / "store"))
    store.add_history(create_flights_df(spark, FLIGHT_LINES))
    monkeypatch.setattr(
        "aerotally.plans.itineraries.upkeep.materialize", materialize_spy
    )
    changes_df = ingest_delivery(
        spark, store, tmp_path / "late", "flights", FLIGHT_LINES[:1]
    )
    _, merge_plan = plans
    assert merge_plan.partition("BroadcastExchange")[0].count("Exchange") == 1
    assert "_change#" not in get_physical_plan(changes_df)


@pytest.mark.parametrize(
    "history", [[], FLIGHT_LINES + EDGE_CASE_LINES], ids=["empty", "odd rows"]
)
def test_delivery_change_counts_match_diff_between_full_rebuilds(
    spark, tmp_path, history
):
    # Synthetic flight that outranks all other first legs for its route and date.
    better_leg = "4,2008-02-28,UA,false,CMI,ORD,0800,0.00,0900,-9.00"
    store = ItineraryStore(spark, str(tmp_path / "store"))
    store.add_history(create_flights_df(spark, history))
    before = Counter(rows(find_itineraries(create_flights_df(spark, history))))
    for index, late_lines in enumerate(
        [FLIGHT_LINES[:5] + EDGE_CASE_LINES, [better_leg, better_leg], [""]]
    ):
        changes_df = ingest_delivery(
            spark, store, tmp_path / "late", f"flights_{index}", late_lines
        )
        history = history + late_lines
        after = Counter(rows(find_itineraries(create_flights_df(spark, history))))
        assert Counter(rows(store.itineraries.read())) == after
        totals = [
            Counter(trip[0] for trip in trips.elements())
            for trips in (before, after, after - before, before - after)
        ]
        days = sorted(totals[0] | totals[1])
        assert rows(changes_df) == [
            (day, *(total[day] for total in totals)) for day in days
        ]
        before = after
