"""Tests that the next-flight as-of join shuffles most rows only once, regardless of key skew."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from aerotally.functions.clock import MINUTES_PER_DAY
from aerotally.operators.as_of import join_next_event
from aerotally.plans.itineraries.connections import (
    replacement_flights,
    tightest_connections,
)
from aerotally.workspace import materialize
from tests.support import create_flights_df, create_df, get_physical_plan, rows

TIMELINE_SCHEMA = "k string, minute bigint, note string, details int"


@pytest.fixture
def kept(monkeypatch):
    """Capture the intermediate DataFrames materialized by the as-of join."""
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr("aerotally.operators.as_of.materialize", materialize_spy)
    return materialized


def test_connections_within_time_bucket_are_resolved_in_one_shuffle(spark, kept):
    # Synthetic shuttle service that departs from both airports every two hours.
    lines = [
        f"4,2008-02-28,X2,{hour},{route},{hour}00,0,{hour + 1}00,0"
        for route in ("QXH,ZBV", "ZBV,QXH")
        for hour in range(2, 22, 2)
    ]
    connections = tightest_connections(create_flights_df(spark, lines))
    assert rows(connections) == [("QXH", "X2", 9, 0, 60.0), ("ZBV", "X2", 9, 0, 60.0)]
    [first_pass] = kept
    # Only each airport's first departure and last arrival need another pass.
    assert first_pass.filter("details IS NOT NULL").count() == 2
    assert first_pass.filter("_next IS NULL").count() == 4


def test_replacement_flights_reshuffles_only_required_rows_and_columns(
    spark, monkeypatch
):
    repartition_inputs = []
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition

    def repartition_spy(df, *partitioning):
        repartition_inputs.append(df)
        return original_repartition(df, *partitioning)

    # Synthetic monthly service, a duplicated cancellation, and a cancellation with no carrier.
    lines = [
        f"1,2008-{month:02}-01,X2,{month},QXH,ZBV,0700,0,0800,0"
        for month in range(3, 13)
    ]
    lines += [
        f"1,2008-01-01,{code},1,QXH,ZBV,0700,false,0800,false"
        for code in ("X2", "X2", "")
    ]
    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    waits = replacement_flights(create_flights_df(spark, lines))
    cancelled = (dt.date(2008, 1, 1), "X2", 1, "QXH", "ZBV", 700)
    assert rows(waits) == [(*cancelled, "X2", 3, 60 * MINUTES_PER_DAY)] * 2
    _, days_df, copies_df = repartition_inputs
    assert days_df.count() == 2
    assert copies_df.columns == [*waits.columns, "copies", "_dealt"]


@pytest.mark.parametrize(
    "rows_per_task", [20, 200, 500_000], ids=["most", "some", "none"]
)
def test_skewed_time_buckets_do_not_change_next_event(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr("aerotally.operators.partitions.ROWS_PER_TASK", rows_per_task)
    rng = random.Random(3)
    days = (-30, 0, 1, 2, 29, 30, 60, 400)
    minutes = [day * MINUTES_PER_DAY + offset for day in days for offset in (-1, 0, 1)]
    events = [
        (rng.choice("aaaab"), rng.choice(minutes), None, rng.randrange(5))
        for _ in range(40)
    ]
    probes = [
        (
            rng.choice(["a", "a", "b", ""]),
            rng.choice(minutes),
            rng.choice([None, "x"]),
            None,
        )
        for _ in range(200)
    ]
    expected = Counter()
    for (key, ts, note, _), copies in Counter(probes).items():
        later = [
            (minute, details)
            for k, minute, _, details in events
            if k == key and minute > ts
        ]
        expected[key, ts, note, copies, *min(later, default=(None, None))] = 1
    timeline = create_df(spark, events + probes, TIMELINE_SCHEMA).repartition(3)
    joined = join_next_event(timeline, ["k"], tasks=4)
    assert "Join" not in get_physical_plan(joined)
    assert Counter(rows(joined)) == expected


def test_empty_timeline_returns_no_rows(spark):
    assert rows(join_next_event(create_df(spark, [], TIMELINE_SCHEMA), ["k"])) == []


def test_heavily_duplicated_probe_is_counted_across_tasks(spark, monkeypatch, kept):
    monkeypatch.setattr("aerotally.operators.partitions.ROWS_PER_TASK", 1000)
    timeline = create_df(
        spark, [("a", 5, None, None)] * 8000, TIMELINE_SCHEMA
    ).repartition(8)
    assert rows(join_next_event(timeline, ["k"], tasks=8)) == [
        ("a", 5, None, 8000, None, None)
    ]
    partition_counts = kept[-1].groupBy(spark_partition_id()).sum("copies")
    assert max(copies for _, copies in rows(partition_counts)) <= 4000
