"""Test that the partition count for sorts and aggregations scales with input size."""

import random
import re
from collections import Counter

import pytest

from aerotally.operators.ranking import group_minima
from aerotally.plans.itineraries.connections import (
    replacement_flights,
    tightest_connections,
)
from aerotally.plans.itineraries.legs import store_daily_legs
from aerotally.sinks.table import Table
from tests.support import create_flights_df, create_df, get_physical_plan, rows


@pytest.fixture
def flights(spark, tmp_path, monkeypatch):
    """Return 3,000 synthetic flights, with ``ROWS_PER_TASK`` patched to 10."""
    monkeypatch.setattr("aerotally.operators.partitions.ROWS_PER_TASK", 10)
    lines = [
        f"4,2008-02-28,X2,{flight_num},QXH,ZBV,0700,1,0800,2"
        for flight_num in range(3000)
    ]
    create_flights_df(spark, lines).write.parquet(str(tmp_path / "flights"))
    return spark.read.parquet(str(tmp_path / "flights"))


def assert_repartitioned_first(plan, num_partitions):
    scan_stage = plan.rpartition("Exchange")[2]
    assert plan.count("FileScan") == 1
    assert f", {num_partitions}), REPARTITION_BY_NUM" in scan_stage
    assert not re.search("Sort|Aggregate", scan_stage)


def test_daily_legs_are_repartitioned_by_size_before_sorting(
    flights, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        Table, "overwrite", lambda _, legs_df: plans.append(get_physical_plan(legs_df))
    )
    store_daily_legs(flights, str(tmp_path / "legs"))
    assert_repartitioned_first(plans[0], 300)
    assert "Join" not in plans[0]


@pytest.mark.parametrize(
    ("report", "tasks"), [(tightest_connections, 600), (replacement_flights, 300)]
)
def test_timelines_are_repartitioned_by_size_before_grouping(
    flights, monkeypatch, report, tasks
):
    plans = []

    def capture_plan(timeline_df):
        plans.append(get_physical_plan(timeline_df))
        return timeline_df

    monkeypatch.setattr("aerotally.operators.as_of.materialize", capture_plan)
    plans.append(get_physical_plan(report(flights)))
    assert_repartitioned_first(plans[0], tasks)
    assert not re.search("Join|collect_list", plans[1])


@pytest.mark.parametrize("tasks", [None, 3])
def test_group_sizes_count_non_minimum_and_tied_rows_once(spark, tasks):
    rng = random.Random(0)
    data = [
        (rng.randrange(20), rng.choice([None, 1, 2, 3]), rng.choice("ab"))
        for _ in range(200)
    ]
    non_null_rows = [row for row in data if row[1] is not None]
    group_sizes = Counter(row[0] for row in non_null_rows)
    min_rows = [
        row
        for row in non_null_rows
        if row[1] == min(r[1] for r in non_null_rows if r[0] == row[0])
    ]
    df = create_df(spark, data, "g int, v int, c string").repartition(5)
    expected = sorted(
        (*row, group_sizes[row[0]], count) for row, count in Counter(min_rows).items()
    )
    assert rows(group_minima(df, ["g"], "v", size="n", tasks=tasks)) == expected
