"""Tests for the physical plan properties that keep jobs fast at scale."""

import re

import pytest

from aerotally.operators.records import parse_lines
from aerotally.plans.ingest.cleaning import clean_fields
from aerotally.plans.itineraries.legs import DEFAULT_RULES, select_best_legs
from aerotally.plans.rankings.by_airport import rank_by_airport
from aerotally.reports import REPORTS
from aerotally.schema import CARRIERS
from aerotally.sources.dataset import read_flights, table_path
from aerotally.sources.files import read_flight_lines, read_raw_fields
from aerotally.workspace import materialize
from tests.support import get_physical_plan


def test_cleaning_parses_each_line_once_and_does_not_shuffle(spark, sample_data):
    plan = get_physical_plan(
        clean_fields(read_raw_fields(spark, table_path(sample_data, "ontime_raw")))
    )
    assert plan.count("from_csv") == 1
    assert "Exchange" not in plan


def test_ranking_parses_only_required_fields_and_limits_groups_before_shuffle(
    spark, sample_data
):
    flights = parse_lines(
        read_flight_lines(spark, table_path(sample_data, "flight_lines"))
    )
    plan = get_physical_plan(rank_by_airport(flights, CARRIERS))
    assert plan.count("split(") == 1
    assert set(re.findall(r"_fields#\d+\[(\d)\]", plan)) == {"2", "4", "7"}
    assert "partial_sum" in plan
    assert re.search("WindowGroupLimit .* 10, Partial", plan)
    assert plan.count("Exchange") == 2


def test_best_legs_use_one_scan_with_pruning_and_predicate_pushdown(
    spark, messy_data, tmp_path
):
    by_year = read_flights(spark, messy_data).selectExpr(
        "*", "year(dep_date) AS dep_year"
    )
    by_year.write.parquet(str(tmp_path / "flights"), partitionBy="dep_year")
    plan = get_physical_plan(
        select_best_legs(spark.read.parquet(str(tmp_path / "flights")), DEFAULT_RULES)
    )
    [scan] = re.findall("FileScan .*", plan)
    assert re.search(r"PartitionFilters: .*dep_year#\d+ = 2008", scan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(dep_date,2008-01-01\)", scan
    )
    assert "dep_delay" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "airport_disruption_spells",
        "airport_profile",
        "airport_traffic_growth",
        "best_times_by_airport",
        "carrier_rank",
        "carriers_by_route",
        "chronically_late_flights",
        "missing_policy_comparison",
        "route_mean_delay",
        "route_rolling_delay",
    ],
)
def test_flights_are_scanned_once_and_aggregated_before_the_first_shuffle(
    spark, sample_data, name
):
    plan = get_physical_plan(REPORTS[name](spark, sample_data))
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["missed_connections", "cancelled_flight_waits"])
def test_next_flight_join_scans_input_once(spark, messy_data, monkeypatch, name):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("aerotally.operators.as_of.materialize", materialize_spy)
    plans.append(get_physical_plan(REPORTS[name](spark, messy_data)))
    assert [plan.count("FileScan") for plan in plans] == [1, 0]
