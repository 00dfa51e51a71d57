"""Tests that means weighted by duplicate flight counts are exact regardless of row order."""

import pytest

from aerotally.plans.airports.punctuality import build_punctuality_cube
from aerotally.plans.itineraries.stopovers import count_by_stay
from tests.support import create_flights_df, rows

# With doubles, 0.1 + 0.2 + 0.3 depends on summation order, and 3 * 0.1 != 0.3.
FIRST_LEG_LINES = [
    f"2,2008-01-01,AA,1,A{n},HUB,0700,0,0800,0.{n}" for n in (1, 2, 3)
] * 3
SECOND_LEG_LINE = "4,2008-01-03,AA,1,HUB,END,1400,0,1500,0"


@pytest.mark.parametrize("order", [1, -1])
def test_punctuality_cube_means_are_exact_for_fractional_delays(spark, order):
    cube_df = build_punctuality_cube(
        create_flights_df(spark, FIRST_LEG_LINES[::order]).coalesce(1)
    )
    actual_df = cube_df.filter("level IN ('origin', 'total')").select(
        "origin", "mean_arr_delay"
    )
    assert rows(actual_df) == [("A1", 0.1), ("A2", 0.2), ("A3", 0.3), ("all", 0.2)]


@pytest.mark.parametrize("order", [1, -1])
def test_count_by_stay_mean_is_exact_for_fractional_delays(spark, order):
    flights_df = create_flights_df(
        spark, [*FIRST_LEG_LINES[::order], SECOND_LEG_LINE]
    ).coalesce(1)
    assert rows(count_by_stay(flights_df)) == [("HUB", 2, 9, 1, 0.2)]
