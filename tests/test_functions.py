import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from aerotally.functions.clock import (
    clock_hour,
    is_valid_clock,
    landing_minute,
    utc_date,
    utc_hour,
)
from aerotally.functions.numbers import round_to_four_places
from aerotally.functions.rank_text import format_rank_text, build_insert_statement
from aerotally.plans.rankings.dumps import parse_rank_text
from aerotally.schema import CARRIERS, DESTINATIONS
from tests.support import create_df, rows


def test_round_to_four_places_matches_printf(spark):
    rng = random.Random(0)
    values = [
        total / count
        for total in range(-2000, 2000)
        for count in (32, 160, 800, 20_000, 7)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(14) for _ in range(5000)]
    df = create_df(spark, [(value,) for value in values], "x double")
    for value, rounded in rows(df.select("x", round_to_four_places(col("x")))):
        assert rounded == Decimal(f"{value:.4f}"), value


def test_round_to_four_places_returns_null_for_unrepresentable_values(spark):
    values = [(None,), (float("nan"),), (float("inf"),), (1e14,), (-1e300,)]
    assert set(
        rows(
            create_df(spark, values, "x double").select(round_to_four_places(col("x")))
        )
    ) == {(None,)}


def test_clock_functions_handle_edge_cases(spark):
    times = [(0, 59), (1160, 0), (2330, 15), (2400, 2400)]
    columns = (
        "dep_time",
        is_valid_clock("dep_time"),
        clock_hour("dep_time"),
        landing_minute(),
    )
    assert rows(
        create_df(spark, times, "dep_time int, arr_time int").select(*columns)
    ) == [
        (0, True, 0, 59),
        (1160, False, 11, 1440),
        (2330, True, 23, 1455),
        (2400, True, 23, 1440),
    ]


@pytest.mark.parametrize("year", [1969, 2008])
def test_utc_truncation_keeps_last_microsecond_in_period(spark, year):
    year_end = dt.datetime(year, 12, 31, 23, 59, 59, 999_999, dt.UTC)
    df = create_df(spark, [(year_end,)], "t timestamp").select(
        utc_date("t"), utc_hour("t")
    )
    assert rows(df) == [
        (year_end.date(), year_end.replace(minute=0, second=0, microsecond=0))
    ]


@pytest.mark.parametrize(
    ("ranking", "line", "expected"),
    [
        (CARRIERS, "(ORD,{(AA),(9E),(AA)})", [("ORD", ["AA", "9E", "AA"])]),
        (CARRIERS, "(CMI,{})", [("CMI", [])]),
        (CARRIERS, "(JFK,{(PA (1)),(false),(ÖA)})", [("JFK", ["PA"])]),
        (CARRIERS, "(KORD,{(ABC),(ABCD)})", [("ORD", ["AB", "AB", "CD"])]),
        (CARRIERS, "(A1B,{(AA)})", []),
        (DESTINATIONS, "(ORD,{(CMI), (AB),(LAXX)})", [("ORD", ["CMI", "LAX"])]),
        (DESTINATIONS, "job finished", []),
    ],
)
def test_parse_rank_text(spark, ranking, line, expected):
    assert (
        rows(parse_rank_text(create_df(spark, [(line,)], "line string"), ranking))
        == expected
    )


def test_formats_rank_text_and_insert_statements(spark):
    rankings = [("CMI", []), ("ORD", ["AA", "O'X"])]
    df = create_df(spark, rankings, "airport string, codes array<string>")
    columns = (
        format_rank_text(df.airport, df.codes),
        build_insert_statement("k.t", "codes"),
    )
    assert rows(df.select(*columns)) == [
        ("(CMI,{})", "INSERT INTO k.t (airport, codes) VALUES ('CMI', []);"),
        (
            "(ORD,{(AA),(O'X)})",
            "INSERT INTO k.t (airport, codes) VALUES ('ORD', ['AA','O''X']);",
        ),
    ]
