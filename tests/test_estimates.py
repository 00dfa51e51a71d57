"""Tests that compare sketch- and sample-based estimates with exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import hll_sketch_estimate, length

from aerotally.plain_sql import expand_placeholders
from aerotally.plans.airports.traffic import (
    approx_distinct_services,
    build_service_sketches,
)
from aerotally.plans.ingest.sampling import sampled_carrier_delay, trial_flight_subset
from aerotally.plans.itineraries.stopovers import approx_two_leg_reach
from aerotally.plans.routes.delays import approx_route_delay_percentiles
from aerotally.sinks.table import Table
from aerotally.sources.dataset import read_flights
from aerotally.streaming.airport_activity import stream_approx_delay_percentiles
from tests.support import (
    FLIGHT_LINES,
    assert_same_rows,
    create_flights_df,
    rows,
    run_sql,
)


@pytest.fixture(params=["messy_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_exact_rows(data_dir, query):
    return rows(run_sql(data_dir, expand_placeholders(query)))


def assert_quantiles_close(approx_df, groups, quantiles):
    for row, (*key, values) in zip(rows(approx_df), groups, strict=True):
        assert row[: -len(quantiles)] == (*key, len(values))
        for quantile, estimate in zip(quantiles, row[-len(quantiles) :], strict=True):
            assert estimate in values
            assert np.mean(np.array(values) < estimate) <= quantile + 0.005
            assert np.mean(np.array(values) <= estimate) >= quantile - 0.005


def assert_counts_close(approx_df, exact_counts):
    pairs = list(zip(rows(approx_df), exact_counts, strict=True))
    assert all(approx[:-1] == exact[:-1] for approx, exact in pairs)
    assert all(
        abs(approx[-1] - exact[-1]) <= max(1, 0.05 * exact[-1])
        for approx, exact in pairs
    )


def test_approx_route_percentiles(spark, data_dir):
    query = """SELECT origin, dest, list(arr_delay) FROM flights
        WHERE origin IS NOT NULL AND dest IS NOT NULL AND isfinite(arr_delay) GROUP BY ALL"""
    approx_df = approx_route_delay_percentiles(spark, data_dir)
    assert_quantiles_close(
        approx_df, compute_exact_rows(data_dir, query), [0.5, 0.9, 0.99]
    )


def test_streaming_approx_airport_percentiles(spark, data_dir):
    query = """SELECT origin, list(dep_delay) FROM (${message_records})
        WHERE origin IS NOT NULL AND dep_delay IS NOT NULL GROUP BY ALL"""
    approx_df = stream_approx_delay_percentiles(spark, data_dir)
    assert_quantiles_close(approx_df, compute_exact_rows(data_dir, query), [0.5, 0.9])


def test_approx_distinct_services(spark, data_dir):
    query = """SELECT origin, period, count(*), count(DISTINCT (carrier, flight_num))
        FROM flights, unnest([strftime(dep_date, '%Y-%m'), year(dep_date)::TEXT, 'all']) p(period)
        WHERE COLUMNS('dep_date|origin|carrier|flight_num') IS NOT NULL GROUP BY ALL"""
    assert_counts_close(
        approx_distinct_services(spark, data_dir), compute_exact_rows(data_dir, query)
    )


def test_hll_sketch_size_is_bounded_at_high_cardinality(spark):
    flights_df = spark.range(300_000).selectExpr(
        "DATE '2008-01-01' AS dep_date",
        "'QXH' AS origin",
        "'XD' AS carrier",
        "id AS flight_num",
    )
    sketch_df = build_service_sketches(flights_df)
    [(size, estimate)] = rows(
        sketch_df.select(length("sketch"), hll_sketch_estimate("sketch"))
    )
    assert size < 9000
    assert estimate == pytest.approx(300_000, rel=0.05)


def test_approx_two_leg_reach(spark, data_dir):
    query = """SELECT dep_date, origin, count(DISTINCT via), count(DISTINCT dest)
        FROM (${two_leg_itineraries}) GROUP BY ALL"""
    assert_counts_close(
        approx_two_leg_reach(spark, data_dir), compute_exact_rows(data_dir, query)
    )


def test_sample_means_are_within_five_standard_errors(spark, data_dir):
    query = """SELECT carrier, count(*), avg(arr_delay), stddev_pop(arr_delay) FROM flights
        WHERE carrier IS NOT NULL AND isfinite(arr_delay) GROUP BY ALL"""
    pairs = zip(
        rows(sampled_carrier_delay(spark, data_dir)),
        compute_exact_rows(data_dir, query),
        strict=True,
    )
    for sample, (carrier, count, mean, stddev) in pairs:
        tolerance = 5 * stddev / 1000**0.5 if count > 1000 else 1e-9
        assert sample == (
            carrier,
            count,
            min(count, 1000),
            pytest.approx(mean, abs=tolerance),
        )


def test_sample_draws_duplicates_independently_and_is_deterministic_per_seed(
    spark, cli, tmp_path
):
    single_carrier_lines = [FLIGHT_LINES[0]] * 3000 + [
        FLIGHT_LINES[3],
        FLIGHT_LINES[4],
    ] * 1500
    create_flights_df(spark, single_carrier_lines).write.parquet(
        str(tmp_path / "flights")
    )

    def sample_flight_counts(seed):
        cli(
            "sample",
            tmp_path / "flights",
            tmp_path / "sample",
            "--size",
            400,
            "--seed",
            seed,
        )
        return Counter(
            rows(Table(spark, str(tmp_path / "sample")).read().select("flight_num"))
        )

    counts = sample_flight_counts(seed=1)
    assert counts.total() == 400
    assert 160 < counts[(10,)] < 240
    assert sample_flight_counts(seed=1) == counts != sample_flight_counts(seed=2)


def test_trial_subset_contains_only_source_flights(spark, sample_data, messy_data):
    subset_df = trial_flight_subset(spark, sample_data)
    assert (
        subset_df.filter("NOT isnan(dep_delay) AND dep_delay IS NOT NULL").count()
        == 10_000
    )
    assert subset_df.exceptAll(read_flights(spark, sample_data)).isEmpty()
    expected = run_sql(messy_data, "SELECT * FROM flights WHERE isfinite(dep_delay)")
    assert_same_rows(trial_flight_subset(spark, messy_data), expected)
