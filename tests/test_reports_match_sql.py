"""Tests that each report matches its reference SQL, if any, and handles empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aerotally.plain_sql import has_plain_sql, load_plain_sql
from aerotally.reports import REPORTS
from tests.support import assert_same_rows, run_sql

EXACT_REPORTS = [name for name in REPORTS if has_plain_sql(name)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected tests' reports concurrently, since one report leaves most cores idle."""

    def run_report(name, data_dir):
        return REPORTS[name](spark, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.module is request.module:
            name, dataset = (
                test.callspec.params["name"],
                test.callspec.params["dataset"],
            )
            futures[name, dataset] = pool.submit(
                run_report, name, request.getfixturevalue(dataset)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_REPORTS)
@pytest.mark.parametrize("dataset", ["messy_data", "small_data"])
def test_report_matches_reference_sql(results, request, dataset, name):
    expected = run_sql(request.getfixturevalue(dataset), load_plain_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name, dataset].result(), expected)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("dataset", ["empty_data"])
def test_report_handles_empty_input(results, empty_data, dataset, name):
    expected = (
        run_sql(empty_data, load_plain_sql(name)).num_rows if has_plain_sql(name) else 0
    )
    assert results[name, dataset].result().num_rows == expected
