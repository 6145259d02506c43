"""Check that each job with a DuckDB reference query matches its columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stayrank.operators.skew import HOT_KEY_ROWS_SETTING
from stayrank.plans.registry import all_jobs
from tests.helpers import assert_matches_sql, settings, get_reference_sql

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}

# Data directory fixture and Spark session config for each scenario.
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward_with_hot_keys": ("awkward_dir", {HOT_KEY_ROWS_SETTING: "1"}),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Run a scenario's selected comparisons concurrently, since a single job leaves most cores idle."""
    dir_fixture, conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(dir_fixture)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected_jobs = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, get_reference_sql(JOBS[name])
        )

    with settings(spark, conf), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
