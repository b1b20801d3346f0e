"""Test that every job with a SQL definition matches that definition's output exactly."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ridelens.catalog import JOBS
from ridelens.definitions import load_sql_definition
from tests.comparing import assert_same_rows, run_sql
from tests.networks import Network, make_dirty_network, with_extreme_values

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_sql_definition(job)]

SCENARIOS = {
    "sample data": ("spark", "sample"),
    "tangled data": ("spark", "tangled"),
    "oversized groups": ("cramped_spark", "extreme"),
    "no facts": ("spark", "without_facts"),
}


@pytest.fixture(scope="module")
def extreme(tmp_path_factory):
    return with_extreme_values(
        make_dirty_network(tmp_path_factory.mktemp("extreme"), seed=7)
    ).save()


@pytest.fixture(scope="module")
def without_facts(tmp_path_factory):
    return Network(tmp_path_factory.mktemp("without_facts")).save()


@pytest.fixture(scope="module", params=SCENARIOS)
def outcomes(request):
    """Yield the source directory and a future per selected job, run concurrently to save time."""
    spark, source_dir = map(request.getfixturevalue, SCENARIOS[request.param])
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }
    pool = ThreadPoolExecutor(4)
    yield source_dir, {
        name: pool.submit(lambda job: job(spark, source_dir).toArrow(), JOBS[name])
        for name in JOBS_WITH_SQL
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(outcomes, name):
    source_dir, futures = outcomes
    expected = run_sql(load_sql_definition(JOBS[name]), source_dir)
    assert expected.num_rows > 0 or "without_facts" in source_dir
    assert_same_rows(futures[name].result(), expected)
