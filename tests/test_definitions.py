"""Tests that every job with a SQL definition matches that reference query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedscope.definitions import load_sql_definition, has_sql_definition
from feedscope.jobs import AREAS, JOBS
from tests.awkward import generate_edge_case_logs
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    create_data_folder,
    sql,
)

JOBS_WITH_REFERENCE = [name for name in JOBS if has_sql_definition(name)]
# Row counts for jobs that have no SQL definition and return rows even when the logs are empty.
EXPECTED_ROW_COUNTS = {
    "aa_split_check": 20,
    "ab_test_readout": 1,
    "bootstrap_ctr_difference": 6,
    "campaign_impact_posterior": 12,
    "experiment_power_study": 24,
    "experiment_rollout_decision": 6,
    "intraday_baseline_forecast": 5 * 672,
    "notification_outbox": 22,
}


@pytest.fixture(scope="module")
def started():
    """Yield a thread pool and a futures cache to run jobs concurrently, since small inputs leave most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_of(spark, request, started):
    """Return a getter for job results. Its first call submits the jobs for all selected cases of the same test."""
    pool, futures = started
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is request.function
    ]

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    def get_result(name, data_dir):
        if data_dir not in futures:
            futures[data_dir] = {
                job_name: pool.submit(run_job, job_name, data_dir)
                for job_name in job_names
            }
        return futures[data_dir][name].result()

    return get_result


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory):
    return create_data_folder(
        tmp_path_factory.mktemp("sparse"), *generate_edge_case_logs(seed=11, rows=40)
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
def test_matches_reference_on_realistic_logs(result_of, sample_dir, name):
    expected = sql(sample_dir, load_sql_definition(name))
    assert expected.num_rows > 0
    assert_same_rows(result_of(name, sample_dir), expected)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
def test_matches_reference_on_edge_case_logs(result_of, awkward_dir, name):
    assert_matches_reference(result_of(name, awkward_dir), awkward_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in AREAS["reports"] if name in JOBS_WITH_REFERENCE]
)
def test_matches_reference_on_sparse_logs(result_of, sparse_dir, name):
    assert_matches_reference(result_of(name, sparse_dir), sparse_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_logs(result_of, empty_dir, name):
    if has_sql_definition(name):
        assert_matches_reference(result_of(name, empty_dir), empty_dir, name)
    else:
        assert result_of(name, empty_dir).num_rows == EXPECTED_ROW_COUNTS.get(name, 0)
