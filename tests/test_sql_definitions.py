"""Tests that each job with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farehouse.jobs import all_jobs, sql_definition
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if sql_definition(job)}


@pytest.fixture(scope="module")
def results(request, spark, medium, awkward, empty):
    """Yield futures keyed by (job name, data directory). The selected jobs run concurrently to save time."""

    def run_job(name, data_dir):
        return JOBS_WITH_SQL[name](spark, data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    data_dirs = (medium, awkward, empty)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, data_dir): pool.submit(run_job, name, data_dir)
        for name in job_names
        for data_dir in data_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(results, name, data_dir):
    assert_matches_sql(results[name, data_dir].result(), JOBS_WITH_SQL[name], data_dir)
