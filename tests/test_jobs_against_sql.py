"""Every job with a DuckDB reference query must match that query's result exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.cli import jobs
from quotemill.loads.refresh import EmptyRunError
from tests.support import assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = [name for name, job in jobs().items() if get_reference_sql(job)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected jobs. Jobs this small mostly wait, so run them concurrently."""
    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = {test.callspec.params["name"] for test in tests}
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
        for name, job in jobs().items()
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, data_dir, empty_dir, name):
    if (name, data_dir) == ("refresh_warehouse", empty_dir):
        assert isinstance(results[name].exception(), EmptyRunError)
    else:
        assert_matches_sql(
            results[name].result(), get_reference_sql(jobs()[name]), data_dir
        )
