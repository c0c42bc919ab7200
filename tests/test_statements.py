"""Compare each job that has reference SQL with DuckDB's result for that SQL on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flowwarden.catalog import jobs
from flowwarden.statements import has_statement
from tests.checks import assert_same_rows, run_reference_sql, force_large_table_paths


@pytest.fixture(scope="module", params=["traffic", "awkward", "empty"])
def finished_jobs(request, spark):
    """Return the data directory and a completed future per selected job. Jobs run concurrently to save time."""
    data_dir = request.getfixturevalue(request.param)
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(job):
        return job(spark, data_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        if request.param == "awkward":
            force_large_table_paths(patch)
        return data_dir, {
            name: pool.submit(run_job, job)
            for name, job in jobs().items()
            if name in job_names
        }


@pytest.mark.parametrize("name", [name for name in jobs() if has_statement(name)])
def test_job_matches_reference_sql(finished_jobs, name):
    data_dir, futures = finished_jobs
    result = futures[name].result()
    expected = run_reference_sql(name, data_dir)
    assert result.column_names == expected.column_names
    assert_same_rows(result.to_pylist(), expected.to_pylist())
