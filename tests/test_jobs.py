"""Run every table job and compare it with its reference SQL query, where one exists."""

from __future__ import annotations

import os
from functools import partial

import pytest

from shelfmatch.plans import TABLE_JOBS, sql
from tests.compare import assert_same_rows, run_sql, run_jobs_concurrently

SQL_STATEMENTS = sql.load_statements()


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the jobs for all selected tests in this module concurrently, keyed by job and dataset."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_params = [
        item.callspec.params for item in module_tests if "results" in item.fixturenames
    ]
    cases = [
        (params["job"], params["data"])
        for params in selected_params
        if os.path.isdir(folders[params["data"]])
    ]
    return run_jobs_concurrently(
        {
            (job, data): partial(TABLE_JOBS[job], spark, folders[data])
            for job, data in cases
        }
    )


@pytest.fixture
def result(results, job, data):
    if (job, data) not in results:
        pytest.skip(f"there are no {data} tables")
    return results[job, data].result()


@pytest.mark.parametrize("data", ["sample", "odd", "awkward", "empty"])
@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_job_matches_reference_sql(result, folders, job, data):
    assert_same_rows(result, run_sql(SQL_STATEMENTS[job], folders[data]))


@pytest.mark.parametrize("data", ["odd", "awkward", "empty"])
@pytest.mark.parametrize(
    "job", [job for job in TABLE_JOBS if job not in SQL_STATEMENTS]
)
def test_job_without_reference_sql_handles_edge_case_datasets(result, job, data):
    has_rows = result.num_rows > 0
    assert has_rows == (data != "empty" or job == "approx_threshold_sweep")
