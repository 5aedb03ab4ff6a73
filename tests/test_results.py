"""Tests that every job with a reference SQL query returns exactly that query's result."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    run_jobs_concurrently,
    get_sql_path,
    written_plans,
)
from varloom.cli import all_jobs

JOBS = {name: job for name, job in all_jobs().items() if get_sql_path(job).exists()}
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "empty_dir"])
def outcomes(request, spark):
    """Run the selected jobs and return the input folder, job futures and plans of all writes."""
    folder = request.getfixturevalue(request.param)
    selected_tests = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    job_names = {item.callspec.params["name"] for item in selected_tests}
    with written_plans() as write_plans:
        futures = run_jobs_concurrently(
            spark, {name: JOBS[name] for name in sorted(job_names)}, folder
        )
    return folder, futures, "".join(write_plans)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(outcomes, name):
    folder, futures, write_plans = outcomes
    rows, plan = futures[name].result()
    assert_tables_equal(rows, run_reference_sql(JOBS[name], folder))
    assert not [
        node for node in FORBIDDEN_PLAN_NODES if node in plan or node in write_plans
    ]
