"""Check that every job with a reference SQL query returns the same results as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from tests.comparison import assert_matches_sql, disable_broadcast_joins

PACKAGES = [
    "shelfspark.plans.reports",
    "shelfspark.plans.dashboards",
    "shelfspark.plans.audits",
    "shelfspark.plans.loading",
    "shelfspark.plans.generation",
    "shelfspark.plans.maintenance",
    "shelfspark.plans.insights",
    "shelfspark.streaming",
]


def discover_jobs_with_sql() -> dict:
    jobs = {}
    for package in PACKAGES:
        statements = vars(import_module(f"{package}.sql"))
        for name, job in vars(import_module(f"{package}.queries")).items():
            if callable(job) and isinstance(statements.get(name.upper()), str):
                jobs[name] = (job, statements[name.upper()])
    return jobs


JOBS = discover_jobs_with_sql()

# Scenario name -> (dataset fixture, whether broadcast joins are allowed).
SCENARIOS = {
    "sample": ("medium_data", True),
    "awkward": ("awkward_data", True),
    "shuffled": ("awkward_data", False),
    "empty": ("empty_data", True),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Yield futures for one scenario's selected comparisons, keyed by job name.

    The comparisons run concurrently because they spend most of their time in query planning.
    """
    data_fixture, allow_broadcast = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(data_fixture)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(name: str) -> None:
        job, statement = JOBS[name]
        assert_matches_sql(job(spark, data_dir), statement, data_dir)

    with (
        nullcontext() if allow_broadcast else disable_broadcast_joins(spark)
    ), ThreadPoolExecutor(6) as pool:
        names = [case["name"] for case in cases if case["comparisons"] == request.param]
        yield {name: pool.submit(compare, name) for name in names}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
