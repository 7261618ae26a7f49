"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

import importlib.util

import pytest

from tests.support import assert_same_rows, uses_jobs
from wearcast.cli import jobs


def get_reference_sql(job):
    """Return the constant named after the job from its sibling `_sql` module, or None."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
    return None


JOBS_WITH_SQL = [
    pytest.param(job, id=name, marks=uses_jobs(job))
    for name, job in jobs().items()
    if get_reference_sql(job)
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(job, runs, database):
    expected = database.sql(get_reference_sql(job)).df()
    assert_same_rows(runs[job], expected)
