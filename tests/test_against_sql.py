"""Compare every job that has an exact result with its reference SQL query."""

import pytest

from tagtide import plans
from tests.support import SQL_BY_JOB, assert_same_rows, get_expected_rows, collect_dicts


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, folder, job):
    expected = get_expected_rows(folder, job)
    assert expected
    assert_same_rows(collect_dicts(getattr(plans, job)(spark, folder)), expected)


@pytest.mark.parametrize("job", [job for job in SQL_BY_JOB if job != "full_batch_run"])
def test_job_matches_reference_sql_on_empty_tables(spark, empty, job):
    assert_same_rows(
        collect_dicts(getattr(plans, job)(spark, empty)), get_expected_rows(empty, job)
    )
