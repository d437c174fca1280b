"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from ratebook.jobs import discover_jobs
from tests.support.compare import SQL_FILES, assert_same_rows, run_reference_sql


@pytest.mark.parametrize("job_name", sorted(SQL_FILES.keys() & discover_jobs().keys()))
def test_job_matches_reference_sql(spark, data_dir, job_name):
    expected = run_reference_sql(data_dir, job_name)
    assert expected, "the data set does not exercise this job"
    assert_same_rows(discover_jobs()[job_name](spark, data_dir), expected)
