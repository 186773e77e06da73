"""Tests that each job with a reference SQL query returns the same result as that query."""

import pytest

from subtide.__main__ import find_jobs
from subtide.concurrency import map_concurrently
from tests.helpers import assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = {
    name: job for name, job in find_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    job = JOBS_WITH_SQL[name]

    def check_job(data_dir: str) -> None:
        assert_matches_sql(
            job(spark.newSession(), data_dir), data_dir, get_reference_sql(job)
        )

    map_concurrently(spark, check_job, [sample_dir, awkward_dir, empty_dir])
