"""Compare each job with its reference SQL on realistic, edge-case and empty tables."""

import pytest

from shoptrail.jobs import discover_jobs, read_reference_sql
from shoptrail.session import run_concurrently
from tests.compare import assert_matches_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if read_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, name):
    """Run the job on three datasets concurrently in one SparkSession, which also checks that runs are isolated."""

    def run_and_compare(data_dir):
        assert_matches_sql(
            JOBS[name](spark, data_dir), read_reference_sql(JOBS[name]), data_dir
        )

    run_concurrently(
        spark,
        lambda: run_and_compare(small_dir),
        lambda: run_and_compare(odd_dir),
        lambda: run_and_compare(empty_dir),
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    result = JOBS[name](spark, empty_dir)
    if name == "audit_bytes_read":
        # The audit also reports empty reads, and an aggregate returns one row even on empty input.
        result = result.filter("row_count > 0 AND read_name != 'aggregate'")
    assert result.collect() == []
