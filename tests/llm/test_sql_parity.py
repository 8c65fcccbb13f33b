"""Tests that corpus jobs with a SQL equivalent return the same schema and rows as that query in DuckDB."""

import duckdb
import pytest

from barloom.llm import jobs, jobs_sql
from tests.llm.texts import SCHEMAS
from tests.support import assert_rows_equal

SQL_BY_JOB = {
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample, job):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
    result = job(spark, sample)
    expected = connection.sql(SQL_BY_JOB[job])
    expected_types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(result, expected.fetchall())
