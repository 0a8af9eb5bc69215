"""Tests that jobs with a SQL definition return exactly the same results as that query on the sample corpus."""

from __future__ import annotations

import duckdb
import pytest

from clickledger.llm import jobs, sql
from tests.llm.corpus import SCHEMAS
from tests.tables import assert_same_rows

SQL_DEFINITIONS = {
    jobs.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    jobs.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    jobs.page_archive: sql.PAGE_ARCHIVE,
}


@pytest.mark.parametrize("job", SQL_DEFINITIONS)
def test_job_matches_sql_definition(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(SQL_DEFINITIONS[job])
        result = job(spark, sample_dir)
        assert result.columns == list(expected.columns)
        assert_same_rows(result.collect(), expected.fetchall())
