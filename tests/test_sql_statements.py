"""Each job with a plain SQL statement of its result equals that statement run in DuckDB."""

from __future__ import annotations

import pytest

from tests.duckdb_check import differences, duck_rows
from tillflow.plans import jobs, sql


@pytest.mark.parametrize("name", sql.names())
def test_job_equals_its_sql_statement(spark, sample_dir, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, sample_dir).collect()]
    want = duck_rows(sample_dir, sql.statement(name))
    assert differences(got, want) == []


@pytest.mark.parametrize("name", ["bronze_ticket_lines", "tenant_stores", "ra_hourly_sales"])
def test_job_equals_its_sql_statement_on_odd_rows(spark, odd_dir, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
    want = duck_rows(odd_dir, sql.statement(name))
    assert differences(got, want) == []
