"""Test that each job with an equivalent SQL query matches its column names, types and rows."""

import pytest

from claimscope.jobs import JOBS, equivalent_sql
from tests.support import assert_matches_sql

pytestmark = pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if equivalent_sql(job)]
)


def assert_job_matches_sql(spark, name, source):
    assert_matches_sql(JOBS[name](spark, source), source, equivalent_sql(JOBS[name]))


def test_matches_sql_on_sample_data(spark, name, book):
    assert_job_matches_sql(spark, name, book)


def test_matches_sql_on_edge_cases_with_many_partitions(
    spark, name, awkward_book, many_slices
):
    assert_job_matches_sql(spark, name, awkward_book)


def test_matches_sql_on_empty_tables(spark, name, empty_book):
    assert_job_matches_sql(spark, name, empty_book)
