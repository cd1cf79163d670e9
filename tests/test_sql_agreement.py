"""Every job with a SQL statement of its result agrees with DuckDB on the tables."""

import datetime as dt

import pytest

from eventide.plans import jobs
from tests.compare import assert_same_rows, sql_names

#: Jobs that run as of now are given the moment that their statement names.
OPTIONS = {"abandoned_carts": {"now": dt.datetime(2026, 4, 15, 9, tzinfo=dt.timezone.utc)}}


@pytest.mark.parametrize("name", sql_names())
def test_job_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001, **OPTIONS.get(name, {})), sf001, name)


@pytest.mark.parametrize("name", sql_names())
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd, **OPTIONS.get(name, {})), odd, name)
