"""Each job with a reference SQL file equals that independently written statement."""

from __future__ import annotations

import pytest

from staymetrics import jobs
from staymetrics.streaming import merges
from staymetrics.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_bag


def job(name):
    return getattr(jobs, name, None) or getattr(merges, name)


@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    assert_same_bag(df, reference_sql(name), sf001)


@pytest.mark.parametrize("name", available())
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    """The same check over tables seeded with NULLs, repeated rows and repeated keys."""
    df = job(name)(spark, odd_dir)
    assert_same_bag(df, reference_sql(name), odd_dir)
