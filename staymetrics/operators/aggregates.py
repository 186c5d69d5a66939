"""Aggregate expressions shared by several reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def trailing_window_aggs(
    value: Column, days_ago: Column, windows: Sequence[int], count_name: str = "n_sales_{w}d", sum_name: str = "revenue_{w}d"
) -> list[Column]:
    """Count and zero-defaulted sum of ``value`` for several look-backs in one pass.

    A row belongs to window ``w`` when ``days_ago <= w``; rows dated after the as-of date have
    negative ``days_ago`` and therefore fall in every window.
    """
    out: list[Column] = []
    for w in windows:
        inside = days_ago <= F.lit(w)
        out.append(F.count(F.when(inside, F.lit(1))).alias(count_name.format(w=w)))
        out.append(F.coalesce(F.sum(F.when(inside, value)), F.lit(0.0)).alias(sum_name.format(w=w)))
    return out


def positive_flag(total: Column) -> Column:
    """True when a total is positive; false when it is zero, negative or NULL."""
    return F.coalesce(total > F.lit(0), F.lit(False))


def sum_if(value: Column, cond: Column) -> Column:
    """SUM(value) FILTER (WHERE cond): NULL when no qualifying non-NULL value."""
    return F.sum(F.when(cond, value))
