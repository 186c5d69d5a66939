"""Window and ordered-per-key operators.

Running totals are taken over per-day totals, so each key's window holds at most one row per
day: the window work of a very large company is bounded by its days of history, not its rows.
Latest-row selection uses ``max_by`` aggregation, which combines map-side and so does not send
all rows of a hot key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_totals(df: DataFrame, keys: Sequence[str], day: str, values: Sequence[str]) -> DataFrame:
    """Sum each value per key and day; a NULL day forms one group per key. Sums of only NULL
    values are NULL."""
    return df.groupBy(*keys, day).agg(*[F.sum(v).alias(v) for v in values])


def running_totals(
    daily: DataFrame, keys: Sequence[str], day: str, values: Sequence[str], prefix: str = "running_"
) -> DataFrame:
    """Running totals over days in ascending order with NULL days last.

    ``daily`` must hold one row per key and day (see :func:`daily_totals`), which makes a row
    frame equal to the SQL default range frame where rows of one day share one total.
    """
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(day).asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(*keys, day, *values, *[F.sum(v).over(w).alias(prefix + v) for v in values])


def first_day_reaching(running: Column, day: Column, threshold: float) -> Column:
    """Aggregate: the earliest non-NULL day whose running total is at or above ``threshold``."""
    return F.min(F.when((running >= F.lit(threshold)) & day.isNotNull(), day))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """For each key, the values of the row with the greatest ``order`` tuple (later columns break
    ties), plus that greatest ``order`` tuple, as one aggregation."""
    order_struct = F.struct(*[F.col(c) for c in order])
    row = F.max_by(F.struct(*[F.col(v) for v in values]), order_struct)
    latest = F.max(order_struct)
    out = df.groupBy(*keys).agg(row.alias("_row"), latest.alias("_order"))
    return out.select(
        *keys,
        *[F.col(f"_order.{c}").alias(c) for c in order],
        *[F.col(f"_row.{v}").alias(v) for v in values],
    )
