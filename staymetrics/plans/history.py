"""The sales scorecard as it stood at every past month end.

Two times matter: when a booking was recorded decides from which month end on it is known, and when it
was made decides in which trailing windows it falls. Sales are therefore reduced to totals per company,
month of record and month end that they count at, and all month ends are formed from those totals at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.functions.rounding import round_double_columns
from staymetrics.plans.sales import PRICE_CAP, SCORECARD_WINDOWS, capped_sales


#: Sales that one task sorts at once. The number of tasks follows the table, so the memory of one does not.
SALES_PER_TASK = 500_000


def recorded_per_month_end(reservations: DataFrame) -> dict[dt.date, int]:
    """Reservations recorded in each month, by its last day: twelve a year at most."""
    return dict(sorted(tuple(r) for r in reservations.groupBy(F.last_day("created_at")).count().collect() if r[0]))


def scorecard_history(
    companies: DataFrame, reservations: DataFrame, cap: float = PRICE_CAP, windows: Sequence[int] = SCORECARD_WINDOWS
) -> DataFrame:
    """One row per month end and company with a sale known by then, with the scorecard's columns.

    A booking that is recorded later never changes an earlier month end, whatever its date. Lifetime
    figures are running totals over month ends. Trailing figures count a sale at each month end whose
    window reaches back to it; those are few, as windows are short.
    """
    recorded = recorded_per_month_end(reservations)
    parts = 1 + sum(recorded.values()) // SALES_PER_TASK
    as_of_all = F.array(*[F.lit(end) for end in recorded]).cast("array<date>")
    sales = capped_sales(reservations, cap).select(
        "company_id",
        F.last_day("created_at").alias("known"),
        F.to_date("reservation_date").alias("day"),
        "price",
        F.col("id_pixel_event").isNotNull().alias("pixel"),
        F.struct("reservation_date", "booking_engine").alias("sale"),
    )
    # The sales of a very large company are spread over its months.
    dealt = sales.where(F.col("company_id").isNotNull()).repartition(parts, "company_id", "known")
    reached = F.filter(as_of_all, lambda end: (end == F.col("known")) | (end > F.col("known")) & (F.datediff(end, F.col("day")) <= max(windows)))
    counted = dealt.withColumn("as_of", F.explode(reached))
    new = F.col("as_of") == F.col("known")
    inside = {w: F.datediff(F.col("as_of"), F.col("day")) <= w for w in windows}
    recent = [c for w in windows for c in (f"n_sales_{w}d", f"revenue_{w}d")]
    per_month = counted.groupBy("company_id", "known", "as_of").agg(
        F.sum(F.when(new, 1)).alias("n_sales"),
        F.sum(F.when(new, F.col("price"))).alias("revenue"),
        F.max(F.when(new, F.col("pixel"))).alias("has_pixel"),
        F.max(F.when(new, F.col("sale"))).alias("latest"),
        *[F.sum(F.when(inside[w], value)).alias(f"{name}_{w}d") for w in windows for value, name in ((F.lit(1), "n_sales"), (F.col("price"), "revenue"))],
    )
    listed = per_month.repartition(parts, "company_id").join(companies.select("company_id"), "company_id", "left_semi")
    per_end = listed.groupBy("company_id", "as_of").agg(
        *[F.sum(c).alias(c) for c in ("n_sales", "revenue", *recent)], F.max("has_pixel").alias("has_pixel"), F.max("latest").alias("latest")
    )
    order = Window.partitionBy("company_id").orderBy("as_of")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_end.select(
        "company_id",
        "as_of",
        F.lead("as_of").over(order).alias("next"),
        F.max("has_pixel").over(so_far).alias("has_pixel"),
        F.max("latest").over(so_far)["booking_engine"].alias("booking_engine"),
        F.sum("n_sales").over(so_far).alias("n_sales"),
        F.sum("revenue").over(so_far).alias("revenue"),
        *recent,
    )
    # Month ends without anything new repeat the lifetime figures of the last one.
    until_next = F.filter(as_of_all, lambda end: (end >= F.col("as_of")) & (F.col("next").isNull() | (end < F.col("next"))))
    filled = running.withColumn("end", F.explode(until_next))
    of_now = {c: F.when(F.col("end") == F.col("as_of"), F.col(c)) for c in recent}
    out = filled.select(
        F.col("end").alias("as_of"),
        "company_id",
        "has_pixel",
        "booking_engine",
        "n_sales",
        "revenue",
        *[F.coalesce(value, F.lit(0 if c.startswith("n_") else 0.0)).alias(c) for c, value in of_now.items()],
    )
    return round_double_columns(out)
