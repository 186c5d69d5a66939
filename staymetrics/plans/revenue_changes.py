"""Booking revenue compared over time: around a product's first use, from month to month, and while
a company's add-on contract was live.

Bookings are first summed per company and day or month. Everything after works on those totals, so a
company's windows hold at most one row per day of history, however many bookings it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.functions.dates import DEFAULT_AS_OF, as_of_literal, month_start
from staymetrics.functions.money import money
from staymetrics.functions.rounding import round_double_columns, round_half_even

FIRST_DAY = dt.date(2023, 1, 1)
CHANGE_DAYS = 90
RETENTION_MONTHS = (1, 3, 6)


def _day_number(day: Column) -> Column:
    return F.datediff(day, F.lit("1970-01-01").cast("date"))


def activation_revenue_change(
    activations: DataFrame,
    reservations: DataFrame,
    as_of: dt.date | str | None = DEFAULT_AS_OF,
    first_day: dt.date = FIRST_DAY,
    days: int = CHANGE_DAYS,
) -> DataFrame:
    """Per product, companies' BRL revenue in the ``days`` dates before and after they first used it.

    ``activations`` holds ``company_id``, ``product`` and ``activation_dt``; rows without company or
    date, or whose two periods leave the span from ``first_day`` to ``as_of``, do not count. Daily
    revenue and activations share one ordered window per company, so an activation reads its two
    periods from at most ``2 * days`` daily totals and no pairs of both are formed.
    """
    started = activations.where("company_id is not null and activation_dt is not null").select(
        "company_id", "product", F.col("activation_dt").cast("date").alias("day")
    )
    started = started.where(
        (F.date_sub("day", days) >= as_of_literal(first_day)) & (F.date_add("day", days - 1) <= as_of_literal(as_of))
    )
    per_day = reservations.groupBy("company_id", F.to_date("reservation_date").alias("day")).agg(
        F.sum(money("total_price_brl")).alias("revenue")
    )
    rows = per_day.unionByName(started, allowMissingColumns=True)
    company = Window.partitionBy("company_id").orderBy(_day_number(F.col("day")))
    total = lambda first, last: F.coalesce(F.sum("revenue").over(company.rangeBetween(first, last)), F.lit(0.0))
    changes = rows.select("product", total(-days, -1).alias("before"), total(0, days - 1).alias("after")).where("product is not null")
    out = changes.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.sum("before").alias("revenue_before"),
        F.sum("after").alias("revenue_after"),
        F.count_if(round_half_even("after") > round_half_even("before")).alias("n_increased"),
    )
    return round_double_columns(out)


def _monthly_revenue(reservations: DataFrame) -> DataFrame:
    """``(company_id, month, n, revenue)``; revenue is NULL when no booking has a price."""
    return reservations.groupBy("company_id", month_start(F.col("reservation_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(money("total_price_brl")).alias("revenue")
    )


def monthly_revenue_bridge(reservations: DataFrame) -> DataFrame:
    """Each month's BRL revenue, and its change from the month before split by what companies did.

    Every company's months are put in order once. A month compares with the company's row before it,
    and a company that skips the next month leaves a row there with its loss.
    """
    company = Window.partitionBy("company_id").orderBy("month")
    months = _monthly_revenue(reservations).select("company_id", "month", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    months = months.withColumns(
        {"last": F.lag("month").over(company), "last_revenue": F.lag("revenue").over(company), "next": F.lead("month").over(company)}
    )
    follows = F.col("last") == F.add_months("month", -1).cast("date")
    kind = F.when(F.col("last").isNull(), "new").when(follows, "kept").otherwise("returned")
    before = F.when(follows, F.col("last_revenue")).otherwise(0.0)
    booked = F.struct(F.col("month"), kind.alias("kind"), before.alias("before"), F.col("revenue").alias("now"))
    after = F.add_months("month", 1)
    lost = F.struct(after.alias("month"), F.lit("lost").alias("kind"), F.col("revenue").alias("before"), F.lit(0.0).alias("now"))
    leaves = F.col("next").isNull() | (F.col("next") != after)
    rows = months.select(F.explode(F.when(leaves, F.array(booked, lost)).otherwise(F.array(booked))).alias("row")).select("row.*")

    change = F.col("now") - F.col("before")
    is_kind = lambda name: F.col("kind") == name
    total = lambda cond: F.coalesce(F.sum(F.when(cond, change)), F.lit(0.0))
    out = rows.groupBy("month").agg(
        F.sum("before").alias("previous_revenue"),
        total(is_kind("new")).alias("new_revenue"),
        total(is_kind("returned")).alias("returned_revenue"),
        total(is_kind("kept") & (change > 0)).alias("grown_revenue"),
        total(is_kind("kept") & (change < 0)).alias("shrunk_revenue"),
        total(is_kind("lost")).alias("lost_revenue"),
        F.sum("now").alias("revenue"),
        *[F.count_if(is_kind(name)).alias(f"n_{name}") for name in ("new", "returned", "lost")],
    )
    return round_double_columns(out)


def live_addon_months(contracts: DataFrame, flow_contracts: DataFrame) -> DataFrame:
    """``(company_id, flow_pricing_plan_id, first_month, last_month)``: when each company was live on each plan.

    Overlapping and repeated contracts are merged, so a company's intervals on one plan never share a
    month. ``last_month`` is NULL for a contract without end.
    """
    named = contracts.where("approved = 'true' and has_flow = 'true' and flow_contract_id is not null")
    named = named.select("company_id", "flow_contract_id").distinct()
    churned = F.coalesce(F.col("churned") == "true", F.lit(False))
    live = flow_contracts.where(F.col("approved_at").isNotNull() & (~churned | (F.col("churned_at") > F.col("approved_at")))).select(
        "flow_contract_id",
        "flow_pricing_plan_id",
        month_start(F.col("approved_at")).alias("first_month"),
        # A contract that ends at midnight on the first is not live in that month.
        F.when(churned, month_start(F.col("churned_at") - F.expr("interval 1 microsecond"))).alias("last_month"),
    )
    intervals = named.join(live, "flow_contract_id").withColumn("until", F.coalesce("last_month", F.lit("9999-12-01").cast("date")))
    plan = Window.partitionBy("company_id", "flow_pricing_plan_id").orderBy("first_month", "until")
    reached = F.max("until").over(plan.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_month") > reached, F.lit(True)).cast("int")
    stretches = intervals.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(plan.rowsBetween(Window.unboundedPreceding, 0)))
    merged = stretches.groupBy("company_id", "flow_pricing_plan_id", "stretch").agg(F.min("first_month").alias("first_month"), F.max("until").alias("until"))
    last = F.when(F.year("until") < 9999, F.col("until"))
    return merged.select("company_id", "flow_pricing_plan_id", "first_month", last.alias("last_month"))


def addon_plan_revenue(contracts: DataFrame, flow_contracts: DataFrame, flow_plans: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per add-on plan and month, bookings and BRL revenue of the companies live on that plan."""
    live, months = live_addon_months(contracts, flow_contracts).alias("live"), _monthly_revenue(reservations).alias("booked")
    inside = (F.col("month") >= F.col("first_month")) & (F.col("last_month").isNull() | (F.col("month") <= F.col("last_month")))
    booked = months.join(live, (F.col("booked.company_id") == F.col("live.company_id")) & inside)
    out = booked.groupBy("flow_pricing_plan_id", "month").agg(
        F.count(F.lit(1)).alias("n_companies"), F.sum("n").alias("n_reservations"), F.sum("revenue").alias("revenue_brl")
    )
    named = out.join(flow_plans.select("flow_pricing_plan_id", F.col("name").alias("plan_name")), "flow_pricing_plan_id")
    return round_double_columns(named.select("flow_pricing_plan_id", "plan_name", "month", "n_companies", "n_reservations", "revenue_brl"))


def booking_engine_retention(reservations: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Per booking engine and month of first use, the share of companies that book through it again
    exactly 1, 3 and 6 months later. A share is NULL while that month is not over at ``as_of``."""
    used = reservations.select("booking_engine", "company_id", month_start(F.col("reservation_date")).alias("month")).distinct()
    company = Window.partitionBy("booking_engine", "company_id")
    used = used.withColumn("first_month", F.min("month").over(company))
    again = lambda k: F.count_if(F.col("month") == F.add_months("first_month", k))
    out = used.groupBy("booking_engine", "first_month").agg(
        F.count_if(F.col("month") == F.col("first_month")).alias("n_companies"), *[again(k).alias(f"retained_{k}m") for k in RETENTION_MONTHS]
    )
    over = lambda k: F.last_day(F.add_months("first_month", k)) <= as_of_literal(as_of)
    return out.withColumns({f"retained_{k}m": F.when(over(k), F.col(f"retained_{k}m") / F.col("n_companies")) for k in RETENTION_MONTHS})
