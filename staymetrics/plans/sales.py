"""Booking and revenue reports over the reservations table.

Reservations are the largest table and one company may own a large share of them, so every
report here reduces rows with a grouped aggregation (combined map-side before the shuffle) and
joins company attributes only to the reduced result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.functions.dates import DEFAULT_AS_OF, as_of_literal, midnight
from staymetrics.functions.money import money
from staymetrics.functions.rounding import round_double_columns, round_half_even
from staymetrics.operators.aggregates import sum_if, trailing_window_aggs
from staymetrics.operators.windows import latest_per_key
from staymetrics.plans.directory import company_enabled

PRICE_CAP = 100000.0
SCORECARD_WINDOWS = (30, 90)
TRAILING_WINDOWS = (7, 30, 90, 365)
# Label given to bookings without a booking engine, after grouping.
UNKNOWN_ENGINE_LABEL = "Não identificado"


def _days_before(as_of: dt.date | str | None):
    """Whole days from a reservation's date to the as-of date (negative when later)."""
    return F.datediff(as_of_literal(as_of), F.to_date(F.col("reservation_date")))


def recent_sales_split(
    reservations: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF, months: int = 3
) -> DataFrame:
    """Bookings and BRL revenue since ``as_of`` minus ``months`` calendar months, per company,
    split between human agents (``user_id`` set) and the bot. Empty sides are NULL."""
    start = midnight(F.add_months(as_of_literal(as_of), -months))
    price = money(F.col("total_price_brl"))
    human = F.col("user_id").isNotNull()
    out = (
        reservations.where(F.col("reservation_date") >= start)
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("n_reservations"),
            sum_if(price, human).alias("human_revenue"),
            sum_if(price, ~human).alias("bot_revenue"),
            F.sum(price).alias("total_revenue"),
        )
    )
    return round_double_columns(out)


def bot_human_lifetime_sales(reservations: DataFrame) -> DataFrame:
    """Lifetime bookings and BRL revenue per company, human against bot, with the bot share."""
    price = money(F.col("total_price_brl"))
    human = F.col("user_id").isNotNull()
    out = reservations.groupBy("company_id").agg(
        F.count(F.when(human, F.lit(1))).alias("n_human"),
        F.count(F.when(~human, F.lit(1))).alias("n_bot"),
        sum_if(price, human).alias("human_revenue"),
        sum_if(price, ~human).alias("bot_revenue"),
    )
    denom = F.coalesce(F.col("human_revenue"), F.lit(0.0)) + F.coalesce(F.col("bot_revenue"), F.lit(0.0))
    share = F.when(denom != 0, F.coalesce(F.col("bot_revenue"), F.lit(0.0)) / denom)
    return round_double_columns(out.withColumn("bot_share", share), overrides={"bot_share": 4})


def booking_engine_summary(reservations: DataFrame, companies: DataFrame) -> DataFrame:
    """Pixel-tracked bookings of known companies per booking engine.

    Bookings are first reduced to one row per engine and company, so the join with companies and
    the distinct-company counts work on that reduced set. The NULL engine is labelled after
    grouping and stays apart from an engine stored under the same label.
    """
    tracked = reservations.where(
        F.col("id_pixel_event").isNotNull() & ~F.col("company_id").contains(".")
    )
    per_company = tracked.groupBy("booking_engine", "company_id").agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("n"),
        F.sum(money(F.col("total_price"))).alias("revenue"),
    )
    known = per_company.join(company_enabled(companies), "company_id", "inner")
    out = known.groupBy("booking_engine").agg(
        F.min("first_at").alias("first_reservation_at"),
        F.max("last_at").alias("last_reservation_at"),
        F.sum("n").alias("n_reservations"),
        F.count(F.lit(1)).alias("n_companies"),
        F.sort_array(F.collect_list("company_id")).alias("company_ids"),
        F.count_if(F.col("enabled")).alias("n_enabled_companies"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    out = out.withColumn("booking_engine", F.coalesce(F.col("booking_engine"), F.lit(UNKNOWN_ENGINE_LABEL)))
    return round_double_columns(out)


def capped_sales(reservations: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Reservations whose BRL price is a number below ``cap``, with the price as ``price``."""
    return reservations.withColumn("price", money(F.col("total_price_brl"))).where(F.col("price") < F.lit(cap))


def latest_booking_engine(reservations: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Per company with capped sales: the latest sale time, an engine used at that instant and
    the number of distinct engines (NULL counted as one) among sales at that instant.

    Sales are first reduced to the latest instant per company and engine, which needs no sort and
    combines map-side, so a company with very many sales does not gather them in one task.
    """
    per_engine = capped_sales(reservations, cap).groupBy("company_id", "booking_engine").agg(F.max("reservation_date").alias("last_at"))
    per_instant = per_engine.groupBy("company_id", "last_at").agg(F.max("booking_engine").alias("booking_engine"), F.count(F.lit(1)).alias("n_tied"))
    latest = latest_per_key(per_instant, ["company_id"], ["last_at"], ["booking_engine", "n_tied"])
    return latest.select("company_id", F.col("last_at").alias("latest_reservation_date"), "booking_engine", "n_tied")


def trailing_sales_windows(
    reservations: DataFrame,
    as_of: dt.date | str | None = DEFAULT_AS_OF,
    cap: float = PRICE_CAP,
    windows: Sequence[int] = TRAILING_WINDOWS,
) -> DataFrame:
    """Per company with capped sales, sales counts and BRL revenue in several trailing day
    windows ending at ``as_of``, all from one aggregation."""
    sales = capped_sales(reservations, cap)
    out = sales.groupBy("company_id").agg(*trailing_window_aggs(F.col("price"), _days_before(as_of), windows))
    return round_double_columns(out)


def company_sales_scorecard(
    companies: DataFrame,
    reservations: DataFrame,
    as_of: dt.date | str | None = DEFAULT_AS_OF,
    cap: float = PRICE_CAP,
    windows: Sequence[int] = SCORECARD_WINDOWS,
) -> DataFrame:
    """Every company's lifetime and trailing sales under the price cap, pixel use and latest
    booking engine.

    Sales are summed per company and engine first; the latest engine is then picked among those few
    rows, so raw sales are never sorted.
    """
    sales = capped_sales(reservations, cap)
    per_engine = sales.groupBy("company_id", "booking_engine").agg(
        F.max("reservation_date").alias("last_at"),
        F.bool_or(F.col("id_pixel_event").isNotNull()).alias("has_pixel"),
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("price").alias("revenue"),
        *trailing_window_aggs(F.col("price"), _days_before(as_of), windows),
    )
    totals = ["n_sales", "revenue", *(f"{c}_{w}d" for w in windows for c in ("n_sales", "revenue"))]
    per_company = per_engine.groupBy("company_id").agg(
        F.bool_or("has_pixel").alias("has_pixel"), F.max_by("booking_engine", "last_at").alias("booking_engine"), *(F.sum(c).alias(c) for c in totals)
    )
    out = companies.select("company_id").join(per_company, "company_id", "left")
    zero_filled = {"has_pixel": F.lit(False), "n_sales": F.lit(0)}
    for w in windows:
        zero_filled[f"n_sales_{w}d"] = F.lit(0)
        zero_filled[f"revenue_{w}d"] = F.lit(0.0)
    out = out.withColumns({c: F.coalesce(F.col(c), v) for c, v in zero_filled.items()})
    cols = ["company_id", "has_pixel", "booking_engine", "n_sales", "revenue"]
    for w in windows:
        cols += [f"n_sales_{w}d", f"revenue_{w}d"]
    return round_double_columns(out.select(*cols))


def days_to_first_sale(companies: DataFrame, reservations: DataFrame) -> DataFrame:
    """Days from each company's creation to its earliest booking (NULL without bookings)."""
    first = reservations.groupBy("company_id").agg(F.min("reservation_date").alias("first_reservation_date"))
    out = companies.select("company_id", "created_at").join(first, "company_id", "left")
    days = F.datediff(F.to_date("first_reservation_date"), F.to_date("created_at"))
    return out.select("company_id", "created_at", "first_reservation_date", days.cast("int").alias("days_to_first_sale"))


def round_report_floats(reservations: DataFrame) -> DataFrame:
    """Each reservation's BRL price rounded half-to-even to cents, other columns unchanged."""
    return reservations.select(
        "id", "currency", round_half_even(money(F.col("total_price_brl")), 2).alias("price_rounded")
    )


FORECAST_HORIZON_DAYS = 30
FORECAST_HALF_LIFE_DAYS = 90
FORECAST_POOLED_BOOKINGS = 200


def company_revenue_forecast(
    companies: DataFrame,
    reservations: DataFrame,
    as_of: dt.date | str | None = DEFAULT_AS_OF,
    horizon: int = FORECAST_HORIZON_DAYS,
    half_life: int = FORECAST_HALF_LIFE_DAYS,
    pooled: int = FORECAST_POOLED_BOOKINGS,
) -> DataFrame:
    """BRL booking revenue expected in the ``horizon`` days after ``as_of`` for every company.

    The forecast is the company's bookings per day times their mean price times ``horizon``, over all
    bookings up to and including ``as_of`` (de-duplicated by id, of any price). A day counts half as
    much as one ``half_life`` days later. Single very large bookings decide few companies' means, so
    each mean takes in ``pooled`` bookings at the overall mean price. Days run from the first booking
    of any company, and companies without bookings get 0.
    """
    until = F.date_add(as_of_literal(as_of), 1).cast("timestamp_ntz")
    past = reservations.where(F.col("reservation_date") < until).dropDuplicates(["id"])
    priced = past.select("company_id", _days_before(as_of).alias("age"), money(F.col("total_price_brl")).alias("price"))
    weight = lambda age: F.pow(F.lit(0.5), age / F.lit(float(half_life)))
    weighted = priced.withColumn("weight", F.when(F.col("price").isNotNull(), weight(F.col("age"))))
    totals = [F.sum(F.col("price") * F.col("weight")).alias("revenue"), F.sum("weight").alias("bookings")]
    per_company = weighted.groupBy("company_id").agg(
        F.sum("price").alias("history_revenue"), F.count(F.lit(1)).alias("history_bookings"), *totals
    )
    # The weights of all days since the first booking, as a geometric series.
    days = (1 - weight(F.max("age") + 1)) / (1 - weight(F.lit(1)))
    overall = weighted.agg((F.sum(F.col("price") * F.col("weight")) / F.sum("weight")).alias("usual_price"), days.alias("days"))
    known = companies.select("company_id").join(per_company, "company_id", "left").join(F.broadcast(overall))
    price = (F.col("revenue") + F.col("usual_price") * F.lit(float(pooled))) / (F.col("bookings") + F.lit(float(pooled)))
    forecast = F.coalesce(price * F.col("bookings") / F.col("days"), F.lit(0.0)) * F.lit(float(horizon))
    out = known.select(
        "company_id",
        F.coalesce("history_bookings", F.lit(0)).alias("history_bookings"),
        F.coalesce("history_revenue", F.lit(0.0)).alias("history_revenue"),
        forecast.alias("forecast_revenue"),
    )
    return round_double_columns(out)
