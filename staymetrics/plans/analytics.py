"""Trend and adoption analytics over bookings, workflow runs and add-on contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.functions.dates import month_start
from staymetrics.functions.money import money
from staymetrics.functions.rounding import round_double_columns, round_half_even
from staymetrics.operators.dedup import dedup_by_key
from staymetrics.plans.contracts import company_first_contract


def monthly_engine_adoption(reservations: DataFrame) -> DataFrame:
    """Per month and booking engine (as stored): bookings, companies, pixel bookings, revenue.

    Bookings are reduced per month, engine and company first, so the distinct-company count is
    a row count of that reduced set.
    """
    per_company = reservations.groupBy(
        month_start(F.col("reservation_date")).alias("month"), "booking_engine", "company_id"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.col("id_pixel_event")).alias("n_pixel"),
        F.sum(money(F.col("total_price_brl"))).alias("revenue"),
    )
    out = per_company.groupBy("month", "booking_engine").agg(
        F.sum("n").alias("n_reservations"),
        F.count(F.lit(1)).alias("n_companies"),
        F.sum("n_pixel").alias("n_pixel"),
        F.sum("revenue").alias("revenue_brl"),
    )
    return round_double_columns(out)


def monthly_company_revenue(reservations: DataFrame) -> DataFrame:
    """Per company and month: bookings, BRL revenue, human-sold revenue and its share."""
    price = money(F.col("total_price_brl"))
    out = reservations.groupBy("company_id", month_start(F.col("reservation_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_reservations"),
        F.sum(price).alias("revenue_brl"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), price)), F.lit(0.0)).alias("human_revenue_brl"),
    )
    share = F.when(F.col("revenue_brl") != 0, F.col("human_revenue_brl") / F.col("revenue_brl"))
    return round_double_columns(out.withColumn("human_share", share), overrides={"human_share": 4})


def engine_key(engine) -> F.Column:
    """Booking engine with surrounding white space removed and lower-cased; NULL when empty."""
    key = F.lower(F.regexp_replace(engine, r"^\s+|\s+$", ""))
    return F.when(key != "", key)


def normalized_engine_summary(reservations: DataFrame) -> DataFrame:
    """Per normalized engine name: spelling variants, bookings, companies and BRL revenue.

    Rows are reduced per stored spelling and company first; variants and companies are then
    counted on that reduced set.
    """
    per_spelling = reservations.groupBy("booking_engine", "company_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money(F.col("total_price_brl"))).alias("revenue")
    ).withColumn("engine_key", engine_key(F.col("booking_engine")))
    out = per_spelling.groupBy("engine_key").agg(
        F.count_distinct("booking_engine").alias("n_variants"),
        F.sum("n").alias("n_reservations"),
        F.count_distinct("company_id").alias("n_companies"),
        F.sum("revenue").alias("revenue_brl"),
    )
    return round_double_columns(out)


def revenue_by_country(
    reservations: DataFrame, companies: DataFrame, contracts: DataFrame, countries: DataFrame
) -> DataFrame:
    """BRL revenue and companies per country of each company's first listed contract."""
    per_company = reservations.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money(F.col("total_price_brl"))).alias("revenue")
    )
    country = company_first_contract(companies, contracts, countries).select("company_id", "country_name")
    joined = per_company.join(country, "company_id", "inner")
    out = joined.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.sum("n").alias("n_reservations"),
        F.sum("revenue").alias("revenue_brl"),
    )
    return round_double_columns(out)


def booking_cohort_retention(reservations: DataFrame) -> DataFrame:
    """Monthly cohorts of companies by first booking month and how many book in later months."""
    active = reservations.select("company_id", month_start(F.col("reservation_date")).alias("month")).distinct()
    cohort = active.groupBy("company_id").agg(F.min("month").alias("cohort_month"))
    sized = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    activity = (
        active.join(cohort, "company_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    out = activity.join(sized, "cohort_month")
    return out.select(
        "cohort_month",
        "months_since",
        "n_active",
        "cohort_size",
        round_half_even(F.col("n_active") / F.col("cohort_size"), 4).alias("retention"),
    )


def flow_run_success_rate(flow_runs: DataFrame) -> DataFrame:
    """Per tenant and month, runs, finished and failed runs and the finished share."""
    out = flow_runs.groupBy("id_organization", month_start(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("status") == "finished").alias("n_finished"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
    )
    return out.withColumn("success_rate", round_half_even(F.col("n_finished") / F.col("n_runs"), 4))


def tenant_run_stats(flow_runs: DataFrame, flow_orgs: DataFrame) -> DataFrame:
    """Per tenant and run status (as stored): run count, first and last run, known tenant."""
    stats = flow_runs.groupBy("id_organization", "status").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min("created_at").alias("first_run_at"),
        F.max("created_at").alias("last_run_at"),
    )
    tenants = flow_orgs.select("id_organization").distinct().withColumn("known_tenant", F.lit(True))
    return stats.join(tenants, "id_organization", "left").withColumn(
        "known_tenant", F.coalesce(F.col("known_tenant"), F.lit(False))
    )


def booking_engine_switches(reservations: DataFrame) -> DataFrame:
    """Per company, how often a booking's engine differs from the previous booking's.

    Bookings (de-duplicated by id, NULL engines left out) are ordered by date then id within each
    company. To keep a company with a very large share of bookings from being ordered in one
    task, the ordering is done per company and hour: switches inside an hour come from a window
    over that hour's bookings, and the switch at each hour boundary from a second window over
    one summary row per company and hour (first and last engine of the hour), which is bounded
    by the hours of history.
    """
    bookings = dedup_by_key(
        reservations.where(F.col("booking_engine").isNotNull()).select(
            "id", "company_id", "reservation_date", "booking_engine"
        ),
        ["id"],
    ).withColumn("_hour", F.date_trunc("hour", "reservation_date"))
    in_hour = Window.partitionBy("company_id", "_hour").orderBy("reservation_date", "id")
    flagged = bookings.withColumn(
        "_switch", (F.lag("booking_engine").over(in_hour) != F.col("booking_engine")).cast("long")
    )
    order = F.struct("reservation_date", "id")
    per_hour = flagged.groupBy("company_id", "_hour").agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("_switch"), F.lit(0)).alias("_inside"),
        F.min_by("booking_engine", order).alias("_first"),
        F.max_by("booking_engine", order).alias("_last"),
    )
    across = Window.partitionBy("company_id").orderBy("_hour")
    per_hour = per_hour.withColumn(
        "_boundary", F.coalesce((F.lag("_last").over(across) != F.col("_first")).cast("long"), F.lit(0))
    )
    totals = per_hour.groupBy("company_id").agg(
        F.sum("_n").alias("n_bookings"),
        (F.sum("_inside") + F.sum("_boundary")).alias("n_switches"),
        F.min_by("_first", F.col("_hour")).alias("first_engine"),
        F.max_by("_last", F.col("_hour")).alias("last_engine"),
    )
    engines = (
        bookings.select("company_id", "booking_engine")
        .distinct()
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("n_engines"))
    )
    return (
        totals.join(engines, "company_id")
        .select("company_id", "n_bookings", "n_engines", "n_switches", "first_engine", "last_engine")
    )


BASELINE_DAYS = 28
ANOMALY_Z = 3.0


def daily_booking_anomalies(reservations: DataFrame, days: int = BASELINE_DAYS, z: float = ANOMALY_Z) -> DataFrame:
    """Company-days whose booking count is far above the company's previous ``days`` days.

    Bookings are counted per company and day, then a range window over the day number sums the
    counts and their squares over the ``days`` calendar days before each day (days without
    bookings add zero), giving the baseline mean and population standard deviation. Each
    company's window holds one row per day with bookings.
    """
    per_day = reservations.groupBy("company_id", F.to_date("reservation_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("company_id").orderBy(day_number).rangeBetween(-days, -1)
    with_sums = per_day.select(
        "company_id",
        "day",
        "n",
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("double").alias("_s"),
        F.coalesce(F.sum(F.col("n") * F.col("n")).over(w), F.lit(0)).cast("double").alias("_ss"),
    )
    mean = F.col("_s") / F.lit(float(days))
    variance = F.greatest(F.col("_ss") / F.lit(float(days)) - mean * mean, F.lit(0.0))
    scored = with_sums.select("company_id", "day", "n", mean.alias("mean"), F.sqrt(variance).alias("std"))
    anomaly = (F.col("std") > 0) & ((F.col("n") - F.col("mean")) / F.col("std") > F.lit(z))
    return scored.select(
        "company_id",
        "day",
        "n",
        round_half_even(F.col("mean"), 4).alias("mean"),
        round_half_even(F.col("std"), 4).alias("std"),
        F.coalesce(anomaly, F.lit(False)).alias("anomaly"),
    )


def revenue_by_currency(reservations: DataFrame) -> DataFrame:
    """Per booking currency: bookings, companies, revenue in that currency and in BRL.

    Bookings are reduced per currency and company first, so companies are counted as rows of
    that reduced set.
    """
    per_company = reservations.groupBy("currency", "company_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(money(F.col("total_price"))).alias("local"),
        F.sum(money(F.col("total_price_brl"))).alias("brl"),
    )
    out = per_company.groupBy("currency").agg(
        F.sum("n").alias("n_reservations"),
        F.count(F.lit(1)).alias("n_companies"),
        F.sum("local").alias("revenue_local"),
        F.sum("brl").alias("revenue_brl"),
    )
    return round_double_columns(out)


def engine_price_mix(reservations: DataFrame) -> DataFrame:
    """Per booking engine (as stored) and currency: bookings and their share of the engine's
    bookings, to spot engines that price outside BRL. The share window runs over the reduced
    (engine, currency) rows."""
    counts = reservations.groupBy("booking_engine", "currency").agg(F.count(F.lit(1)).alias("n_reservations"))
    engine_total = F.sum("n_reservations").over(Window.partitionBy("booking_engine"))
    return counts.select(
        "booking_engine",
        "currency",
        "n_reservations",
        round_half_even(F.col("n_reservations") / engine_total, 4).alias("share"),
    )


def monthly_sessions_and_bookings(conversations: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per company and calendar month: distinct support sessions, distinct bookings and bookings
    per session, to see whether messaging activity goes with bookings.

    Sessions are months of ``attendance_created_at`` (distinct ``attendance_id``), bookings months
    of ``reservation_date`` (distinct ``id``); rows with a NULL time or id are left out, and a NULL
    company is one group. Both sides are unioned as ``(company, month, kind, key)`` rows, made
    distinct (combined map-side) and counted per company and month in one aggregation, so there
    is no join and only two shuffles. ``bookings_per_session`` is NULL for a month without
    sessions.
    """
    sessions = conversations.where(
        F.col("attendance_created_at").isNotNull() & F.col("attendance_id").isNotNull()
    ).select(
        "company_id",
        month_start(F.col("attendance_created_at")).alias("month"),
        F.lit(True).alias("is_session"),
        F.col("attendance_id").alias("key"),
    )
    bookings = reservations.where(F.col("reservation_date").isNotNull() & F.col("id").isNotNull()).select(
        "company_id",
        month_start(F.col("reservation_date")).alias("month"),
        F.lit(False).alias("is_session"),
        F.col("id").alias("key"),
    )
    counts = (
        sessions.unionByName(bookings)
        .distinct()
        .groupBy("company_id", "month")
        .agg(
            F.count_if(F.col("is_session")).alias("n_sessions"),
            F.count_if(~F.col("is_session")).alias("n_bookings"),
        )
    )
    return counts.select(
        "company_id",
        "month",
        "n_sessions",
        "n_bookings",
        round_half_even(
            F.when(F.col("n_sessions") > 0, F.col("n_bookings") / F.col("n_sessions")), 4
        ).alias("bookings_per_session"),
    )
