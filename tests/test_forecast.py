"""The revenue forecast, made 30 days before the end of the bookings, is checked on those 30 days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staymetrics.functions.money import money
from staymetrics.plans.sales import company_revenue_forecast
from staymetrics.sources.tables import read_table


def test_forecast_beats_no_change_baselines_on_held_out_month(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    companies = read_table(spark, root, "companies")
    reservations = read_table(spark, root, "reservations")
    cutoff = dt.date(2024, 11, 30)
    forecast = company_revenue_forecast(companies, reservations, cutoff)
    held_out = (
        reservations.dropDuplicates(["id"])
        .where((F.to_date("reservation_date") > F.lit(cutoff)) & (F.to_date("reservation_date") <= F.lit(cutoff + dt.timedelta(days=30))))
        .withColumn("price", money(F.col("total_price_brl")))
        .groupBy("company_id")
        .agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("actual"))
    )
    scored = forecast.join(held_out, "company_id", "left").fillna({"actual": 0.0})
    # Few very large bookings make up most revenue, so an expected value is judged by squared errors.
    squared = lambda guess: F.sum((guess - F.col("actual")) ** 2)
    errors = scored.agg(
        squared(F.col("forecast_revenue")).alias("model"),
        squared(F.lit(0.0)).alias("zero"),
        squared(F.col("history_revenue")).alias("raw_history"),
        (F.sum("forecast_revenue") / F.sum("actual")).alias("share"),
    ).first()
    assert forecast.count() == companies.count()
    assert errors.model < errors.zero
    assert errors.model < errors.raw_history
    assert 0.6 < errors.share < 1.6
