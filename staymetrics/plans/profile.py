"""One wide row per company combining settings, sales, channel activation and products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.functions.dates import DEFAULT_AS_OF
from staymetrics.plans.activations import all_activations
from staymetrics.plans.channels import channel_activation_dates
from staymetrics.plans.directory import company_settings
from staymetrics.plans.sales import company_sales_scorecard


def company_profile(tables, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Settings, sales scorecard, channel activation dates and number of products per company.

    Each part is reduced to one row per company before the parts are joined on the company id.
    """
    settings = company_settings(tables["companies"]).select("company_id", "enabled", "whatsapp_number")
    sales = company_sales_scorecard(tables["companies"], tables["reservations"], as_of).select(
        "company_id", "n_sales", "revenue", "revenue_30d", "booking_engine"
    )
    channels = channel_activation_dates(tables["daily_indicators"])
    products = (
        all_activations(
            tables["attendance_conversations"],
            tables["daily_indicators"],
            tables["flow_orgs"],
            tables["flow_runs"],
            tables["flow_events"],
            tables["wallets"],
        )
        .where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count_distinct("product").cast("int").alias("n_products"))
    )
    out = (
        settings.join(sales, "company_id", "left")
        .join(channels, "company_id", "left")
        .join(products, "company_id", "left")
        .withColumn("n_products", F.coalesce(F.col("n_products"), F.lit(0)))
    )
    return out.select(
        "company_id",
        "enabled",
        "whatsapp_number",
        "n_sales",
        "revenue",
        "revenue_30d",
        "booking_engine",
        "webchat_date",
        "whatsapp_date",
        "voice_date",
        "n_products",
    )
