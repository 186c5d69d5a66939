"""Recovering booking prices that are missing or unreadable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.functions.money import money
from staymetrics.operators.dedup import dedup_by_key
from staymetrics.operators.medians import grouped_median

# Brazilian spelling: optional points between groups of three digits, and a comma before the fraction.
BRAZILIAN_PATTERN = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+\z"
HOME_CURRENCY = "BRL"


def price(text: str) -> Column:
    """The amount of a plain or Brazilian price text, NULL for anything else."""
    plain = F.replace(F.replace(F.col(text), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.coalesce(money(text), F.when(F.col(text).rlike(BRAZILIAN_PATTERN), plain.try_cast("double")))


def reservation_price_repair(reservations: DataFrame) -> DataFrame:
    """One row per booking: its price in BRL and where that comes from.

    A readable stored price counts ('stored'). Otherwise the price in the booking's own currency is
    converted ('converted') at the month's rate, the median of stored over own price among that month's
    bookings in the currency. Without such a rate the price stays NULL ('missing').
    """
    once = dedup_by_key(reservations.select("id", "currency", "reservation_date", "total_price", "total_price_brl"), ["id"])
    bookings = once.select(
        "id",
        "currency",
        F.trunc("reservation_date", "month").alias("month"),
        price("total_price").alias("own"),
        price("total_price_brl").alias("stored"),
    )
    both = bookings.where((F.col("currency") != HOME_CURRENCY) & (F.col("own") != 0) & F.col("stored").isNotNull())
    rates = grouped_median(both.withColumn("rate", F.col("stored") / F.col("own")), ["currency", "month"], "rate")
    rate = F.when(F.col("currency") == HOME_CURRENCY, F.lit(1.0)).otherwise(F.col("median"))
    priced = bookings.join(rates, ["currency", "month"], "left").withColumn("converted", F.col("own") * rate)
    source = F.when(F.col("stored").isNotNull(), "stored").when(F.col("converted").isNotNull(), "converted").otherwise("missing")
    return priced.select("id", F.coalesce("stored", "converted").alias("price_brl"), source.alias("source"))
