"""Reports over the daily channel counters.

Counters are first summed per company and day. That keeps repeated rows counting each time
while bounding any per-company window by the number of days, however many rows a company has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.functions.dates import month_start
from staymetrics.operators.aggregates import positive_flag
from staymetrics.operators.windows import daily_totals, first_day_reaching, running_totals
from staymetrics.sources.schemas import COUNTER_COLUMNS

ACTIVATION_THRESHOLD = 7
# Counters behind the web chat, WhatsApp and voice activation dates.
ACTIVATION_COUNTERS = {"webchat_date": "count_site", "whatsapp_date": "count_whatsapp", "voice_date": "count_voice"}


def channel_running_totals(daily_indicators: DataFrame) -> DataFrame:
    """Per company and day (NULL day last), running totals of web chat, WhatsApp and voice."""
    values = ["count_site", "count_whatsapp", "count_voice"]
    daily = daily_totals(daily_indicators, ["company_id"], "grouped_date", values)
    running = running_totals(daily, ["company_id"], "grouped_date", values, prefix="running_")
    return running.select(
        "company_id",
        "grouped_date",
        F.col("running_count_site").alias("running_site"),
        F.col("running_count_whatsapp").alias("running_whatsapp"),
        F.col("running_count_voice").alias("running_voice"),
    )


def channel_activation_dates(daily_indicators: DataFrame, threshold: int = ACTIVATION_THRESHOLD) -> DataFrame:
    """Per company, the first day each channel's running total reaches ``threshold``.

    Rows of one day share one total, NULL-dated rows count after every date, and a company
    that never reaches the threshold keeps its row with NULL dates.
    """
    values = list(ACTIVATION_COUNTERS.values())
    daily = daily_totals(daily_indicators, ["company_id"], "grouped_date", values)
    running = running_totals(daily, ["company_id"], "grouped_date", values, prefix="running_")
    day = F.col("grouped_date")
    return running.groupBy("company_id").agg(
        *[
            first_day_reaching(F.col("running_" + counter), day, threshold).alias(name)
            for name, counter in ACTIVATION_COUNTERS.items()
        ]
    )


def _counter_name(counter: str) -> str:
    return counter.removeprefix("count_")


def company_channel_flags(daily_indicators: DataFrame) -> DataFrame:
    """Per company, lifetime totals of every counter with a never-NULL active flag each."""
    totals = daily_indicators.groupBy("company_id").agg(
        F.min("grouped_date").alias("first_date"),
        F.max("grouped_date").alias("last_date"),
        *[F.sum(c).alias("total_" + _counter_name(c)) for c in COUNTER_COLUMNS],
    )
    flags = [positive_flag(F.col("total_" + _counter_name(c))).alias("active_" + _counter_name(c)) for c in COUNTER_COLUMNS]
    return totals.select("*", *flags)


def human_attended_days(daily_indicators: DataFrame) -> DataFrame:
    """Per company and month: days with rows, days with human-attended messages, and messages."""
    dated = daily_indicators.where(F.col("grouped_date").isNotNull())
    per_day = dated.groupBy("company_id", "grouped_date").agg(F.sum("count_human").alias("day_human"))
    return (
        per_day.withColumn("month", month_start(F.col("grouped_date")))
        .groupBy("company_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count_if(F.col("day_human") > 0).alias("human_days"),
            F.sum("day_human").alias("human_messages"),
        )
    )


def channel_mix_by_month(daily_indicators: DataFrame) -> DataFrame:
    """Per month, total messages on each channel across companies and the active companies.

    Counters are reduced per company and month first, so the distinct-company count is a plain
    row count of that reduced set.
    """
    dated = daily_indicators.where(F.col("grouped_date").isNotNull())
    per_company = dated.groupBy(month_start(F.col("grouped_date")).alias("month"), "company_id").agg(
        *[F.sum(c).alias(c) for c in COUNTER_COLUMNS]
    )
    return per_company.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_companies"),
        *[F.sum(c).alias("total_" + _counter_name(c)) for c in COUNTER_COLUMNS],
    )
