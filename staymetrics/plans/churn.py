"""Activity around churn requests.

A churn anchor is a contract with a churn time. Counter rows are summed per company and day,
then paired with the same company's anchors whose look-back window holds the day; the pairing
is an equi-join on the company with the window as a residual test, never a cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.operators.aggregates import positive_flag
from staymetrics.operators.joins import lookback_join
from staymetrics.operators.windows import daily_totals
from staymetrics.sources.schemas import COUNTER_COLUMNS

LOOKBACK_DAYS = 90
# Channel flags of the pre-churn report and the counter behind each.
PRE_CHURN_FLAGS = {
    "active_webchat": "count_site",
    "active_whatsapp": "count_whatsapp",
    "active_instagram": "count_instagram",
    "active_facebook": "count_facebook",
    "active_email": "count_email",
    "active_voice": "count_voice",
    "active_booking": "count_booking",
    "active_expedia": "count_expedia",
    "active_tiktok": "count_tiktok",
}


def churn_anchors(contracts: DataFrame, time_name: str = "churn_at") -> DataFrame:
    """Contracts with a churn time, the text read as a zone-free timestamp."""
    return contracts.where(F.col("churned_at").isNotNull()).select(
        F.col("id").alias("contract_id"),
        "company_id",
        F.col("churned_at").try_cast("timestamp_ntz").alias(time_name),
    )


def churn_window_rows(contracts: DataFrame, daily_indicators: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each churn anchor paired with the company's counter rows whose day starts within the
    ``days`` before the churn time."""
    anchors = churn_anchors(contracts)
    facts = daily_indicators.select("company_id", "grouped_date", "count_site", "count_whatsapp", "count_human")
    pairs = lookback_join(anchors, facts, "company_id", "churn_at", "grouped_date", days)
    return pairs.select(
        "contract_id", "company_id", "churn_at", "grouped_date", "count_site", "count_whatsapp", "count_human"
    )


def pre_churn_activity(contracts: DataFrame, daily_indicators: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per churn anchor, its company's channel use and human-attended days before churn.

    Figures are pooled per company over all (anchor, day) pairs, so a day inside two anchors'
    windows counts twice in the sums; ``human_days`` counts each date once. A company with no
    row in any window gets NULL in every metric.
    """
    anchors = churn_anchors(contracts, "churn_requested_at")
    counters = [c for c in COUNTER_COLUMNS]
    daily = daily_totals(
        daily_indicators.where(F.col("grouped_date").isNotNull()), ["company_id"], "grouped_date", counters
    )
    pairs = lookback_join(
        anchors.select("company_id", "churn_requested_at"), daily, "company_id", "churn_requested_at", "grouped_date", days
    )
    per_day = pairs.groupBy("company_id", "grouped_date").agg(*[F.sum(c).alias(c) for c in counters])
    per_company = per_day.groupBy("company_id").agg(
        F.sum("count_site").alias("n_webchat"),
        F.sum("count_whatsapp").alias("n_whatsapp"),
        *[positive_flag(F.sum(c)).alias(name) for name, c in PRE_CHURN_FLAGS.items()],
        F.count_if(F.col("count_human") > 0).alias("human_days"),
    )
    return anchors.join(per_company, "company_id", "left").select(
        "company_id",
        "churn_requested_at",
        "n_webchat",
        "n_whatsapp",
        *PRE_CHURN_FLAGS.keys(),
        "human_days",
    )


def last_activity_before_churn(contracts: DataFrame, daily_indicators: DataFrame) -> DataFrame:
    """Per churn anchor, the company's last active day before churn and the days between.

    A day is active when the sum of all counters over its rows is positive. Active days are
    reduced per company and joined to anchors on the company with a "before churn" condition,
    then the latest such day is taken per anchor.
    """
    anchors = churn_anchors(contracts)
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in COUNTER_COLUMNS[1:]), F.coalesce(F.col(COUNTER_COLUMNS[0]), F.lit(0)))
    active_days = (
        daily_indicators.where(F.col("grouped_date").isNotNull())
        .groupBy("company_id", "grouped_date")
        .agg(F.sum(total).alias("_total"))
        .where(F.col("_total") > 0)
        .select("company_id", F.col("grouped_date").alias("active_date"))
    )
    a, d = anchors.alias("a"), active_days.alias("d")
    cond = (F.col("a.company_id") == F.col("d.company_id")) & (
        F.col("d.active_date").cast("timestamp_ntz") < F.col("a.churn_at")
    )
    latest = a.join(d, cond, "left").groupBy("a.contract_id", "a.company_id", "a.churn_at").agg(
        F.max("d.active_date").alias("last_active_date")
    )
    return latest.select(
        "contract_id",
        "company_id",
        "churn_at",
        "last_active_date",
        F.datediff(F.to_date("churn_at"), F.col("last_active_date")).cast("int").alias("days_silent"),
    )
