"""Fast approximate booking analytics for dashboards, and the audit sample.

Distinct counts combine equal values first (see ``operators.distinct_counts``) and are exact; quantiles
use Spark's Greenwald-Khanna ``percentile_approx``, which keeps a small, bounded state per group. A very
large group costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.functions.dates import month_start
from staymetrics.functions.money import money
from staymetrics.operators.distinct_counts import distinct_counts

QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def approx_companies_per_engine(reservations: DataFrame) -> DataFrame:
    """Bookings and approximate distinct companies per booking engine (as stored)."""
    return distinct_counts(reservations, ["booking_engine"], "company_id", "n_reservations", "approx_companies")


def approx_monthly_bookers(reservations: DataFrame) -> DataFrame:
    """Per company and month, human-closed bookings and approximate distinct agents."""
    human = reservations.where(F.col("user_id").isNotNull()).withColumn(
        "month", month_start(F.col("reservation_date"))
    )
    return distinct_counts(human, ["company_id", "month"], "user_id", "n_reservations", "approx_agents")


def approx_price_quantiles(reservations: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of BRL booking value per engine.

    Each reported value is one of the group's values whose rank is within n / 10000 of the
    exact rank.
    """
    priced = reservations.select("booking_engine", money(F.col("total_price_brl")).alias("price")).where(
        F.col("price").isNotNull()
    )
    q = F.percentile_approx("price", list(QUANTILES), QUANTILE_ACCURACY)
    out = priced.groupBy("booking_engine").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "booking_engine",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_booking_companies(reservations: DataFrame, total_rows: int, share: float = HEAVY_SHARE) -> DataFrame:
    """Companies holding at least ``share`` of all ``total_rows`` bookings, with their counts.

    Counts are combined map-side per company, so a dominant company is never gathered in one
    task; the threshold is applied to those per-company counts.
    """
    counts = reservations.groupBy("company_id").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(share * total_rows))


def booking_sample(reservations: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of reservation rows, independent per row and engine.

    A row is kept when a hash of its values, the seed and its number among identical rows falls below
    ``fraction``, so the same seed and rows give the same sample wherever the files lie.
    """
    columns = reservations.columns
    counted = reservations.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    u = F.xxhash64(*columns, "_copy", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return copies.where(u < F.lit(fraction)).select(*columns)
