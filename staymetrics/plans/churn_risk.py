"""Churn risk of active contracts from their companies' recent channel activity.

Training rows are contracts that churned, described by their company's activity in the 90 days
before the churn time (label 1), and contracts that did not, described by the 90 days before
the as-of date (label 0). Features are log-scaled counter totals plus the number of active days,
built with the same look-back join as the pre-churn report. A logistic regression (Spark ML,
trained on the executors) is fitted on a deterministic 80% of contracts, its ranking quality is
measured on the other 20% (area under the ROC curve from a score histogram, logged), and active contracts are scored
with their activity before the as-of date.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.functions.dates import DEFAULT_AS_OF, as_of_literal, midnight
from staymetrics.functions.rounding import round_half_even
from staymetrics.operators.joins import lookback_join
from staymetrics.operators.windows import daily_totals
from staymetrics.sources.schemas import COUNTER_COLUMNS

LOG = logging.getLogger("staymetrics.churn_risk")
LOOKBACK_DAYS = 90
HOLDOUT_BUCKETS = 5
FEATURE_COLUMNS = [*COUNTER_COLUMNS, "active_days"]


def churn_examples(
    contracts: DataFrame, daily_indicators: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """One row per contract: its anchor time, label and activity features before the anchor."""
    today = midnight(as_of_literal(as_of))
    left = F.col("churned_at").try_cast("timestamp_ntz")
    gone = F.coalesce(left < today, F.lit(False))
    at = F.when(gone, left).otherwise(today)
    # A contract flagged as churned without a known time tells nothing about either class.
    open_end = F.coalesce(F.col("churn"), F.lit("false")) != "true"
    anchors = contracts.where(gone | open_end).select(
        F.col("id").alias("contract_id"),
        "company_id",
        at.alias("anchor_at"),
        gone.cast("double").alias("label"),
        (~gone & F.coalesce(F.col("approved") == "true", F.lit(False))).alias("active"),
    )
    daily = daily_totals(
        daily_indicators.where(F.col("grouped_date").isNotNull()), ["company_id"], "grouped_date", COUNTER_COLUMNS
    )
    pairs = lookback_join(anchors.select("contract_id", "company_id", "anchor_at"), daily, "company_id", "anchor_at", "grouped_date", days)
    activity = pairs.groupBy("contract_id").agg(
        *[F.log1p(F.greatest(F.coalesce(F.sum(c), F.lit(0)), F.lit(0)).cast("double")).alias(c) for c in COUNTER_COLUMNS],
        F.count(F.lit(1)).cast("double").alias("active_days"),
    )
    return anchors.join(activity, "contract_id", "left").fillna(0.0, subset=FEATURE_COLUMNS)


AUC_BINS = 1000


def area_under_roc(predictions: DataFrame, label: str = "label", score: str = "score", bins: int = AUC_BINS) -> float:
    """Area under the ROC curve from a histogram of scores in ``[0, 1]``.

    Positives and negatives are counted per score bin by one aggregation (at most ``bins`` rows
    reach the driver); a negative and a positive in the same bin count as a tie.
    """
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    hist = (
        predictions.groupBy(b.alias("b"))
        .agg(F.sum(F.col(label)).alias("pos"), F.sum(F.lit(1.0) - F.col(label)).alias("neg"))
        .collect()
    )
    pos_total = sum(r.pos for r in hist)
    neg_total = sum(r.neg for r in hist)
    if not pos_total or not neg_total:
        return float("nan")
    above, wins = 0.0, 0.0
    for r in sorted(hist, key=lambda r: r.b, reverse=True):
        wins += r.neg * (above + 0.5 * r.pos)
        above += r.pos
    return wins / (pos_total * neg_total)


def _is_holdout():
    return F.pmod(F.xxhash64(F.col("contract_id")), F.lit(HOLDOUT_BUCKETS)) == 0


def fit_churn_model(examples: DataFrame):
    """Fit on the training share; return the model and its held-out area under ROC."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(examples.where(~_is_holdout()))
    held_out = model.transform(examples.where(_is_holdout())).select(
        "label", vector_to_array("probability")[1].alias("score")
    )
    auc = area_under_roc(held_out)
    LOG.info("churn model held-out area under ROC: %.4f", auc)
    return model, auc


def churn_risk_scores(
    contracts: DataFrame, daily_indicators: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF
) -> DataFrame:
    """Probability of churning for each approved contract that has not churned by ``as_of``."""
    examples = churn_examples(contracts, daily_indicators, as_of)
    model, _ = fit_churn_model(examples)
    active = examples.where("active")
    scored = model.transform(active)
    return scored.select(
        "contract_id",
        "company_id",
        F.to_date("anchor_at").alias("scored_at"),
        round_half_even(vector_to_array("probability")[1], 4).alias("churn_risk"),
    )
