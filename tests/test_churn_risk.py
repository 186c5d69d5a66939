"""The churn model ranks held-out churners above staying contracts when activity predicts churn."""

from __future__ import annotations

import datetime as dt
import random

from staymetrics.plans.churn_risk import area_under_roc, churn_examples, churn_risk_scores, fit_churn_model
from staymetrics.sources.schemas import COUNTER_COLUMNS, SOURCE_SCHEMAS


def _frame(spark, table, rows):
    schema = SOURCE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_model_learns_activity_signal(spark):
    # Made-up contracts for the test: churners go quiet before churn, staying companies stay busy.
    rng = random.Random(3)
    as_of = dt.date(2024, 12, 31)
    contracts, daily = [], []
    for i in range(400):
        churned = i % 2 == 0
        anchor = dt.datetime(2024, 6, 1, 12) if churned else dt.datetime(2024, 12, 31)
        contracts.append(
            {"id": i, "company_id": f"c{i}", "business_name": "x", "approved": "true", "churned_at": anchor.strftime("%Y-%m-%d %H:%M:%S") if churned else None}
        )
        level = 1 if churned else 20
        for d in range(1, 60, 3):
            day = (anchor - dt.timedelta(days=d)).date()
            row = {"company_id": f"c{i}", "grouped_date": day}
            for c in COUNTER_COLUMNS:
                row[c] = rng.randint(0, level)
            daily.append(row)
    # Neither of these is active: one was never approved, one is flagged as churned. A churn after the
    # report date has not happened yet, so that contract is scored.
    contracts += [
        {"id": 900, "company_id": "c1"},
        {"id": 901, "company_id": "c1", "approved": "true", "churn": "true"},
        {"id": 902, "company_id": "c1", "approved": "true", "churned_at": "2025-03-01 00:00:00"},
    ]
    c_df = _frame(spark, "contracts", contracts)
    d_df = _frame(spark, "daily_indicators", daily)
    _, auc = fit_churn_model(churn_examples(c_df, d_df, as_of))
    assert auc > 0.9
    scores = churn_risk_scores(c_df, d_df, as_of).collect()
    assert {r.contract_id for r in scores} == {*range(1, 400, 2), 902}
    assert all(0.0 <= r.churn_risk <= 1.0 for r in scores)
    assert {r.scored_at for r in scores} == {as_of}


def test_area_under_roc_matches_pair_count(spark):
    # Made-up scores for the test, with ties inside one histogram bin.
    rows = [(1.0, 0.9), (1.0, 0.7), (0.0, 0.7), (0.0, 0.2), (1.0, 0.2), (0.0, 0.1)]
    pairs = [(p, n) for lp, p in rows if lp == 1.0 for ln, n in rows if ln == 0.0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in pairs) / len(pairs)
    df = spark.createDataFrame(rows, "label double, score double")
    assert abs(area_under_roc(df) - want) < 1e-12
