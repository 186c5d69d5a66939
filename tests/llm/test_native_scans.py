"""Fingerprints and licence notices against plain Python, and that no Python runs in their plans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from staymetrics.llm.fingerprint import containment, edited_fingerprints, likeness, merged, with_fingerprint
from staymetrics.llm.license_scan import NOTICES, default_templates, license_notices


def words(rng, n, of=3000):
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


def test_each_text_is_edited_with_the_next(spark):
    rng = random.Random(1)
    rows = [(i * 5 % 307, rng.choice(["é", ""]) + words(rng, rng.randrange(1, 60))) for i in range(300)] + [(900, None), (901, ""), (-5, "a b")]
    got = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    order = sorted(rows, reverse=True)
    for (doc, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        text = text or ""
        k = len(text) // 3
        assert got[doc].edited == text[: len(text) - k] + (following or "")[:k]


@pytest.mark.parametrize("count", [0, 1, 2])
def test_few_rows(spark, count):
    df = spark.createDataFrame([(i, "abc def") for i in range(count)], "doc_id long, text string")
    rows = edited_fingerprints(df.withColumn("edited", F.lit(1))).collect()
    assert [r.edited for r in rows] == ["abc dab"] * count


def test_estimates_follow_the_truth_and_merge(spark):
    rng = random.Random(3)
    a, b, c = (words(rng, n, 10**6) for n in (4000, 4000, 400))
    df = spark.createDataFrame([(a, f"{a} {b}", b, "x  y", "x\ty")], "a string, ab string, b string, s string, t string")
    for name in df.columns:
        df = with_fingerprint(df, name, f"f_{name}")
    r = df.select(
        likeness(F.col("f_a"), F.col("f_ab")).alias("half"), containment(F.col("f_a"), F.col("f_ab")).alias("whole"),
        likeness(merged(F.col("f_a"), F.col("f_b")), F.col("f_ab")).alias("merged"), likeness(F.col("f_s"), F.col("f_t")).alias("spaces"),
    ).first()
    assert abs(r.half - 0.5) < 0.06 and r.whole == 1 and r.merged > 0.98 and r.spaces == 1


def test_notices_are_found_where_they_stand(spark):
    rng = random.Random(5)
    rows, want = [], set()
    for i in range(300):
        text, lines = words(rng, rng.randrange(400)), []
        if i % 3 == 0:
            _, name, notice = NOTICES[i // 3 % len(NOTICES)]
            text = f"{text}\n{notice.upper() if i % 2 else notice} 2.0. {words(rng, rng.randrange(90))}"
            want.add((i, name))
        rows.append((i, text))
    df = spark.createDataFrame([*rows, (400, None), (401, ""), (402, "License")], "doc_id long, text string").withColumn("license", F.lit("x"))
    got = {(r.doc_id, r.license) for r in license_notices(df, default_templates(spark)).collect()}
    assert got == want
    assert license_notices(df.limit(0), default_templates(spark)).count() == 0


def test_no_python_in_the_plans(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    for result in (edited_fingerprints(df), license_notices(df, default_templates(spark))):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan
