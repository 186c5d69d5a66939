"""Approximate analytics stay within their error bounds of brute-force exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from staymetrics import jobs
from staymetrics.functions.money import money
from staymetrics.sources.tables import read_table


def _key(v):
    return ("", "") if v is None else ("x", v)


def test_companies_per_engine_within_bounds(spark, sf001):
    got = {_key(r.booking_engine): r for r in jobs.approx_companies_per_engine(spark, sf001).collect()}
    exact = (
        read_table(spark, sf001, "reservations")
        .groupBy("booking_engine")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("company_id").alias("d"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        g = got[_key(r.booking_engine)]
        assert g.n_reservations == r.n
        if r.d <= 100:
            assert g.approx_companies == r.d
        else:
            assert abs(g.approx_companies - r.d) <= 0.05 * r.d


def test_monthly_bookers_within_bounds(spark, sf001):
    got = {(r.company_id, r.month): r for r in jobs.approx_monthly_bookers(spark, sf001).collect()}
    exact = (
        read_table(spark, sf001, "reservations")
        .where(F.col("user_id").isNotNull())
        .groupBy("company_id", F.trunc("reservation_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r.company_id, r.month)]
        assert g.n_reservations == r.n
        assert g.approx_agents == r.d if r.d <= 100 else abs(g.approx_agents - r.d) <= 0.05 * r.d


def test_price_quantiles_are_values_near_their_rank(spark, sf001):
    got = {_key(r.booking_engine): r for r in jobs.approx_price_quantiles(spark, sf001).collect()}
    values = (
        read_table(spark, sf001, "reservations")
        .select("booking_engine", money(F.col("total_price_brl")).alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("booking_engine")
        .agg(F.sort_array(F.collect_list("p")).alias("v"))
        .collect()
    )
    assert len(got) == len(values)
    for r in values:
        g = got[_key(r.booking_engine)]
        n = len(r.v)
        assert g.n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(g, name)
            ranks = [i + 1 for i, x in enumerate(r.v) if x == value]
            assert ranks, (name, value)
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_companies_meet_share_thresholds(spark, sf001):
    got = {r.company_id: r.approx_count for r in jobs.approx_heavy_booking_companies(spark, sf001).collect()}
    res = read_table(spark, sf001, "reservations")
    total = res.count()
    exact = {r.company_id: r.n for r in res.groupBy("company_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for company, n in exact.items():
        if n >= 0.01 * total:
            assert company in got
        if n < 0.005 * total:
            assert company not in got
    for company, c in got.items():
        assert exact[company] <= c <= exact[company] + 0.001 * total


def test_sample_is_reproducible_subbag_within_bounds(spark, sf001):
    first = jobs.booking_sample(spark, sf001)
    rows = sorted(tuple(r) for r in first.collect())
    again = sorted(tuple(r) for r in jobs.booking_sample(spark, sf001).collect())
    assert rows == again
    res = read_table(spark, sf001, "reservations")
    assert first.columns == res.columns
    population = {}
    for r in res.collect():
        population[tuple(r)] = population.get(tuple(r), 0) + 1
    kept = {}
    for r in rows:
        kept[r] = kept.get(r, 0) + 1
    assert all(population.get(r, 0) >= c for r, c in kept.items())
    sizes = {_key(r.booking_engine): r.n for r in res.groupBy("booking_engine").agg(F.count(F.lit(1)).alias("n")).collect()}
    per_group = {}
    for r in rows:
        per_group[_key(r[8])] = per_group.get(_key(r[8]), 0) + 1
    f = 0.01
    for g, n in sizes.items():
        assert abs(per_group.get(g, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
