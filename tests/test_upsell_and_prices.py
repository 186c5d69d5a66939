"""Product offers against a comparison of all companies, and medians and price texts by hand."""

from __future__ import annotations

import random
import statistics

import pytest

from staymetrics import jobs
from staymetrics.operators.medians import grouped_median
from staymetrics.plans.prices import price
from staymetrics.plans.upsell import PRODUCTS, product_upsell_list


@pytest.mark.parametrize("seed", [1, 2])
def test_offers_follow_the_peers(spark, seed):
    rng = random.Random(seed)
    owned = {f"c{i}": {p for p in PRODUCTS if rng.random() < 0.4} for i in range(60)} | {"none": set(), "all": set(PRODUCTS)}
    companies = spark.createDataFrame([(c, None) for c in owned] + [("off", '{"disabled": true}')], "company_id string, json string")
    rows = [(c, p) for c, ps in owned.items() for p in ps] * 2 + [("off", PRODUCTS[0]), ("unknown", PRODUCTS[0]), (None, PRODUCTS[0])]
    want = []
    for company, products in owned.items():
        peers = [ps for ps in owned.values() if ps >= products]
        adopters = {p: sum(p in ps for ps in peers) for p in PRODUCTS if p not in products}
        want += [(company, p, len(peers), n, n / len(peers), 1 + sum(m > n for m in adopters.values())) for p, n in adopters.items()]
    got = product_upsell_list(companies, spark.createDataFrame(rows, "company_id string, product string"))
    assert got.columns == ["company_id", "product", "n_peers", "n_adopters", "share", "offer_rank"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_medians(spark):
    rng = random.Random(3)
    groups = {"even": 400, "odd": 301, "one": 1, "two": 2}
    rows = [(k, rng.choice([5.25, -1.0, 0.0, rng.gauss(5, 0.001), rng.gauss(0, 1e6)])) for k, n in groups.items() for _ in range(n)]
    df = spark.createDataFrame([*rows, (None, 1.0), ("one", None)], "k string, v double")
    got = {r.k: r.median for r in grouped_median(df, ["k"], "v").collect()}
    assert got == pytest.approx({k: statistics.median(v for key, v in rows if key == k) for k in groups}, rel=1e-12)


def test_price_texts(spark):
    texts = {"1.234,50": 1234.5, "-12,5": -12.5, "1234,5": 1234.5, "1e2": 100.0, "1234.5": 1234.5, "12.34,5": None, "1.234.567,0": 1234567.0, "": None, ",5": None, "1,5\n": None, "+1,5": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", price("t").alias("p")).collect()
    assert {r.t: r.p for r in got} == texts


def test_every_company_of_the_tables_has_its_offers(spark, odd_dir):
    rows = jobs.product_upsell_list(spark, odd_dir).collect()
    assert rows and len({(r.company_id, r["product"]) for r in rows}) == len(rows)
