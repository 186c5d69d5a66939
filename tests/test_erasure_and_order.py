"""Erasing companies against a plain walk through the JSON, and reports whose files read in order."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from staymetrics import jobs
from staymetrics.plans.erasure import cleaned_lists
from staymetrics.publish.ordered import REPORT_ORDERS, in_order, read_in_order
from staymetrics.publish.tables import publish_root, read_published
from staymetrics.sources.tables import read_table


def blank(value, erased):
    if isinstance(value, list):
        return [blank(v, erased) for v in value]
    if isinstance(value, dict):
        return {k: blank(v, erased) for k, v in value.items()}
    return None if (value if isinstance(value, str) else json.dumps(value)) in erased else value


def test_lists_are_cleaned(spark):
    erased = {"a.b", "105", 'q"x', "é"}
    same = ['["a.bc", 1050]', '{"a.b": "c"}', "[]", "[null]", '["105 "]', '["x"']
    changed = ['["a.b", "c", 1.50]', '[ 105, "105", null ]', '{"0": "a.b", "a.b": 7}', '["q\\"x", "a"]', '[["a.b"], "c, d: [e]"]', '["\\u00e9"]', '"a.b"']
    broken = ['["a.b", "c"', "[105,,", "x105x"]
    df = spark.createDataFrame([(t,) for t in [*same, *changed, *broken, None] * 2], "list string")
    got = {r.list: r for r in cleaned_lists(df, spark.createDataFrame([(e,) for e in erased], "company_id string")).collect()}
    assert got.keys() == {*changed, *broken}
    for text in changed:
        assert json.loads(got[text].cleaned) == blank(json.loads(text), erased), text
    assert "1.50" in got[changed[0]].cleaned
    assert {t for t in got if got[t].only_nulls} == {changed[1], changed[5], changed[6]}
    assert all(got[t].cleaned is None for t in broken)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasing_test_accounts_twice(spark, data_dir, folder, tmp_path):
    root = f"{data_dir}/{folder}"
    first = {r.table_name: r for r in jobs.erase_company_data(spark, root).collect()}
    assert len(first) == 10 and first["companies"].n_removed > 0
    for name, counts in first.items():
        left = read_published(spark, publish_root(spark), f"{name}_erased")
        assert counts.n_rows == read_table(spark, root, name).count() and left.count() == counts.n_rows - counts.n_removed
        left.write.parquet(f"{tmp_path}/{name}.parquet")
    ids = [r.company_id for r in read_table(spark, root, "companies").where("company_id like '%.%'").collect()]
    lists = [r[0] or "" for r in spark.read.parquet(f"{tmp_path}/flow_orgs.parquet").select("ids_external_partner").collect()]
    assert not any(f'"{i}"' in text for i in ids for text in lists)
    again = jobs.erase_company_data(spark, str(tmp_path), ids).collect()
    assert all(r.n_removed == r.n_changed == 0 for r in again)


def test_files_read_in_order(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else float(i % 50), "same") for i in range(5000)]
    df = spark.createDataFrame(rows, "i long, v double, k string").repartition(8)
    for order, key in ((["-v"], lambda v: (v is None, -(v or 0))), (["v"], lambda v: (v is None, v or 0)), (["k"], None)):
        path = os.path.join(tmp_path, order[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        in_order(df, order).write.parquet(path)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        got = read_in_order(spark, path).orderBy("position").collect()
        assert [r.position for r in got] == list(range(1, 5001)) and {r.i for r in got} == set(range(5000))
        assert key is None or [r.v for r in got] == sorted((r[1] for r in rows), key=key)
        assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) > 1


def test_reports_are_published_in_order(spark, odd_dir):
    rows = jobs.ordered_report_files(spark, odd_dir).orderBy("position").collect()
    for name, order in REPORT_ORDERS.items():
        mine = [r for r in rows if r.report == name]
        values = [r.sort_number if r.sort_text is None else r.sort_text for r in mine]
        filled = [v for v in values if v is not None]
        assert filled and values[: len(filled)] == filled == sorted(filled, reverse=order[0].startswith("-"))
        assert [r.position for r in mine] == list(range(1, len(mine) + 1))
        assert len(mine) == read_published(spark, publish_root(spark), f"{name}_ordered").agg(F.count("*")).first()[0]
