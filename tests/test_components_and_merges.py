"""Company clusters equal a union-find over the same links; merges equal the last row per key."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from staymetrics import jobs
from staymetrics.operators.components import connected_components
from staymetrics.publish.parts import merge_rows, read_merged
from staymetrics.publish.tables import read_published
from staymetrics.session import checkpoint_root
from staymetrics.sources.tables import read_table, table_path
from staymetrics.streaming import jobs as streaming_jobs
from staymetrics.streaming import merges


def _union_find_clusters(root):
    companies = pd.read_parquet(table_path(root, "companies"))["company_id"].tolist()
    known = set(companies)
    parent = {c: c for c in companies}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(ids):
        ids = [i for i in ids if i in known]
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)

    def elements(text, strings_only):
        try:
            doc = json.loads(text)
        except (TypeError, ValueError):
            return []
        if not isinstance(doc, list):
            return []
        out = []
        for e in doc:
            if isinstance(e, str):
                out.append(e)
            elif not strings_only and isinstance(e, (int, float)) and not isinstance(e, bool):
                out.append(json.dumps(e))
        return out

    for text in pd.read_parquet(table_path(root, "flow_orgs"))["ids_external_partner"]:
        link(elements(text, strings_only=False))
    wallets = pd.read_parquet(table_path(root, "wallets"))
    for text in wallets.drop_duplicates("id_account")["account_external_ids"]:
        link(elements(text, strings_only=True))
    clusters = {}
    for c in companies:
        clusters.setdefault(find(c), []).append(c)
    return {c: (min(members), len(members)) for members in clusters.values() for c in members}


def test_components_match_union_find(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        got = {r.company_id: (r.component_id, r.component_size) for r in jobs.company_link_components(spark, root).collect()}
        assert got == _union_find_clusters(root)


def test_components_of_long_chain_and_star(spark):
    # Made-up graph: a 60-link chain whose ids are scrambled, a star of 40 members sharing one
    # group, an isolated node and a member that is not a node.
    order = [f"n{(i * 37) % 61:02d}" for i in range(61)]
    chain = [(f"c{i}", a) for i, pair in enumerate(zip(order, order[1:])) for a in pair]
    star = [("hub", f"s{i:02d}") for i in range(40)]
    memberships = chain + star + [("hub", "ghost")]
    node_ids = sorted(set(order) | {f"s{i:02d}" for i in range(40)} | {"lone"})
    nodes = spark.createDataFrame([(n,) for n in node_ids], "node string")
    groups = spark.createDataFrame(memberships, "group string, node string")
    checkpoint_root(spark)
    got = {r.node: r.component for r in connected_components(nodes, groups).collect()}
    assert got == {**{n: "n00" for n in order}, **{f"s{i:02d}": "s00" for i in range(40)}, "lone": "lone"}


def _last_per_key(pdf, keys):
    return pdf.drop_duplicates(keys, keep="last")


def _split(spark, root, name, out, parts):
    df = read_table(spark, root, name).withColumn("_pos", F.monotonically_increasing_id())
    staging = os.path.join(out, "staging")
    df.repartitionByRange(parts, "_pos").sortWithinPartitions("_pos").drop("_pos").write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return [os.path.join(staging, f) for f in files]


def test_indicator_upsert_keeps_last_row_per_key_across_batches(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="merge-src-")
    files = _split(spark, root, "daily_indicators", out, 3)
    table_dir = os.path.join(out, "daily_indicators.parquet")
    os.makedirs(table_dir)
    for i, f in enumerate(files):
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(table_dir, f"part-{i:05d}.parquet"))
    merges.indicator_upsert_merge(spark, out)
    os.link(files[2], os.path.join(table_dir, "part-00002.parquet"))
    got = merges.indicator_upsert_merge(spark, out).toPandas()
    whole = pd.read_parquet(table_path(root, "daily_indicators"))
    want = _last_per_key(whole, ["company_id", "grouped_date"])
    key = ["company_id", "grouped_date"]
    merged = got.merge(want, on=key, how="outer", suffixes=("", "_want"), indicator=True)
    assert (merged["_merge"] == "both").all()
    for c in [c for c in whole.columns if c not in key]:
        assert merged[c].fillna(-999).astype("int64").equals(merged[c + "_want"].fillna(-999).astype("int64")), c


def _batch(spark, rows):
    return spark.createDataFrame(rows, "k string, v long, at long")


def _merged(spark, root):
    return sorted(map(tuple, read_merged(spark, root, "t", _batch(spark, []).drop("at").schema).collect()), key=str)


def test_order_of_arrival_decides_however_rows_are_split(spark):
    rows = [("a", 1, 1), ("b", 2, 2), (None, 3, 3), ("a", 4, 4), (None, 5, 5), ("c", 6, 6)]
    want = [("a", 4), ("b", 2), ("c", 6), (None, 5)]
    for split in ([rows], [rows[:3], rows[3:]], [rows[3:], rows[:3]], [rows[4:], rows[:2], rows[2:4], rows[:2]]):
        root = tempfile.mkdtemp(prefix="parts-")
        for batch in split:
            merge_rows(_batch(spark, batch), "t", root, ["k"], ["at"])
        assert _merged(spark, root) == sorted(want, key=str)
    merge_rows(_batch(spark, []), "t", root, ["k"], ["at"])
    assert _merged(spark, root) == sorted(want, key=str)


def test_a_merge_leaves_files_of_other_parts_in_place(spark):
    root = tempfile.mkdtemp(prefix="parts-")
    merge_rows(_batch(spark, [(f"k{i}", i, i) for i in range(200)]), "t", root, ["k"], ["at"])
    before = dict(read_published(spark, root, "t").collect())
    merge_rows(_batch(spark, [("k7", -1, 1000)]), "t", root, ["k"], ["at"])
    after = dict(read_published(spark, root, "t").collect())
    assert sum(before[part] != after[part] for part in before) == 1
    assert dict(_merged(spark, root))["k7"] == -1 and len(_merged(spark, root)) == 200


def test_a_new_publish_folder_gets_the_whole_table(spark, data_dir):
    root, setting = os.path.join(data_dir, "sf0.001"), "spark.staymetrics.publish.root"
    usual, want = spark.conf.get(setting), read_table(spark, root, "reservations").select("id").distinct().count()
    try:
        for _ in range(2):
            spark.conf.set(setting, tempfile.mkdtemp(prefix="publish-"))
            assert merges.reservation_merge_snapshot(spark, root).count() == want
            assert streaming_jobs.streaming_hourly_bookings(spark, root).count() > 0
    finally:
        spark.conf.set(setting, usual)
