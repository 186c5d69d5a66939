"""Linked groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staymetrics.llm import jaccard_join as J
from staymetrics.llm.jaccard_join import jaccard_groups


def shingles(text, width=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width=3, percent=90):
    sets = [(d, shingles(t, width)) for d, t in rows]
    label = {d: d for d, _ in rows}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for i, (d, a) in enumerate(sets):
        for e, b in sets[:i]:
            if a and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(d), root(e)))
                label[y] = x
    return {d: root(d) for d, _ in rows}


def check(spark, rows, width=3, percent=90):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = jaccard_groups(df, width, percent / 100).collect()
    assert len(got) == len(rows)
    want, sizes = expected(rows, width, percent), {d: len(shingles(t, width)) for d, t in rows}
    for r in got:
        assert r.component_id == want[r.doc_id], r
        assert r.n_shingles == sizes[r.doc_id]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_near_copies_of_every_size(spark, width, percent):
    rng = random.Random(11)
    rows = []
    for size in [1, 2, 3, 8, 10, 11, 12, 13, 14, 17, 20, 24, 31, 40, 60, 61, 90, 150, 300, 1200]:
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        for _ in range(14):
            words = list(base)
            for _ in range(rng.randrange(1 + size // 25)):
                words[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
            words = words[rng.choice([0, 0, 1]) :] + [f"y{rng.randrange(10**6)}"] * rng.choice([0, 0, 1])
            rows.append((len(rows) * 7 % 1999, " ".join(words).upper() if rng.random() < 0.2 else "  ".join(words)))
    check(spark, rows, width, percent)


def test_a_group_larger_than_one_block(spark):
    rng = random.Random(2)
    base, rows = [f"w{i}" for i in range(120)], []
    for i in range(700):
        words = list(base)
        for _ in range(rng.randrange(7)):
            words[rng.randrange(120)] = f"x{rng.randrange(40)}"
        rows.append((i, " ".join(words)))
    check(spark, rows)


def test_copies_null_and_empty(spark):
    check(spark, [(i, "one two three four") for i in range(40)] + [(50, None), (51, ""), (52, " \n"), (53, None), (54, "a"), (55, "A"), (56, "a b")])


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a b c d"), (1, "a b c d"), (2, "e f g h"), (9, "a b c d"), (9, "e f g h"), (7, "i j")]
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (2, 1), (7, 7), (9, 1), (9, 1)]


def test_a_repeated_id_keeps_the_links_of_all_its_texts(spark):
    near = [f"w{i}" for i in range(60)]
    rows = [(1, "a b c d"), (4, "a b c d"), (4, " ".join(near)), (6, " ".join([*near[:-1], "x"])), (8, "other words in here")]
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (4, 1), (4, 1), (6, 1), (8, 8)]


def test_links_passed_on_do_not_grow_with_partitions(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[:-3], *(f"x{rng.randrange(9)}" for _ in range(3))])) for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    like = J.Likeness(3, 9, 10)
    counts = []
    for parts in (2, 40):
        index = df.mapInArrow(J._index(parts, like), J.DEALT).repartitionById(parts, F.col("part") % parts)
        links = index.mapInArrow(J._meet(parts), J.DEALT).repartitionById(parts, F.col("part")).mapInArrow(J._distinct_links, J._PAIRS)
        counts.append(links.count())
    assert max(counts) <= 3 * len(rows)


def test_no_rows(spark):
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_keep_one_link_each_where_links_meet():
    node, group = np.repeat(np.arange(100, 400), 50), np.tile(np.arange(50), 300)
    batches = [pa.record_batch([pa.array(group[a : a + 700]), pa.array(node[a : a + 700])], ["group", "node"]) for a in range(0, len(node), 700)]
    (links,) = J._links_of_pairs(iter(batches))
    assert links["node"].to_pylist() == [*range(1, 50), *range(100, 400)]
    assert set(links["group"].to_pylist()) == {0}
