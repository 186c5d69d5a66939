"""Passage removal against a plain search over all pairs of documents."""

from __future__ import annotations

import random

from staymetrics.llm.substring_dedup import cut_repeated_passages


def expected(rows, width):
    """Removed word positions by doc, judged on the input."""
    words = {d: (t or "").split() for d, t in rows}
    out = {}
    for d, own in words.items():
        earlier = {tuple(w[i : i + width]) for e, w in words.items() if e < d for i in range(len(w) - width + 1)}
        hit = {i + k for i in range(len(own) - width + 1) if tuple(own[i : i + width]) in earlier for k in range(width)}
        out[d] = hit
    return out


def check(spark, rows, width):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in cut_repeated_passages(df, width).collect()}
    want = expected(rows, width)
    assert set(got) == set(want)
    for doc, text in rows:
        words = (text or "").split()
        gone = {i for s in got[doc].removed for i in range(s.first, s.last + 1)}
        assert gone == want[doc], doc
        assert got[doc].n_words == len(words)
        assert got[doc].n_removed == len(gone)
        assert (got[doc].text or "").split() == [w for i, w in enumerate(words) if i not in gone]


def test_random_texts(spark):
    rng = random.Random(3)
    shared = [[rng.choice("abcde") + str(rng.randrange(9)) for _ in range(rng.randrange(2, 12))] for _ in range(6)]
    rows = []
    for d in range(80):
        parts = [rng.choice(shared) if rng.random() < 0.6 else [f"w{rng.randrange(10**6)}"] for _ in range(rng.randrange(9))]
        rows.append((d * 3, rng.choice(["  ", "\n", " "]).join(w for p in parts for w in p)))
    check(spark, rows, 4)


def test_every_row_is_a_copy(spark):
    text = " ".join(f"word{i}" for i in range(40))
    check(spark, [(i, text) for i in range(50)], 13)


def test_empty_null_and_long_texts(spark):
    long_text = " ".join(str(i % 5000) for i in range(60_000))
    check(spark, [(1, None), (2, ""), (3, "a b"), (4, "é " * 12), (5, "é " * 13), (6, "x é " + "é " * 13), (7, long_text), (8, long_text)], 13)


def test_rows_without_an_id_are_kept_whole(spark):
    text = " ".join("abcdefghijklmnop")
    df = spark.createDataFrame([(None, text, 1), (3, text, 2), (3, text, 3), (5, text, 4)], "doc_id long, text string, n_words long")
    got = sorted((r.doc_id or 0, r.n_removed) for r in cut_repeated_passages(df).collect())
    assert got == [(0, 0), (3, 0), (3, 0), (5, 16)]


def test_no_rows(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
