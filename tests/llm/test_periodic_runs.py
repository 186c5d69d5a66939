"""Runs against a search of every start and period."""

from __future__ import annotations

import random

from staymetrics.llm.periodic_runs import periodic_runs


def expected(words):
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def check(spark, texts):
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.found for r in df.select("doc_id", periodic_runs("text").alias("found")).collect()}
    for doc, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = expected(words)
        assert list(map(tuple, got[doc].runs)) == runs, doc
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert got[doc].text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert got[doc].n_words == len(words)


def test_random_repetitions(spark):
    rng = random.Random(4)
    texts = []
    for i in range(300):
        words = []
        while len(words) < rng.choice([5, 40, 200]):
            part = [rng.choice("ab" if i % 3 else "abcdefgh") for _ in range(rng.randrange(1, 12))]
            words += part * rng.choice([1, 1, 1, 2, 4, 5, 9]) + part[: rng.randrange(len(part) + 1)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    check(spark, texts)


def test_nested_long_and_odd_texts(spark):
    inner = "a a a a a a a b"
    morse = [bin(i).count("1") % 2 for i in range(1 << 13)]  # never repeats a stretch three times
    check(
        spark,
        [None, "", " \n", "a", "a a a a a", "a a a a a a", "ab " * 8, "a b " * 3, "a b " * 4, " ".join([inner] * 6), "é \u00a0 " * 9, " ".join("xy"[m] for m in morse)]
        + ["same text again and again " * 7] * 20,
    )


def test_very_long_texts(spark):
    one = spark.createDataFrame([(1, "w " * 300_000), (2, " ".join(f"w{i % 70_000}" for i in range(300_000)))], "doc_id long, text string")
    got = {r.doc_id: r.found for r in one.select("doc_id", periodic_runs("text").alias("found")).collect()}
    assert [tuple(r) for r in got[1].runs] == [(0, 300_000, 1)] and got[1].text == "w"
    assert [tuple(r) for r in got[2].runs] == [(0, 300_000, 70_000)]


def test_no_rows(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs("text")).count() == 0
