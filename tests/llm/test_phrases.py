"""Phrase scores against plain counting."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staymetrics.llm import phrases as P


def expected(rows, support, top):
    found, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        found[lang][tuple(words[i : i + k])] += 1
    out = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        rows = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def frequent_phrases(rows, support):
    found = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.lower()):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update((lang or "", *words[i : i + k]) for k in range(2, 6) for i in range(len(words) - k + 1))
    return [p for p, a in found.items() if a >= support]


def made_up(seed, count):
    rng = random.Random(seed)
    usual = [" ".join(rng.choice("abcdefgh") + rng.choice("xyzé") for _ in range(rng.randrange(2, 8))) for _ in range(12)]
    rows = []
    for _ in range(count):
        parts = [rng.choice(usual) if rng.random() < 0.5 else rng.choice("ABCDEFGHÉ") + str(rng.randrange(30)) for _ in range(rng.randrange(12))]
        rows.append((rng.choice(["en", "en", "en", "fr", "", None, "und"]), "".join(p + rng.choice([" ", " ", " \t", ". ", "\n", ",", " "]) for p in parts)))
    return rows


def check(spark, rows, support, top=40):
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    assert sorted(map(tuple, P.phrase_scores(df, support, top).collect())) == expected(rows, support, top)


def test_random_texts(spark):
    rows = made_up(1, 400)
    check(spark, rows, 9)
    check(spark, rows, 2, 100_000)


def test_a_corpus_too_large_to_rule_anything_out(spark, monkeypatch):
    monkeypatch.setattr(P, "_SHARD_BYTES", 600)  # as if each shard were a small part of the corpus
    check(spark, made_up(2, 300), 5)


def test_each_phrase_is_spelled_by_one_shard(spark, monkeypatch):
    rows = made_up(3, 400)
    df = spark.createDataFrame(rows, "lang string, text string").repartition(5).checkpoint()
    spelled, spell = spark.sparkContext.accumulator(0), P._spell

    def counting(*args):
        def count(batches):
            for batch in spell(*args)(batches):
                spelled.add(len(batch))
                yield batch

        return count

    monkeypatch.setattr(P, "_spell", counting)
    assert sorted(map(tuple, P.phrase_scores(df, 9, 40).collect())) == expected(rows, 9, 40)
    found = {tuple(r) for r in P.phrase_scores(df, 9, None).select("lang", "phrase").collect()}
    assert len(found) <= spelled.value / 2 < 2 * len(frequent_phrases(rows, 9))


def test_texts_that_come_in_other_blocks_each_time(spark):
    rows = made_up(4, 400)
    anywhere = F.udf(lambda: random.SystemRandom().randrange(1 << 30), "int").asNondeterministic()
    df = spark.createDataFrame(rows, "lang string, text string").withColumn("at", anywhere()).repartition(8, "at")
    assert sorted(map(tuple, P.phrase_scores(df, 9, 40).collect())) == expected(rows, 9, 40)


@pytest.mark.parametrize(("step", "most"), [("mine", 11), ("deal", 10), ("spell", 2), ("add", 40)])
def test_steps_hold_few_arrays_of_a_shard_at_once(step, most):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(9000)}" for _ in range(500)) for _ in range(3000)]  # made up
    batch = pa.record_batch([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    table = SimpleNamespace(value=np.zeros(1 << 24, np.uint8))
    steps = {"mine": P._mine({"en": 30_000_000}, 100, 50), "deal": P._deal(table, 50), "spell": P._spell(table, False), "add": P._add(100)}
    given = list(P._deal(None, 1)(iter([batch]))) if step == "add" else [batch]
    tracemalloc.start()
    try:
        for _ in steps[step](iter(given)):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < most * sum(map(len, texts))


def test_one_shuffle_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        check(spark, made_up(6, 200), 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_copies_and_odd_rows(spark):
    check(spark, [("en", "one two three four five six seven")] * 300 + [("en", None), (None, ""), ("fr", " .,"), ("fr", "a"), ("x", "a b " * 400)], 100)


def test_no_rows_and_nothing_frequent(spark):
    assert P.phrase_scores(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert P.phrase_scores(spark.createDataFrame([("en", "a b c")], "lang string, text string")).count() == 0
