"""Benchmark passages against a plain search for every window in every document."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from staymetrics.llm.decontaminate import benchmark_hits, hit_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, width):
    own, found, hit = words(text), set(), set()
    for item, other in items:
        w = words(other)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            run = w[i : i + width]
            for k in range(len(own) - len(run) + 1):
                if own[k : k + len(run)] == run:
                    found.add(str(item))
                    hit.update(range(k, k + len(run)))
    return len(own), sorted(found), sorted(hit)


def test_against_plain_search(spark):
    rng = random.Random(5)
    pick = lambda n: "".join(rng.choice(["Ab", "ab", "c", "é", "É", "7"]) + rng.choice([" ", ", ", "\n", "-", "  "]) for _ in range(n))
    items = [(i, pick(rng.choice([0, 1, 2, 3, 5, 8]))) for i in range(12)] + [(50, None), (3, "c c c")]
    docs = [(i, pick(rng.randrange(40))) for i in range(60)] + [(90, None), (91, ""), (92, "... ---"), (93, pick(20_000))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for block_bytes in (1 << 20, 20):
        got = df.select("doc_id", "text", benchmark_hits("text", benchmark, 4, block_bytes).alias("f")).collect()
        for row in got:
            assert (row.f.n_words, row.f["items"], row.f.words) == expected(row.text, items, 4), row.doc_id


def test_spans_point_into_the_original(spark):
    benchmark = spark.createDataFrame([(1, "The quick, brown fox!")], "item_id long, text string")
    text = "Ünder — THE  quick brown\nFOX… the quick brown fox"
    df = spark.createDataFrame([(text,), (None,)], "text string").withColumn("f", benchmark_hits("text", benchmark, 4))
    spans = [r.s for r in df.select(hit_spans("text", F.col("f.words")).alias("s")).collect()]
    # The ellipsis is no ASCII character, so it belongs to its word and the first passage differs.
    assert [text[s.start : s.stop] for s in spans[0]] == ["the quick brown fox"]
    assert spans[1] == []


def test_empty_benchmark(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    row = spark.createDataFrame([("a b",)], "text string").select(benchmark_hits("text", none).alias("f")).first()
    assert (row.f.n_words, row.f["items"], row.f.words) == (2, [], [])
