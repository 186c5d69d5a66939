"""Restoring disguised words, and scores on held-out rows. All insults and disguises are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from staymetrics.llm.deobfuscate import character_costs, plain_words
from staymetrics.llm.toxicity import fit_toxicity, toxicity_column

WORDS = "the house stands near a river and many people walk along it each morning before work or school".split()
INSULTS = ["idiot", "moron", "stupid"]


def made(rng, insult=None):
    words = [rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(rng.randrange(5, 60))]
    if insult:
        words[rng.randrange(len(words))] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(4)
    rows = [(i, made(rng, rng.choice(INSULTS) if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_disguises_are_restored(documents):
    costs = character_costs(documents)
    for shown, plain in [
        ("1d10t", "idiot"), ("i d i o t", "idiot"), ("m0r0n!", "moron"), ("idiooooot", "idiot"), ("$tupid", "stupid"),
        ("m*o*r*o*n", "moron"), ("River,", "river"), ("***", ""), ("2024", ""), ("school", "school"),
    ]:
        assert "".join(plain_words(shown, costs)) == plain, shown


def test_held_out_rows_plain_and_disguised(spark, documents):
    model = fit_toxicity(documents, documents.where("doc_id < 300"))
    score = toxicity_column("text", model, documents)
    for r in documents.where("doc_id >= 300").withColumn("score", score).collect():
        assert (r.score >= 0.5) == bool(r.toxic), r.text
    rng = random.Random(9)
    rows = [(made(rng, w),) for w in ["1d10t", "s t u p i d", "M0R0N", "$tupid,", "idiooooot"]]
    assert all(r.score > 0.5 for r in spark.createDataFrame(rows, "text string").withColumn("score", score).collect())


def test_rare_insults_add_up(spark):
    rng = random.Random(12)
    insults = [a + b for a in ("bru", "gro", "tra") for b in ("zzak", "ffel", "mpit", "llon")]
    rows = []
    for i in range(800):
        words = made(rng).split()
        rows.append((i, " ".join([*words, *rng.sample(insults, 2)] if i % 48 == 0 else [*words, "moron"] if i % 8 == 0 else words), int(i % 8 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    # Each of the twelve words is in about three toxic texts.
    score = toxicity_column("text", fit_toxicity(df, df), df)
    held_out = [(f"{made(rng)} {a} {made(rng)} {b}", 1) for a, b in zip(insults[::2], insults[1::2], strict=True)] + [(made(rng), 0) for _ in range(50)]
    got = spark.createDataFrame(held_out, "text string, toxic int").withColumn("score", score).collect()
    assert sum(r.score >= 0.5 for r in got if r.toxic) >= 5
    assert not any(r.score >= 0.5 for r in got if not r.toxic)


def test_null_empty_and_no_labels(spark, documents):
    model = fit_toxicity(documents, documents.where("doc_id is null"))
    df = spark.createDataFrame([(None,), ("",), (" ",), ("idiot",), ("a " * 200_000,)], "text string")
    scores = [r.score for r in df.withColumn("score", toxicity_column("text", model, documents)).collect()]
    assert all(0 <= s < 0.5 for s in scores)
    empty = documents.limit(0)
    assert empty.withColumn("score", toxicity_column("text", fit_toxicity(empty, empty), empty)).select(F.max("score")).first()[0] is None
