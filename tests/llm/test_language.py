"""Language identification: the parser against a plain search, and accuracy on held-out rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from staymetrics.llm.language import fit_languages, language_column, phrases

# Invented words: each language draws from syllables of its own.
SYLLABLES = {"aa": "ka lo mi re tun", "bb": "schu brat elf ung ost", "cc": "que çon eau oir été"}


def made(rng, lang, n):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(n)).capitalize()


def test_phrase_counts_equal_a_plain_search(spark):
    rng = random.Random(1)
    rows = [(i, made(rng, lang, 40), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 4)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(labelled, documents=1, chars=2000)
    hashed = labelled.withColumn("o", F.xxhash64(F.col("doc_id").cast("string"), F.lit("order"))).orderBy("o").collect()
    text = {lang: next(r.text for r in hashed if r.lang == lang).lower() for lang in SYLLABLES}
    samples = [made(rng, lang, 9).lower() for lang in SYLLABLES] + ["ka"]
    counts, _ = phrases(samples, model)
    for sample, got in zip(samples, counts, strict=True):
        for lang, count in zip(model.languages, got, strict=True):
            need, phrase = 1, ""
            for c in sample + " ":
                if phrase + c in text[lang]:
                    phrase += c
                else:
                    need, phrase = need + 1, c if c in text[lang] else ""
            assert count == need, (sample, lang)
    # A letter that no text holds costs a phrase for each of its four digits, in every language.
    assert (phrases(["x"], model)[0] == 5).all()


def test_held_out_rows(spark):
    rng = random.Random(2)
    rows = [(i, made(rng, lang, rng.randrange(3, 600)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = df.where("doc_id >= 120").withColumn("found", language_column("text", df.where("doc_id < 120"))).collect()
    assert sum(r.found.lang == r.lang for r in got) >= 0.99 * len(got)
    assert all(0 <= r.found.score <= 1 for r in got)


def test_texts_without_letters_and_empty_training(spark):
    df = spark.createDataFrame([(1, "kalo", "aa"), (2, None, "aa"), (3, "", None), (4, "12 !", "aa"), (5, "漢 𐐀", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.f.lang for r in df.withColumn("f", language_column("text", df)).collect()}
    assert got == {1: "aa", 2: "und", 3: "und", 4: "und", 5: "aa"}
    got = df.withColumn("f", language_column("text", df.limit(0))).collect()
    assert {(r.f.lang, r.f.score) for r in got} == {("und", 0.0)}


def test_rare_letters_tell_languages_apart(spark):
    """Made-up languages that write with 300 letters each, none of them common."""
    rng = random.Random(3)
    rows = [(i, "".join(chr(first + rng.randrange(300)) for _ in range(400)), lang) for i, (lang, first) in enumerate([("xx", 0x4E00), ("yy", 0x5E00), ("zz", 0x20000)] * 20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = df.where("doc_id >= 30").withColumn("found", language_column("text", df.where("doc_id < 30"))).collect()
    assert all(r.found.lang == r.lang for r in got)


def test_pieces_come_from_the_whole_text(spark):
    """All texts open alike; only what follows is in the language."""
    rng = random.Random(4)
    rows = [(i, "the same opening words " * 20 + made(rng, lang, 900), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = df.withColumn("found", language_column(F.substring("text", 1000, 200), df)).collect()
    assert all(r.found.lang == r.lang for r in got)
