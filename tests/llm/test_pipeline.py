"""The whole pipeline over a few rows that the test builds. Insults are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n=60: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    rows = [[i, text() + (" moron" if i % 4 == 0 else ""), "en", "s", 0] for i in range(200)]
    passage, leak = text(50), text(30)
    rows[1][1] = rows[2][1] + " more"
    words = text(100).split()
    rows[9][1], rows[10][1] = " ".join(words), " ".join([*words[:30], "other", *words[31:60], "other", *words[61:]])  # 86 of 106 shingles of five words
    rows[5][1] = f"{text()} {passage} {text()}"
    rows[6][1] = f"{text()} {passage} {text()}"
    rows[7][1] = f"{text()} {leak} {text()}"
    rows += [[300, None, None, None, None], [301, "", "en", None, 0]]
    # Columns that stages use for themselves may come with the documents too.
    own = ", ".join(f"{c} string" for c in ("n_words", "removed", "kept", "part", "docs", "others", "toxic", "component_id"))
    rows = [[*row, *"abcdefgh"] for row in rows]
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {own}").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns and docs.select("n_words", "component_id").distinct().collect() == [("a", "h")], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {i for i in range(200) if i % 4 and i not in (2, 7, 10)} | {300, 301}
    assert passage in kept[5] and passage not in kept[6]
    ids = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(ids) == set(kept) and ids[300] == ids[301] == [] and ids[5]
