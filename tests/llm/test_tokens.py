"""Token ids against the tokenizer library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staymetrics.llm.chunk_bpe import decode_column, encode_column
from staymetrics.llm.token_store import Codes, read_documents, shared_encoder, token_at, write_token_ids

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PARTS = [" ", "  ", "a", "'s", "é", "\n", "日本", "12", "<|endoftext|>", "<|", ".", "\xa0", "!!", " the", " X", "́", "ÉA", "\x1c", "Σ", "don't"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(3000))) for _ in range(60)]
    shared = " ".join(f"word{i}" for i in range(2000))
    return [*made, made[0], made[1], shared, "x" + shared, shared + shared, "", None, " ", "z" * 50_000]


def test_chunked_ids_equal_those_of_whole_texts(spark, texts):
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = df.withColumn("ids", encode_column("text", ranks)).withColumn("back", decode_column("ids", ranks)).collect()
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_stored_ids_come_back_in_order(spark, texts, tmp_path):
    file = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    df = spark.createDataFrame([(len(texts) - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    write_token_ids(df.withColumn("n_ids", F.lit(1)), file, 1, str(tmp_path / "ids"))
    rows = {r.doc_id: r for r in read_documents(spark, str(tmp_path / "ids")).collect()}
    start, everything = 0, []
    for doc in range(1, len(texts) + 1):
        want = [*library.encode(texts[len(texts) - doc] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(rows[doc].ids, "<u4").tolist() == want
        assert (rows[doc].start, rows[doc].n_tokens) == (start, len(want))
        start += len(want)
        everything += want
    for place in (0, 1, start // 3, start - 1):
        assert token_at(spark, str(tmp_path / "ids"), place) == everything[place]
    assert token_at(spark, str(tmp_path / "ids"), start) is None


def test_an_empty_table_gives_an_empty_store(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    write_token_ids(empty, os.path.join(FOLDER, "word_bpe_49k.json"), 1, str(tmp_path / "ids"))
    assert read_documents(spark, str(tmp_path / "ids")).count() == 0


def test_any_code_is_found_without_its_neighbours():
    rng = np.random.default_rng(4)
    ids = rng.integers(0, 2 ** rng.integers(1, 32, 4000)).astype(np.uint32)
    codes = Codes.of(ids)
    assert codes.all().tolist() == ids.tolist()
    assert [codes[i] for i in range(len(ids))] == ids.tolist()


def test_words_of_one_task_are_known_to_the_next():
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as f:
        tokenizer = f.read()
    first = shared_encoder(tokenizer)
    ids, _ = first.encode(pa.array(["some words", None]))
    known = len(first.known)
    again, _ = shared_encoder(tokenizer).encode(pa.array(["words some"]))
    assert sorted(again) == sorted(ids) and len(shared_encoder(tokenizer).known) == known
