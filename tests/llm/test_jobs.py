"""What the corpus jobs return, digests included, against plain calculations over the given tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
from tokenizers import Tokenizer

from staymetrics.llm import jobs
from staymetrics.sources.tables import table_path
from tests.llm.test_periodic_runs import expected as expected_runs
from tests.llm.test_personal_data import plain_rules


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def texts(spark, root):
    rows = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text").collect()
    return sorted((r.doc_id, r.text or "") for r in rows)


def compare(df, columns, want):
    assert df.columns == columns
    assert sorted(map(tuple, df.collect())) == sorted(want)


def test_tokens_and_decoded_text(spark, root, texts):
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens.no_truncation()
    tokens.no_padding()
    want = []
    for doc, text in texts:
        ids = tokens.encode(text, add_special_tokens=False).ids
        want.append((doc, len(ids), sha(",".join(map(str, ids))), sha(tokens.decode(ids, skip_special_tokens=False))))
    compare(jobs.encode_and_decode(spark, root), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], want)


def test_token_files(spark, root, texts):
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens.no_truncation()
    tokens.no_padding()
    want, start = [], 0
    for doc, text in texts:
        ids = [*tokens.encode(text, add_special_tokens=False).ids, 1]
        want.append((doc, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    compare(jobs.token_files(spark, root), ["doc_id", "start", "n_tokens", "ids_crc32"], want)


def test_repeated_passages(spark, root, texts):
    earlier, want = set(), []
    for doc, text in texts:
        words = [w.decode() for w in text.encode().split()]
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {i + k for i, window in enumerate(windows) if window in earlier for k in range(13)}
        earlier.update(windows)
        want.append((doc, len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    compare(jobs.repeated_passages(spark, root), ["doc_id", "n_words", "n_removed", "kept_sha256"], want)


def test_benchmark_passages(spark, root, texts):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    items = {}
    for r in spark.read.parquet(table_path(root, "benchmark")).collect():
        words = split(r.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            items.setdefault(tuple(words[i : i + 10]), set()).add(str(r.item_id))
    sizes, want = sorted({len(w) for w in items}), []
    for doc, text in texts:
        words, hit, found = split(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                own = items.get(tuple(words[i : i + n]))
                if own:
                    found |= own
                    hit.update(range(i, i + n))
        want.append((doc, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    compare(jobs.benchmark_passages(spark, root), ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"], want)


def test_fingerprints_of_edited_texts(spark, root, texts):
    got = {r.doc_id: r for r in jobs.fingerprints(spark, root).collect()}
    assert len(got) == len(texts)
    for i, (doc, text) in enumerate(texts):
        following = texts[i - 1][1]  # descending ids, the first after the last
        n = len(text) // 3
        edited = text[: len(text) - n] + following[:n]
        row = got[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(edited)), doc
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        assert edited != text or row.fingerprint == row.edited_fingerprint


def test_personal_data(spark, root, texts):
    kinds, want = ("email", "ip", "card", "phone"), []
    for doc, text in texts:
        found = plain_rules(text)
        spans = [f"{kinds[k]}:{a}:{b}" for a, k, b in found]
        want.append((doc, *(sum(k == i for _, k, _ in found) for i in range(4)), sha(",".join(spans))))
    df = jobs.personal_data_spans(spark, root)
    compare(df.drop("spans"), ["doc_id", *(f"n_{k}" for k in kinds), "base_sha256"], want)
    assert all(len(r.spans.split(",")) >= r.n_email + r.n_ip + r.n_card + r.n_phone for r in df.collect())


def test_repeated_stretches(spark):
    texts = ["a b " * 9 + "c " * 7, "", None, "x " * 6 + "y " * 6]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = []
    for doc, text in enumerate(texts):
        words = (text or "").split()
        runs = expected_runs(words)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        listed = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        want.append((doc, len(runs), start, length, period, 1000 * length // period if runs else None, sha(listed), sha(left)))
    columns = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    got = jobs.repeated_stretches(df)
    assert got.columns == columns and sorted(map(tuple, got.collect())) == want
