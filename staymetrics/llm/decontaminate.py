"""Find benchmark passages in documents with one Aho-Corasick automaton.

Benchmark texts and documents are reduced to lower-case words of letters, digits and non-ASCII
characters. Every run of ``width`` benchmark words is a pattern; a text of fewer words is one
pattern as a whole. One scan over a document finds the patterns of all items, and hits are mapped
back to character positions of the original text.

The patterns are sent to every task, so they are taken in blocks of bounded size: a benchmark
larger than one block costs one more scan per block, never more memory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

WIDTH = 10
BLOCK_BYTES = 8 << 20
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
#: Bytes of letters, digits and non-ASCII characters in lower case; a space for every other.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isdecimal() and c < 128 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_FOUND = StructType(
    [StructField("n_words", LongType()), StructField("items", ArrayType(StringType())), StructField("words", ArrayType(IntegerType()))]
)
_SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("stop", IntegerType())]))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def _padded(words: list[bytes]) -> str:
    """Words between single spaces, one character a byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _patterns(rows: list, width: int) -> list[tuple[str, int, tuple[str, ...]]]:
    items = defaultdict(set)
    for item, text in rows:
        words = _words(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            run = words[i : i + width]
            items[_padded(run), len(run)].add(item)
    return [(run, n, tuple(sorted(ids))) for (run, n), ids in items.items()]


def _scan(patterns: Broadcast, text: Column) -> Column:
    @F.arrow_udf(_FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for run, n, items in patterns.value:
            automaton.add_word(run, (n, items))
        automaton.make_automaton()
        for texts in batches:
            counts, found, hit = [], [], []
            for text in texts:
                words = _words(text.as_py())
                counts.append(len(words))
                padded = _padded(words)
                hits = list(automaton.iter(padded)) if len(automaton) else []
                if not hits:
                    found.append([])
                    hit.append([])
                    continue
                # The word that ends before position p is the one after as many spaces, less one.
                spaces = np.flatnonzero(np.frombuffer(padded.encode("latin-1"), np.uint8) == 32)
                ends = np.searchsorted(spaces, [end for end, _ in hits])
                hit.append(sorted({w for end, (_, (n, _)) in zip(ends.tolist(), hits, strict=True) for w in range(end - n, end)}))
                found.append(sorted({item for _, (_, items) in hits for item in items}))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(found, pa.list_(pa.string())), pa.array(hit, pa.list_(pa.int32()))],
                ["n_words", "items", "words"],
            )

    return scan(text)


def benchmark_hits(text: Column | str, benchmark: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> Column:
    """For a text column: ``n_words``, the ``items`` found (ids as text, in text order) and the
    zero-based positions of ``words`` that lie in any occurrence.

    ``benchmark`` has ``item_id`` and ``text``. Items without words or id match nothing; a null or
    empty document has no words. Repeated items count once.
    """
    text = F.col(text) if isinstance(text, str) else text
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).dropna()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    found = []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        found.append(_scan(benchmark.sparkSession.sparkContext.broadcast(_patterns(rows, width)), text))
    if blocks == 1:
        return found[0]
    return F.struct(
        found[0]["n_words"].alias("n_words"),
        F.array_sort(reduce(F.array_union, [f["items"] for f in found])).alias("items"),
        F.array_sort(reduce(F.array_union, [f["words"] for f in found])).alias("words"),
    )


@F.arrow_udf(_SPANS)
def hit_spans(texts: pa.Array, words: pa.Array) -> pa.Array:
    """Character ranges of a text that cover runs of hit words; ``stop`` is exclusive."""
    out = []
    for text, hit in zip(texts, words, strict=True):
        spans: list[dict[str, int]] = []
        if len(hit or ()):
            places = [m.span() for m in _WORD.finditer(text.as_py())]
            before = None
            for w in hit.as_py():
                if before is not None and w == before + 1:
                    spans[-1]["stop"] = places[w][1]
                else:
                    spans.append({"start": places[w][0], "stop": places[w][1]})
                before = w
        out.append(spans)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
