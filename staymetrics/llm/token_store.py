"""Encode documents to token ids and keep them in files that give direct access to any id.

Ids are stored as directly addressable codes: the low byte of every id lies in level 0, the next
byte of those that need one in level 1, and so on. A continuation bitmap per level marks the ids
that go on, and a rank directory counts the marks before every 512th bit, so the bytes of one id
are found by one lookup per level without decoding its neighbours.

The files are a Parquet dataset of blocks. Each holds consecutive documents in ascending ``doc_id``
order, at most ``BLOCK_IDS`` ids unless one document is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymetrics.llm.words import text_blocks

BLOCK_IDS = 1 << 20
_RANK_BITS = 512
_BLOCK = (
    "part int, block int, n_ids long, docs array<long>, lengths array<int>, "
    "levels array<binary>, bitmaps array<binary>, ranks array<binary>"
)


class Codes:
    """Directly addressable codes of a list of ids."""

    def __init__(self, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]):
        self.levels, self.bitmaps, self.ranks = levels, bitmaps, ranks

    @classmethod
    def of(cls, ids: np.ndarray) -> Codes:
        levels, bitmaps, ranks, rest = [], [], [], ids.astype(np.uint32)
        while len(rest):
            levels.append(rest.astype(np.uint8).tobytes())
            rest = rest >> np.uint32(8)
            more = rest > 0
            bitmaps.append(np.packbits(more).tobytes())
            ones = np.add.reduceat(more, np.arange(0, len(more), _RANK_BITS), dtype=np.uint32)
            ranks.append((np.cumsum(ones, dtype=np.uint32) - ones).tobytes())
            rest = rest[more]
        return cls(levels, bitmaps, ranks)

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, (codes, bitmap, ranks) in enumerate(zip(self.levels, self.bitmaps, self.ranks, strict=True)):
            value |= codes[i] << 8 * level
            if not bitmap[i >> 3] >> (7 - i % 8) & 1:
                break
            group = i // _RANK_BITS
            before = int.from_bytes(bitmap[group * _RANK_BITS // 8 : i // 8 + 1], "big") >> (8 - i % 8)
            i = int.from_bytes(ranks[4 * group : 4 * group + 4], "little") + before.bit_count()
        return value

    def all(self) -> np.ndarray:
        values = np.zeros(0, np.uint32)
        for codes, bitmap in zip(reversed(self.levels), reversed(self.bitmaps), strict=True):
            level = np.frombuffer(codes, np.uint8).astype(np.uint32)
            level[np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(level)).view(bool)] |= values << np.uint32(8)
            values = level
        return values


class WordEncoder:
    """Ids of whole texts for a tokenizer that lower-cases and never joins text across white space.

    Each distinct stretch between white space goes through the tokenizer once and is then looked
    up; ``max_words`` bounds the memory of the lookup, which starts afresh when it is full.
    """

    def __init__(self, tokenizer: str, max_words: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [token.content for token in special.values()]
        self.mark_id, self.mark = next((i, token.content) for i, token in special.items())
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words many at a time, held apart by a special token."""
        ids = []
        for start in range(0, len(words), 1000):
            ids += self.tokenizer.encode(self.mark.join(words[start : start + 1000]) + self.mark, add_special_tokens=False).ids
        found = np.array(ids, np.uint32)
        marks = np.flatnonzero(found == self.mark_id)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + marks - np.arange(len(marks))])
        self.ids = np.concatenate([self.ids, np.delete(found, marks)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has; null counts as empty."""
        texts = texts.fill_null("")
        if any(pc.any(pc.match_substring(texts, token)).as_py() for token in self.special):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.fromiter(map(len, found), np.int64, len(found))
        # Fewer distinct words: letters and the punctuation after them are always encoded apart.
        texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([!-&(-/:-@\[-`{-~])", r"\1 \2")
        fields = pc.ascii_split_whitespace(texts)
        per_text = pc.list_value_length(fields).to_numpy()
        words = fields.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > self.max_words:
            self._forget()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        chosen = place[words.indices.to_numpy()]
        starts = self.ends[chosen]
        lengths = self.ends[chosen + 1] - starts
        total = np.concatenate([[0], np.cumsum(lengths)])
        # A block and the words learnt have far fewer than 2**31 ids; short numbers are moved faster.
        at = np.repeat((starts - total[:-1]).astype(np.int32), lengths)
        at += np.arange(total[-1], dtype=np.int32)
        ids = self.ids.take(at)
        return ids, np.diff(total[np.concatenate([[0], np.cumsum(per_text)])])


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python process, which keeps the words of one task for the next."""
    return WordEncoder(tokenizer)


def _pack(tokenizer: str, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer), TaskContext.get().partitionId()
        number, docs, lengths, waiting = 0, [], [], []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(waiting)
            codes = Codes.of(ids)
            row = [part, number, len(ids), np.concatenate(docs).tolist(), np.concatenate(lengths), codes.levels, codes.bitmaps, codes.ranks]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), *[pa.list_(pa.binary())] * 3]
            names = ["part", "block", "n_ids", "docs", "lengths", "levels", "bitmaps", "ranks"]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        # Larger blocks repeat fewer words.
        for rows in text_blocks(batches, limit=8 << 20):
            ids, counts = encoder.encode(rows["text"])
            ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
            if waiting and sum(map(len, waiting)) + len(ids) > BLOCK_IDS:
                yield block()
                number, docs, lengths, waiting = number + 1, [], [], []
            docs.append(np.array(rows["doc_id"].to_pylist(), object))
            lengths.append(counts + 1)
            waiting.append(ids)
        if waiting:
            yield block()

    return pack


def write_token_ids(documents: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode ``documents`` in ascending ``doc_id`` order, add ``end_id`` to each, and write ``path``.

    The tokenizer must drop white space. A null or empty text holds the end id alone. Rows that
    repeat a ``doc_id`` stand side by side; rows without one come first. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_pack(tokenizer, end_id), _BLOCK).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks under ``path`` with ``start``, the number of ids in all blocks before."""
    blocks = spark.read.schema(_BLOCK).parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    # One row per partition of the writer: small enough to number in one task.
    earlier = totals.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    places = blocks.select("part", "block", within.alias("within")).join(earlier, "part")
    places = places.select("part", "block", (F.col("before") + F.col("within")).alias("start"))
    return blocks.join(F.broadcast(places), ["part", "block"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = Codes(row["levels"], row["bitmaps"], row["ranks"]).all().astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            parts = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
            columns = [pa.array(row["docs"], pa.int64()), pa.array(starts + row["start"]), pa.array(ends - starts, pa.int64())]
            yield pa.record_batch([*columns, pa.array(parts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every stored document; ``ids`` are little-endian
    unsigned 32-bit integers and ``start`` counts the ids of all documents before."""
    blocks = read_blocks(spark, path).select("docs", "lengths", "levels", "bitmaps", "ranks", "start")
    return blocks.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def token_at(spark: SparkSession, path: str, position: int) -> int | None:
    """The id at ``position`` in the whole store, or None beyond its end."""
    row = read_blocks(spark, path).where(F.lit(position).between(F.col("start"), F.col("start") + F.col("n_ids") - 1)).first()
    return Codes(row.levels, row.bitmaps, row.ranks)[position - row.start] if row else None
