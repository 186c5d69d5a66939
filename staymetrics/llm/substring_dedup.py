"""Remove passages that an earlier document already holds.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. Spark deals the hashes over
partitions by value, where each learns the smallest ``doc_id`` it occurs in; a window that also
starts in a document with a smaller id is repeated. What a partition finds goes to the partitions of the
documents, one packed row for each, together with the texts. There, overlapping repeated windows merge into
maximal intervals, and the words in them are cut.

Each task first settles repeats among its own rows, so a passage shared by very many documents
sends one entry per block of rows to the partition of its hash, not one per document.

Two different windows share a 64-bit hash with a chance of (windows in the corpus) / 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from staymetrics.llm.hash_exchange import DEALT, deal_documents, deal_hashes, dealt, entries_of, partition_of_document, per_document
from staymetrics.llm.words import SPACED_WORDS, runs, text_blocks, words_of

WIDTH = 13


def _settle(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(repeated, first hash, first doc)``: which entries have a smaller document with the same
    hash, and the smallest document of each distinct hash."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    at = runs(ordered)
    if not len(at):
        return np.zeros(0, bool), hashes, docs
    smallest = np.minimum.reduceat(docs[order], at)
    repeated = np.zeros(len(docs), bool)
    repeated[order] = docs[order] > np.repeat(smallest, np.diff(np.append(at, len(ordered))))
    return repeated, ordered[at], smallest


def _deal_windows(width: int, parts: int):
    """Windows for the partition of each hash, and this task's own findings, which pass it by number ``parts`` and up."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashes, rows, _ = words_of(block["text"], SPACED_WORDS).windows(width)
            docs = block["doc_id"].to_numpy()[rows]
            repeated, distinct, smallest = _settle(docs, hashes)
            own = deal_documents(docs[repeated], hashes[repeated], parts)
            yield dealt([*((part + parts, *packed) for part, *packed in own), *deal_hashes(smallest, distinct, parts)])

    return deal


def _find_repeats(parts: int):
    """All entries of one partition of the hash space: which documents repeat which hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for batch in batches:
            settled = pc.greater_equal(batch["part"], parts)
            found = batch.filter(settled)
            yield found.set_column(0, "part", pc.subtract(found["part"], pa.scalar(parts, pa.int32())))
            more_docs, more_hashes = entries_of(batch.filter(pc.invert(settled)))
            docs.append(more_docs)
            hashes.append(more_hashes)
        all_docs, all_hashes = np.concatenate(docs), np.concatenate(hashes)
        del docs, hashes
        repeated, _, _ = _settle(all_docs, all_hashes)
        yield dealt(deal_documents(all_docs[repeated], all_hashes[repeated], parts))

    return find


def _repeats_and_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Blocks of texts with the repeated hashes of each. All packed rows come before the first text."""
    docs, hashes, found = [], [], None
    for batch in batches:
        packed = pc.is_valid(batch["docs"])
        more_docs, more_hashes = entries_of(batch.filter(packed))
        docs.append(more_docs)
        hashes.append(more_hashes)
        for block in text_blocks([batch.filter(pc.invert(packed))]):
            if found is None:
                found, counts, own = per_document(np.concatenate(docs), np.concatenate(hashes))
                ends = np.cumsum(counts)
                docs, hashes = [], []
            ids = block["doc_id"].fill_null(-1).to_numpy()
            at = np.searchsorted(found, ids)
            known = block["doc_id"].is_valid().to_numpy(zero_copy_only=False) & (at < len(found))
            known[known] = found[at[known]] == ids[known]
            yield block, [own[ends[i] - counts[i] : ends[i]] if has else own[:0] for i, has in zip(at, known, strict=True)]


def _cut(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, repeated in _repeats_and_texts(batches):
            words = words_of(block["text"], SPACED_WORDS)
            hashes, rows, begins = words.windows(width)
            of_row = np.searchsorted(rows, np.arange(len(block) + 1))
            depth = np.zeros(len(words.hashes) + 1, np.int64)
            for row, found in enumerate(repeated):
                if len(found):
                    own = slice(of_row[row], of_row[row + 1])
                    hit = begins[own][np.isin(hashes[own], found)]
                    depth[hit] += 1
                    depth[hit + width] -= 1
            gone = np.cumsum(depth) > 0
            row_edge = np.zeros(len(gone), bool)
            row_edge[words.first] = True
            starts = np.flatnonzero(gone & (row_edge | ~np.roll(gone, 1)))
            stops = np.flatnonzero(gone & np.roll(row_edge | ~gone, -1)) + 1
            row_of = np.searchsorted(words.first, starts, side="right") - 1
            texts, removed, spans = [], [], []
            where = np.searchsorted(row_of, np.arange(len(block) + 1))
            data = words.data.tobytes()
            for row, text in enumerate(block["text"]):
                a, b = starts[where[row] : where[row + 1]], stops[where[row] : where[row + 1]]
                removed.append(int((b - a).sum()))
                spans.append([{"first": int(x), "last": int(y) - 1} for x, y in zip(a - words.first[row], b - words.first[row], strict=True)])
                if not len(a):
                    texts.append(text.as_py())
                    continue
                kept, at = [], int(words.row_bytes[row])
                for x, y in zip(a, b, strict=True):
                    kept.append(data[at : words.starts[x]])
                    at = int(words.starts[y]) if y < words.first[row + 1] else int(words.ends[y - 1])
                kept.append(data[at : words.row_bytes[row + 1]])
                texts.append(b"".join(kept).decode())
            yield pa.record_batch(
                [
                    block["doc_id"],
                    pa.array(texts, pa.string()),
                    pa.array(words.counts(), pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    block["kept"],
                ],
                ["doc_id", "text", "n_words", "n_removed", "removed", "kept"],
            )

    return cut


def _result(kept: StructType) -> StructType:
    span = StructType([StructField("first", IntegerType()), StructField("last", IntegerType())])
    fields = {"doc_id": LongType(), "text": StringType(), "n_words": LongType(), "n_removed": LongType(), "removed": ArrayType(span), "kept": kept}
    return StructType([StructField(name, kind) for name, kind in fields.items()])


def cut_repeated_passages(documents: DataFrame, width: int = WIDTH, keep: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, text, n_words, n_removed, removed)`` for every row of ``documents``.

    Words are maximal runs without ASCII white space, compared unchanged. ``text`` is what is left,
    with the white space between kept words as it was; ``removed`` lists the cut intervals as
    zero-based word positions, both ends included.

    A null text has no words and stays null; a text of fewer than ``width`` words loses nothing.
    Rows that repeat a ``doc_id`` count as one document. A row without ``doc_id`` has no place in
    the order: it is returned whole and nothing is compared with it. Columns named in ``keep`` are
    passed on, and others are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    whole = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.struct(F.lit(0), *keep).alias("kept")
    )
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = (
        rows.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
        .mapInArrow(_deal_windows(width, parts), DEALT)
        .repartitionById(parts, F.col("part") % parts)
        .mapInArrow(_find_repeats(parts), DEALT)
    )
    placed = whole.withColumn("part", F.coalesce(partition_of_document(F.col("doc_id"), parts), F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int")))
    both = placed.unionByName(repeated, allowMissingColumns=True).repartitionById(parts, F.col("part"))
    cut = both.sortWithinPartitions(F.col("docs").isNull()).mapInArrow(_cut(width), _result(whole.schema["kept"].dataType))
    return cut.select("doc_id", "text", "n_words", "n_removed", "removed", *(F.col("kept")[c].alias(c) for c in keep))
