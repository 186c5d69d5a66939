"""Packed rows that carry (document, hash) entries to the partition that owns each hash.

One row holds the entries of one block of documents for one partition: the distinct ids as
differences, how many hashes each has, and the hashes. That takes little over eight bytes an entry, also
where many partitions leave a document few hashes in each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from staymetrics.llm.words import runs

# Documents are spread by a multiple of their id modulo a prime, so regular ids still fill all partitions.
_PRIME, _STEP = (1 << 31) - 1, 1_103_515_245

DEALT = "part int, docs binary, counts binary, hashes binary"


def per_document(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct documents in ascending order, entries of each, and the hashes in that order."""
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    at = runs(docs)
    return docs[at], np.diff(np.append(at, len(docs))), hashes[order]


def deal_hashes(docs: np.ndarray, hashes: np.ndarray, parts: int) -> list[tuple[int, bytes, bytes, bytes]]:
    """Packed rows for the partition that owns each hash."""
    return _packed((hashes >> np.uint64(32)) % np.uint64(parts), docs, hashes)


def deal_documents(docs: np.ndarray, hashes: np.ndarray, parts: int) -> list[tuple[int, bytes, bytes, bytes]]:
    """Packed rows for the partition that owns each document."""
    return _packed(docs % _PRIME * _STEP % _PRIME % parts, docs, hashes)


def partition_of_document(doc_id: Column, parts: int) -> Column:
    """The partition that ``deal_documents`` sends a document's entries to."""
    return (F.pmod(F.pmod(doc_id, F.lit(_PRIME)) * _STEP, F.lit(_PRIME)) % parts).cast("int")


def _short(values: np.ndarray) -> bytes:
    """Numbers from 0 on in as few bytes each as they need, after the sign of their type."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return kind.char.encode() + values.astype(kind).tobytes()


def _long(data: bytes) -> np.ndarray:
    return np.frombuffer(data[1:], chr(data[0])).astype(np.int64)


def _packed(target: np.ndarray, docs: np.ndarray, hashes: np.ndarray) -> list[tuple[int, bytes, bytes, bytes]]:
    order = np.argsort(target, kind="stable")
    out = []
    for chosen in np.split(order, runs(target[order])[1:]) if len(order) else ():
        found, counts, own = per_document(docs[chosen], hashes[chosen])
        docs_of_row = found[:1].tobytes() + _short(np.diff(found))
        out.append((int(target[chosen[0]]), docs_of_row, _short(counts), own.tobytes()))
    return out


def dealt(rows: list[tuple[int, bytes, bytes, bytes]]) -> pa.RecordBatch:
    part, *binary = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.record_batch([pa.array(part, pa.int32()), *(pa.array(x, pa.binary()) for x in binary)], ["part", "docs", "counts", "hashes"])


def entry_docs(docs: bytes, counts: bytes) -> np.ndarray:
    """The document of every entry of a packed row."""
    found = np.cumsum(np.concatenate([np.frombuffer(docs[:8], np.int64), _long(docs[8:])]))
    return np.repeat(found, _long(counts))


def entries_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """``(docs, hashes)`` of all packed rows of a batch."""
    rows = list(zip(*(batch[c].to_pylist() for c in ("docs", "counts", "hashes")), strict=True))
    docs = [entry_docs(d, c) for d, c, _ in rows]
    return np.concatenate([np.zeros(0, np.int64), *docs]), np.frombuffer(b"".join(h for _, _, h in rows), np.uint64)
