"""Words of an Arrow text column as 64-bit hashes, computed for a whole batch at once.

Every word gets a polynomial (Rabin-Karp) hash of its bytes. The hash of any run of words comes
from one cumulative sum over the word hashes, so windows of every length cost the same. Texts are
handled as UTF-8 bytes, which is exact because separators and folded letters are all ASCII.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the code that stands for each byte in a hash."""

    in_word: np.ndarray
    codes: np.ndarray


def alphabet(separators: Iterable[int], fold_case: bool) -> Alphabet:
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return Alphabet(in_word, codes)


WHITE_SPACE = (32, *range(9, 14))
SPACED_WORDS = alphabet(WHITE_SPACE, fold_case=False)
FOLDED_WORDS = alphabet(WHITE_SPACE, fold_case=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0], _POWERS[1]


def _run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each pair, independent of where the run stands."""
    power, inverse = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` bytes, by the byte it begins at."""
    starts = np.arange(max(0, len(data) - width + 1))
    return _run_hashes(SPACED_WORDS.codes[data], starts, starts + width)


@dataclass(frozen=True)
class Words:
    """Words of consecutive rows: hashes, byte spans in ``data`` and each row's first word."""

    data: np.ndarray
    row_bytes: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(hash, row, first word)`` of every run of ``width`` words that lies in one row."""
        per_row = np.maximum(self.counts() - width + 1, 0)
        rows = np.repeat(np.arange(len(per_row)), per_row)
        begins = np.arange(len(rows)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + self.first[rows]
        return _run_hashes(self.hashes, begins, begins + width), rows, begins


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, or those of a binary one, and where each row begins; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def words_of(texts: pa.Array, kind: Alphabet) -> Words:
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind.in_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[at] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[at[1:][at[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, at, _run_hashes(kind.codes[data], starts, ends), starts, ends, np.searchsorted(starts, at))


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``limit`` text bytes (one row at least), which bound a task's memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(lengths):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    if not len(sorted_values):
        return np.zeros(0, np.int64)
    return np.concatenate([[0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1])
