"""Find stretches of a text that repeat one sequence of words over and over.

A run with period q is a stretch in which words q apart are identical. Each block of texts is compressed
with Re-Pair: the most frequent pairs of neighbouring symbols become new symbols, round after round, until
few pairs repeat; the rest is paired by position, up to one symbol a text. Every run then crosses the middle
of the smallest symbol that holds it whole. So each distinct symbol is searched once, only for runs across
its middle, and what is found applies to all places that the symbol derives. Of the intervals found for
one period only the maximal ones are runs of the text; the others are parts of them.

Runs have an exponent of four or more, so two whole periods lie on one side of the middle. That leaves a
quarter of a symbol's length as periods to test, by comparing hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from staymetrics.llm.words import SPACED_WORDS, runs, text_blocks, words_of

EXPONENT = 4
SHORTEST = 6
_LEAST_GAIN = 0.02  # Re-Pair stops when a round shortens the texts by less
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)

_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_FOUND = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(_RUN)), StructField("text", StringType())])


@dataclass(frozen=True)
class Symbols:
    """Distinct symbols of one round: the span and middle of one place each, and all places they derive."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    places: np.ndarray
    of: np.ndarray


def _chosen(rank: np.ndarray) -> np.ndarray:
    """Pairs to replace: those of higher rank than their neighbours, every other one where a pair overlaps itself."""
    if not len(rank):
        return np.zeros(0, bool)
    at = runs(rank)
    inside = np.arange(len(rank)) - np.repeat(at, np.diff(np.append(at, len(rank))))
    left, right = np.concatenate([[-1], rank[:-1]]), np.concatenate([rank[1:], [-1]])
    return (rank >= 0) & (rank >= left) & (rank >= right) & (inside % 2 == 0)


def symbols(words: np.ndarray, first: np.ndarray) -> Iterator[Symbols]:
    """The grammar of a block of texts. ``words`` are numbers from 0, ``first`` is each text's first word."""
    code, start = words.astype(np.int64), np.arange(len(words))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    known, repeating = int(code.max(initial=0)) + 1, True
    while True:
        together = text[1:] == text[:-1]
        if not together.any():
            return
        if repeating:
            pairs, kind, count = np.unique(code[:-1] * known + code[1:], return_inverse=True, return_counts=True)
            order = np.empty(len(pairs), np.int64)
            order[np.argsort(count, kind="stable")] = np.arange(len(pairs))
            chosen = _chosen(np.where(together & (count[kind] > 1), order[kind], -1))
            repeating = chosen.sum() > _LEAST_GAIN * len(code)
        if not repeating:
            at = runs(text)
            chosen = together & ((np.arange(len(text)) - np.repeat(at, np.diff(np.append(at, len(text)))))[:-1] % 2 == 0)
            kind = np.arange(len(chosen))
        left = np.flatnonzero(chosen)
        _, one, of = np.unique(kind[left], return_index=True, return_inverse=True)
        end = np.append(start, len(words))[left + 2]
        yield Symbols(start[left[one]], start[left[one] + 1], end[one], start[left], of)
        code[left] = known + of
        keep = np.ones(len(code), bool)
        keep[left + 1] = False
        code, start, text = code[keep], start[keep], text[keep]
        known += len(one)
        if known > 1 << 31:
            code = np.unique(code, return_inverse=True)[1]
            known = int(code.max()) + 1


class _Hashes:
    """Equality of stretches of words that lie ``q`` apart."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, _BASE)
        powers[0] = 1
        self.powers = np.cumprod(powers, dtype=np.uint64)
        codes = np.random.default_rng(5).integers(1, 1 << 63, int(words.max(initial=0)) + 1, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[words] * self.powers[:-1], dtype=np.uint64)])

    def equal(self, a: np.ndarray, b: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Whether ``words[a:b]`` equals ``words[a + q:b + q]``."""
        s = self.sums
        return (s[b] - s[a]) * self.powers[q] == s[b + q] - s[a + q]

    def reach(self, at: np.ndarray, q: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (before it for a step of -1) equal those ``q`` further, up to ``most``."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self.equal(at, at + half, q) if step > 0 else self.equal(at - half, at, q)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def _across_middle(words: np.ndarray, hashes: _Hashes, found: Symbols) -> Iterator[tuple[np.ndarray, ...]]:
    """``(symbol, start, end, period)`` of stretches across each symbol's middle, cut off at its ends."""
    size = found.end - found.start
    for right in (True, False):
        room = found.end - found.middle if right else found.middle - found.start
        periods = np.where(size >= SHORTEST, np.minimum(room // 2, size // EXPONENT), 0)
        symbol = np.repeat(np.arange(len(size)), periods)
        q = np.arange(len(symbol)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
        # A stretch of q words that equals the next q, both on one side of the middle.
        at = found.middle[symbol] if right else found.middle[symbol] - 2 * q
        probe = at if right else at + q - 1
        same = np.flatnonzero(words[probe] == words[probe + q])
        symbol, q, at = symbol[same], q[same], at[same]
        same = np.flatnonzero(hashes.equal(at, at + q, q))
        symbol, q, at = symbol[same], q[same], at[same]
        start = at - hashes.reach(at, q, at - found.start[symbol], -1)
        end = at + 2 * q + hashes.reach(at + q, q, found.end[symbol] - at - 2 * q, 1)
        long = end - start >= np.maximum(SHORTEST, EXPONENT * q)
        yield symbol[long], start[long], end[long], q[long]


def _first_of(keys: tuple[np.ndarray, ...], last: np.ndarray) -> np.ndarray:
    """Of the entries that agree in ``keys``, the place of one with the smallest ``last``."""
    order = np.lexsort((last, *keys))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return order[new]


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, period)`` of all runs in a block of texts, by start, then period."""
    hashes = _Hashes(words)
    starts, ends, periods = ([np.zeros(0, np.int64)] for _ in range(3))
    for found in symbols(words, first):
        symbol, start, end, q = (np.concatenate(part) for part in zip(*_across_middle(words, hashes, found), strict=True))
        if not len(q):
            continue
        # A stretch that also has a smaller period is a run of that one.
        one = _first_of((symbol, start, end), q)
        symbol, start, end, q = symbol[one], start[one], end[one], q[one]
        # From the one place that was searched to all places of the symbol.
        by_symbol = np.argsort(found.of, kind="stable")
        count = np.bincount(found.of, minlength=len(found.start))
        begin = np.cumsum(count) - count
        each = np.repeat(np.arange(len(q)), count[symbol])
        which = np.arange(len(each)) - np.repeat(np.cumsum(count[symbol]) - count[symbol], count[symbol]) + begin[symbol[each]]
        moved = found.places[by_symbol[which]] - found.start[symbol[each]]
        starts.append(start[each] + moved)
        ends.append(end[each] + moved)
        periods.append(q[each])
    start, end, q = np.concatenate(starts), np.concatenate(ends), np.concatenate(periods)
    # Maximal stretches of each period: those that reach beyond all that began before them.
    order = np.lexsort((-end, start, q))
    start, end, q = start[order], end[order], q[order]
    shifted = end + q * (len(words) + 1)
    before = np.concatenate([[-1], np.maximum.accumulate(shifted)[:-1]]) if len(q) else shifted
    start, end, q = (x[shifted > before] for x in (start, end, q))
    one = _first_of((end, start), q)
    start, end, q = start[one], end[one], q[one]
    # Hashes can agree by chance; words decide.
    real = np.array([np.array_equal(words[a : b - p], words[a + p : b]) for a, b, p in zip(start, end, q, strict=True)], bool)
    start, end, q = start[real], end[real], q[real]
    order = np.lexsort((q, start))
    return start[order], end[order], q[order]


def _collapse(texts: pa.Array) -> pa.StructArray:
    split = words_of(texts, SPACED_WORDS)
    start, end, q = find_runs(np.unique(split.hashes, return_inverse=True)[1], split.first)
    depth = np.zeros(len(split.hashes) + 1, np.int64)
    np.add.at(depth, start + q, 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth[:-1]) == 0
    at = np.searchsorted(start, split.first)
    left = []
    for row, text in enumerate(texts):
        words = (text.as_py() or "").encode().split()
        if at[row] < at[row + 1]:
            words = [w for w, keep in zip(words, kept[split.first[row] : split.first[row + 1]], strict=True) if keep]
        left.append(b" ".join(words).decode())
    begin = start - split.first[np.searchsorted(split.first, start, side="right") - 1]
    found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (begin, end - start, q)], _RUN.names)
    return pa.StructArray.from_arrays([pa.array(split.counts(), pa.int64()), pa.ListArray.from_arrays(pa.array(at, pa.int32()), found), pa.array(left, pa.string())], _FOUND.names)


def periodic_runs(text: Column | str) -> Column:
    """Struct of ``n_words``, ``runs`` and ``text`` for a text column.

    Words are maximal runs without ASCII white space, compared unchanged and numbered from 0. ``runs`` lists
    ``(start, length, period)`` by start, then period: every stretch with smallest period q and at least
    ``max(6, 4 * q)`` words that no neighbouring word continues. ``text`` joins by single spaces the words
    that are left when each run keeps its first q words. A null or blank text has no words and no runs.
    """

    @F.arrow_udf(_FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = [_collapse(block["text"]) for block in text_blocks([pa.record_batch([texts], ["text"])])]
            yield pa.concat_arrays(blocks) if blocks else _collapse(texts)

    return found(text)
