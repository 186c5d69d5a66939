"""Restore disguised words: look-alike digits and signs, spaced-out letters, stretched letters.

A disguised stretch of text is a lattice: each sign may stand for one of several letters, a separator
for a word break or nothing, a repeated letter for itself or nothing. A character model of the corpus
says how likely each reading is, a channel cost says how likely the disguise, and Viterbi decoding
finds the cheapest path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.llm.words import text_blocks, text_bytes

#: Letters that a sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
_SEPARATORS = set(" .-_*~,'/")
_SIGN, _DROPPED, _BREAK, _REPEAT = 1.0, 0.5, 1.5, 0.7  # channel costs in nats
_BREAK_IN_RUN = 8.0  # between spaced-out letters a single separator is hardly ever a word break
_OTHER, _EDGE, _SYMBOLS = 27, 0, 28  # a to z are 1 to 26; every other letter is one symbol

#: Four or more single letters with one separator between each two.
SPACED_OUT = r"(?:^|[^\pL\pN])[\pL\pN@$](?:[ .\-_*~][\pL\pN@$!]){3,}(?:[^\pL\pN]|$)"
SPACED_OUT_RUN = re.compile(r"(?<!\w)[\w@$](?:[ .\-_*~][\w@$!]){3,}(?!\w)")
_STRETCHED = re.compile(r"(\w)\1\1")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_DISGUISED = re.compile(r"[^\W\d_][\W\d_]*[\d@$!|+€£(.*_~-]+[^\W_]|[\d@$!|+€£(]+[\W_]*[^\W\d_]{2}")


def _byte_symbols() -> np.ndarray:
    """0 for bytes that end a word, 1 to 26 for letters of either case, 27 for non-ASCII characters."""
    table = np.zeros(256, np.int32)
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:] = _OTHER
    return table


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, counts = _byte_symbols(), np.zeros(_SYMBOLS**3, np.int64)
    for block in text_blocks(batches):
        data, _ = text_bytes(block["text"])
        # Of a character of several bytes only the first counts.
        symbols = table[data[(data & 0xC0) != 0x80]]
        counts += np.bincount((symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:], minlength=len(counts))
    found = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(found, pa.int64()), pa.array(counts[found])], ["code", "n"])


def character_costs(documents: DataFrame) -> np.ndarray:
    """``-log P(c | a, b)`` for every three symbols, counted over all texts of ``documents``."""
    counted = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(_count, "code long, n long")
    counts = np.full(_SYMBOLS**3, 0.1)
    for code, n in counted.groupBy("code").agg(F.sum("n")).collect():  # 28 ** 3 rows at most
        counts[code] += n
    cube = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return -np.log(cube / cube.sum(2, keepdims=True))


def _symbol(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else _OTHER if c.isalpha() else _EDGE


def _readings(text: str, i: int, word_break: float) -> list[tuple[str, float]]:
    """What the character at ``i`` may stand for, with the cost of that disguise."""
    c = text[i]
    if c.isalpha():
        again = i and text[i - 1] == c
        return [(c, 0.0), ("", _REPEAT)] if again else [(c, 0.0)]
    out = [(letter, _SIGN) for letter in LOOK_ALIKES.get(c, "")]
    if c in _SEPARATORS or not out:
        out += [("", _DROPPED), (" ", word_break)]
    elif i and text[i - 1] == c:
        out.append(("", _REPEAT))
    return out


def restore(text: str, costs: np.ndarray) -> str:
    """The likeliest plain reading of a disguised stretch, in lower case."""
    text = text.lower()
    word_break = _BREAK_IN_RUN if SPACED_OUT_RUN.fullmatch(text) else _BREAK
    # Best path by its last two symbols: cost, and the letters so far as a linked list.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(_EDGE, _EDGE): (0.0, None)}
    for i in range(len(text)):
        readings, step = _readings(text, i, word_break), {}
        for (a, b), (cost, letters) in paths.items():
            for c, channel in readings:
                if c:
                    s = _symbol(c)
                    key, total, said = (b, s), cost + channel + costs[a, b, s], (letters, c)
                else:
                    key, total, said = (a, b), cost + channel, letters
                if key not in step or total < step[key][0]:
                    step[key] = (total, said)
        paths = step
    _, letters = min(((cost + costs[a, b, _EDGE], said) for (a, b), (cost, said) in paths.items()), key=lambda p: p[0])
    out = []
    while letters:
        letters, c = letters
        out.append(c)
    return "".join(reversed(out))


def plain_words(field: str, costs: np.ndarray) -> list[str]:
    """Lower-case words of a stretch without white space, or of a spaced-out run, restored where disguised."""
    core = _EDGES.sub("", field)
    if field[0] in "@$" and field[1:2].isalpha():
        core = field[0] + core
    if core.isalpha() and not _STRETCHED.search(core):
        return [core.lower()]
    if _STRETCHED.search(core) and any(c.isalpha() for c in core) or _DISGUISED.search(core) or SPACED_OUT_RUN.fullmatch(core):
        return restore(core, costs).split()
    return re.findall(r"[^\W\d_]+", core.lower())
