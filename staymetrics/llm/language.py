"""Language identification by cross-parsing.

For every language a suffix automaton is built from labelled text. A text is then cut into the
fewest phrases that all occur in that text: each phrase runs on while the automaton can follow it.
The language that needs the fewest phrases per letter wins.

Parsing needs no more than the automaton's transitions, so they are laid out as one table per
language and many pieces of text walk through it side by side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from staymetrics.llm.words import text_blocks

#: Labelled text per language: this many documents, and a piece of this many characters from each.
SAMPLE_DOCUMENTS = 128
SAMPLE_CHARS = 200
UNKNOWN = "und"
#: The commonest letters have a symbol each; others are spelled as digits of their code point.
_LETTERS = 60
_DIGITS, _DIGIT_BITS = 4, 5
_PIECE = 512


@dataclass(frozen=True)
class LanguageModel:
    """``symbols`` maps code points below 65536 to 0 (no letter), a common letter, or the first digit
    symbol for other letters; the last column of a table belongs to padding. A table entry is twice the next row's offset,
    plus one where a new phrase begins."""

    languages: list[str]
    symbols: np.ndarray
    width: int
    tables: list[np.ndarray]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that follows every substring of ``text`` from state 0."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in following[p]:
            following[p][c] = state
            p = link[p]
        if p >= 0:
            q = following[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                clone = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and following[p].get(c) == q:
                    following[p][c] = clone
                    p = link[p]
                link[q] = link[state] = clone
        last = state
    return following


def _table(following: list[dict[int, int]], width: int) -> np.ndarray:
    again = np.ones(width, np.int32)
    for c, state in following[0].items():
        again[c] = 2 * state * width + 1
    table = np.tile(again, (len(following), 1))
    for state, steps in enumerate(following):
        table[state, list(steps)] = [2 * s * width for s in steps.values()]
    table[:, width - 1] = 2 * width * np.arange(len(following))
    return table.ravel()


def _symbols(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text in symbols, the number of symbols of each character, and which characters are letters.

    Of neighbouring characters that are no letters only the first has a symbol.
    """
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    rare = table.max()
    found = table[np.minimum(points, len(table) - 1)]
    for point in np.unique(points[points >= len(table)]):
        found[points == point] = rare if chr(point).isalpha() else 0
    letter = found > 0
    size = letter.astype(np.int8)
    size[1:] |= letter[:-1]
    spelled = found == rare
    size[spelled] = _DIGITS
    symbols = np.repeat(found, size)
    if spelled.any():
        different, which = np.unique(points[spelled], return_inverse=True)
        lower = np.array([ord(chr(point).lower()[0]) for point in different], np.uint32)
        digits = lower[:, None] >> (_DIGIT_BITS * np.arange(_DIGITS, dtype=np.uint32)) & (2**_DIGIT_BITS - 1)
        symbols[np.repeat(spelled, size)] = rare + digits[which].ravel()
    return symbols, size, letter


def fit_languages(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """A model of every language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    It is fitted on a bounded sample: about ``documents`` texts per language, chosen by a hash of
    their ids, and a piece of ``chars`` characters of each, from a place that the hash chooses.
    """
    named = labelled.where("lang is not null and text is not null and doc_id is not null")
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit("order"))
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(documents))
    chosen = named.groupBy("lang", slot.alias("slot")).agg(F.min(order).alias("order")).select("lang", "order")
    # At most `documents` rows per language.
    sample = named.withColumn("order", order).join(F.broadcast(chosen), ["lang", "order"])
    texts: dict[str, list[str]] = {}
    start = F.pmod("order", F.greatest(F.length("text") - chars + 1, F.lit(1))).cast("int") + 1
    for lang, text in sample.select("lang", F.substring("text", start, F.lit(chars)), "order").orderBy("lang", "order").drop("order").collect():
        texts.setdefault(lang, []).append(text)
    languages = sorted(texts)
    letters = Counter(c for parts in texts.values() for part in parts for c in part.lower() if c.isalpha())
    known = {c: i + 1 for i, (c, _) in enumerate(letters.most_common(_LETTERS))}
    rare = len(known) + 1
    symbols = np.zeros(65536, np.uint8)
    for point in range(65536):
        if (c := chr(point)).isalpha():
            symbols[point] = known.get(c.lower(), rare)
    width = rare + 2**_DIGIT_BITS + 1
    tables = [_table(suffix_automaton(_symbols(" ".join(texts[lang]), symbols)[0].tobytes()), width) for lang in languages]
    return LanguageModel(languages, symbols, width, tables)


def phrases(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases each text needs in each language, and its letters."""
    symbols, size, letter = _symbols("\n".join([*texts, ""]), model.symbols)
    ends = np.cumsum([len(t) + 1 for t in texts])
    letters = np.diff(np.concatenate([[0], np.cumsum(letter)])[np.concatenate([[0], ends])])
    at = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], ends])]
    pieces = -(-np.diff(at) // _PIECE)
    owner = np.repeat(np.arange(len(texts)), pieces)
    begin = at[owner] + _PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    stop = np.minimum(begin + _PIECE, at[owner + 1])
    order = np.argsort(begin - stop, kind="stable")
    begin, stop, owner = begin[order], stop[order], owner[order]
    counts = np.zeros((len(model.tables), len(owner)), np.int32)
    state = np.zeros((len(model.tables), len(owner)), np.int32)
    lengths = stop - begin
    for k in range(int(lengths[0]) if len(lengths) else 0):
        active = int(np.searchsorted(-lengths, -k, side="left"))
        symbol = symbols[begin[:active] + k].astype(np.int32)
        for table, count, own in zip(model.tables, counts[:, :active], state[:, :active], strict=True):
            step = table.take(own + symbol, mode="clip")
            count += step & 1
            own[:] = step >> 1
    out = np.zeros((len(model.tables), len(texts)))
    for total, count in zip(out, counts, strict=True):
        total += np.bincount(owner, count + 1, len(texts))
    return out.T, letters


_FOUND = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def language_column(text: Column | str, labelled: DataFrame) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    ``score`` is the share of phrases saved against the second-best language, from 0 (a tie, decided
    by name) to 1. A null text, one without letters, or an empty training set gives ``und`` and 0.
    """
    model = labelled.sparkSession.sparkContext.broadcast(fit_languages(labelled))

    @F.arrow_udf(_FOUND)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.value.languages, UNKNOWN], object)
        for column in batches:
            found, scores = [np.zeros(0, object)], [np.zeros(0)]
            for block in text_blocks([pa.record_batch([column], ["text"])]):
                counts, letters = phrases(block["text"].fill_null("").to_pylist(), model.value)
                known = (letters > 0) & (counts.shape[1] > 0)
                best = np.where(known, counts.argmin(1) if counts.shape[1] else 0, len(names) - 1)
                ranked = np.sort(np.pad(counts, ((0, 0), (0, 2)), constant_values=np.inf), 1)
                with np.errstate(invalid="ignore"):
                    scores.append(np.where(known, 1 - ranked[:, 0] / ranked[:, 1], 0))
                found.append(names[best])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(found), pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    return identify(text)
