"""Find personal data: mail addresses, network addresses, card and phone numbers.

Rules find what is written in full. Other mentions of the same data often are not: a phone number without
its country code, a card number with other separators, an address spelled with "(at)". Mentions of each
document therefore form a skip-chain conditional random field. Neighbouring mentions share a potential, and
so do distant ones that repeat each other or end in the same digits. Loopy message passing carries labels
along these links until the document agrees with itself. What the rules found keeps its label.

The field is trained by pseudo-likelihood on the rules' own findings over the whole corpus. How a mention is
written and how it is linked take few forms, so counts of those forms are all that training needs. Mentions
linked to a finding, but not found themselves, have no known label and are left out of it. Where a corpus
has too few links of a sort to learn from, repeated and similar mentions are taken to agree.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from staymetrics.llm.words import text_blocks

KINDS = ("email", "ip", "card", "phone")
_NONE = len(KINDS)
_LABELS = len(KINDS) + 1

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Numbers with any usual separators, and the spelled-out sign of an address.
_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ ().\-/]{0,2}[0-9])++")
_SPELLED_AT = re.compile(r" ?[\[(] ?at ?[\])] ?", re.IGNORECASE)
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[A-Za-z0-9-]+)+", re.IGNORECASE)
_SPELLED_DOT = re.compile(r" ?[\[(] ?dot ?[\])] ?", re.IGNORECASE)
_NOT_SPACE = re.compile("[^ ]+")
_LEAST_DIGITS, _MOST_DIGITS = 7, 19
_NEAR = 100  # characters between mentions that count as neighbours

_LINKS = ("neighbour", "repeated", "similar")
_TRAITS = 12
_LEAST_CHANCE = 0.9
_AGREE = 8.0  # log-potential of equal labels across a link of distant mentions, before training
_ROUNDS = 30

_SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()), StructField("by_rule", BooleanType())])


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _addresses(text: str, signs: Iterator[tuple[int, int]], domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans of addresses around the given signs, leftmost first and without overlaps."""
    last = 0
    for at, after in signs:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        found = domain.match(text, after) if start < at else None
        if found:
            last = found.end()
            yield start, last


def find_by_rule(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything written in full, by start, then kind."""
    found = []
    if "@" in text:
        found += [(a, 0, b) for a, b in _addresses(text, ((m.start(), m.end()) for m in re.finditer("@", text)), _DOMAIN)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m.group())
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return sorted(found)


@dataclass
class Mention:
    start: int
    end: int
    label: int | None
    traits: int
    key: str


def _mention(text: str, start: int, end: int, label: int | None) -> Mention:
    """How a mention is written, apart from what the rules go by, and what it says without separators."""
    said = text[start:end]
    digits = _NOT_DIGIT.sub("", said)
    if label == 0 or any(c.isalpha() for c in said):
        return Mention(start, end, label, 1, _SPELLED_DOT.sub(".", _SPELLED_AT.sub("@", said)).lower())
    parts = said.split(".")
    dotted = len(parts) == 4 and all(p.isdigit() and len(p) <= 3 for p in parts)
    length = len(digits)
    traits = [length < 10, 10 <= length < 14, 14 <= length < 16, 16 <= length < 20, length >= 20]
    traits += [dotted, "." in said and not dotted, "-" in said, " " in said, "(" in said, length >= 14 and passes_luhn(digits)]
    return Mention(start, end, label, sum(2 << i for i, has in enumerate(traits) if has), said if dotted else digits)


def _numbers(m: re.Match) -> list[tuple[int, int]]:
    """The whole match, or its parts between spaces if it has more digits than any card or phone number."""
    if len(_NOT_DIGIT.sub("", m.group())) <= _MOST_DIGITS:
        return [m.span()]
    return [(m.start() + part.start(), m.start() + part.end()) for part in _NOT_SPACE.finditer(m.group())]


def mentions(text: str) -> list[Mention]:
    """All findings of the rules, and whatever else may be a number or an address."""
    found = [_mention(text, a, b, kind) for a, kind, b in find_by_rule(text)]
    taken = [(m.start, m.end) for m in found]
    others = [span for m in _NUMBER.finditer(text) if m.end() - m.start() >= _LEAST_DIGITS for span in _numbers(m)]
    others = [(a - (text[a - 1 : a] == "("), b) for a, b in others if len(_NOT_DIGIT.sub("", text[a:b])) >= _LEAST_DIGITS]
    signs = [m.span() for m in _SPELLED_AT.finditer(text)]
    others = sorted(others + list(_addresses(text, iter(signs), _SPELLED_DOMAIN)))
    at = 0
    for a, b in others:
        while at < len(taken) and taken[at][1] <= a:
            at += 1
        if at == len(taken) or taken[at][0] >= b:
            found.append(_mention(text, a, b, None))
    return sorted(found, key=lambda m: (m.start, m.end))


def links(found: list[Mention]) -> Iterator[tuple[int, int, int]]:
    """``(mention, later mention, link)``. Each is linked with the last one before it of each sort, so links grow
    with mentions, not with their pairs."""
    said: dict[str, int] = {}
    ending: dict[str, int] = {}
    for i, m in enumerate(found):
        if i and m.start - found[i - 1].end <= _NEAR:
            yield i - 1, i, 0
        if m.key in said:
            yield said[m.key], i, 1
        tail = m.key[-_LEAST_DIGITS:]
        if tail.isdigit() and len(m.key) <= _MOST_DIGITS:
            if tail in ending and found[ending[tail]].key != m.key:
                yield ending[tail], i, 2
            ending[tail] = i
        said[m.key] = i


def _forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each way to write and link a mention occurs with each label."""
    counts: Counter[tuple[int, ...]] = Counter()
    for block in text_blocks(batches):
        for text in block["text"].to_pylist():
            found = mentions(text) if text else []
            if not found:
                continue
            linked, unknown = np.zeros((len(found), len(_LINKS), _LABELS), int), set()
            pairs = list(links(found))
            for a, b, link in pairs:
                if link and (found[a].label is None) != (found[b].label is None):
                    unknown.add(a if found[a].label is None else b)
            for a, b, link in pairs:
                for one, other in ((a, b), (b, a)):
                    if other not in unknown:
                        label = found[other].label
                        linked[one, link, _NONE if label is None else label] += 1
            for i, m in enumerate(found):
                if i not in unknown:
                    counts[(m.traits, _NONE if m.label is None else m.label, *np.minimum(linked[i], 2).reshape(-1).tolist())] += 1
    yield pa.record_batch([pa.array(map(list, counts), pa.list_(pa.int32())), pa.array(counts.values(), pa.int64())], ["form", "n"])


@dataclass(frozen=True)
class Field:
    """``traits[t, y]`` and ``links[l, y, z]``: log-potentials of label y for a trait, and of labels y and z across a link."""

    traits: np.ndarray
    links: np.ndarray


def _traits(codes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones((len(codes), 1)), (codes[:, None] >> np.arange(_TRAITS)) & 1], 1)


def fit_field(documents: DataFrame, penalty: float = 1e-3, steps: int = 600) -> Field:
    """Train on all texts of ``documents``. Without any finding, no mention is ever labelled."""
    texts = documents.select(F.col("text").cast("string").alias("text"))
    forms = texts.mapInArrow(_forms, "form array<int>, n long").groupBy("form").agg(F.sum("n")).collect()  # bounded by the forms there are
    expected = [np.zeros((_TRAITS + 1, _LABELS)), np.eye(_LABELS) * np.array([0, _AGREE, _AGREE])[:, None, None]]
    if all(row[0][1] == _NONE for row in forms):
        expected[0][:, _NONE] = 50.0
        return Field(*expected)
    form, n = np.array([row[0] for row in forms]), np.array([row[1] for row in forms], float)
    x, y = _traits(form[:, 0]), np.eye(_LABELS)[form[:, 1]]
    beside = form[:, 2:].reshape(-1, len(_LINKS), _LABELS).astype(float)
    weight = np.sqrt(n) / np.sqrt(n).sum()  # common forms don't drown rare ones
    parts = [part.copy() for part in expected]
    speed = [np.zeros_like(part) for part in parts]
    for _ in range(steps):
        chance = _normal(x @ parts[0] + np.einsum("ilz,lyz->iy", beside, parts[1]))
        error = (y - np.exp(chance)) * weight[:, None]
        across = np.einsum("iy,ilz->lyz", error, beside)
        for i, slope in enumerate((x.T @ error, (across + across.transpose(0, 2, 1)) / 2)):
            speed[i] = 0.9 * speed[i] + slope - penalty * (parts[i] - expected[i])
            parts[i] += 0.5 * speed[i]
    return Field(*parts)


def _normal(logs: np.ndarray) -> np.ndarray:
    most = logs.max(-1, keepdims=True)
    return logs - most - np.log(np.exp(logs - most).sum(-1, keepdims=True))


def label_chances(found: list[Mention], joined: list[tuple[int, int, int]], field: Field) -> np.ndarray:
    """Chance of each label for each mention, by loopy message passing."""
    own = _traits(np.array([m.traits for m in found])) @ field.traits
    for i, m in enumerate(found):
        if m.label is not None:
            own[i] = np.where(np.arange(_LABELS) == m.label, 0.0, -50.0)
    if not joined:
        return np.exp(_normal(own))
    a, b, link = np.array(joined).T
    source, target, potential = np.concatenate([a, b]), np.concatenate([b, a]), field.links[np.concatenate([link, link])]
    back = np.roll(np.arange(len(source)), len(a))
    messages = np.zeros((len(source), _LABELS))
    for _ in range(_ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, messages)
        new = _normal(np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + potential, axis=1))
        change = np.abs(new - messages).max()
        messages = (messages + new) / 2
        if change < 1e-3:
            break
    belief = own.copy()
    np.add.at(belief, target, messages)
    return np.exp(_normal(belief))


def _found_in(texts: list[str | None], field: Field) -> list[list[dict]]:
    """Spans of each text. All texts with open mentions share one field, as their links never meet."""
    spans, everything, joined, of = [], [], [], []
    for row, text in enumerate(texts):
        found = mentions(text) if text else []
        spans.append([(m.start, m.label, m.end, True) for m in found if m.label is not None])
        if len(spans[-1]) < len(found):
            joined += [(a + len(everything), b + len(everything), link) for a, b, link in links(found)]
            everything += found
            of += [row] * len(found)
    if everything:
        chances = label_chances(everything, joined, field)
        for m, row, chance in zip(everything, of, chances, strict=True):
            label = int(chance.argmax())
            if m.label is None and label != _NONE and chance[label] >= _LEAST_CHANCE:
                spans[row].append((m.start, label, m.end, False))
    return [[{"kind": KINDS[kind], "start": a, "end": b, "by_rule": rule} for a, kind, b, rule in sorted(own)] for own in spans]


def personal_data(text: Column | str, field: Field) -> Column:
    """Array of ``(kind, start, end, by_rule)`` for a text column, by start, then kind as in ``KINDS``.

    Positions count code points, ``end`` is exclusive. Spans of one kind don't overlap. A null or empty text
    has none.
    """

    @F.arrow_udf(ArrayType(_SPAN))
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))
        for texts in batches:
            blocks = text_blocks([pa.record_batch([texts], ["text"])])
            yield pa.array([spans for block in blocks for spans in _found_in(block["text"].to_pylist(), field)], kind)

    return found(text)
