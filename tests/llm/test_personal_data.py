"""Rules against plain patterns, message passing against all labellings, and mentions that links complete.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from staymetrics.llm import personal_data as P


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n // 10 + n % 10
    return total % 10 == 0


def plain_rules(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text) if holds(m.group()))


def test_rules_match_plain_patterns():
    rng = random.Random(5)
    parts = ["a@b.co", "x.y+z@m-1.example.com", "@", "a@b", "a@b@c.de", "1.2.3.4", "1.2.3", "300.1.1.1", "0001.2.3.255", "1.2.3.4.5.6.7.8", "+1 (017) 555-7713"]
    parts += ["+1", "+123456789", "4111 1111 1111 1111", "4111111111111112", "4111-1111-1111-1111", "5", "-", " ", ".", "é", "(", "\n", "٣", "word"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) + rng.choice(["", "", " "]) for _ in range(rng.randrange(9)))
        assert P.find_by_rule(text) == plain_rules(text), text


def test_message_passing_is_exact_without_loops():
    rng = np.random.default_rng(3)
    field = P.Field(rng.normal(size=(P._TRAITS + 1, P._LABELS)), (lambda w: w + w.transpose(0, 2, 1))(rng.normal(size=(3, P._LABELS, P._LABELS))))
    found = [P.Mention(0, 1, label, int(t), "") for label, t in zip([None, 2, None, None], rng.integers(0, 4000, 4), strict=True)]
    joined = [(0, 1, 0), (1, 2, 1), (1, 3, 2)]
    own = P._traits(np.array([m.traits for m in found])) @ field.traits
    want = np.zeros((4, P._LABELS))
    for labels in itertools.product(range(P._LABELS), repeat=4):
        if labels[1] == 2:
            weight = np.exp(sum(own[i, y] for i, y in enumerate(labels) if i != 1) + sum(field.links[k, labels[a], labels[b]] for a, b, k in joined))
            want[range(4), labels] += weight
    assert np.allclose(P.label_chances(found, joined, field), want / want.sum(1, keepdims=True), atol=1e-3)


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(8), []
    number = lambda n: "".join(str(rng.randrange(10)) for _ in range(n))
    while len(rows) < 600:
        card = number(16)
        filler = [rng.choice(["some", "words", "here", number(16), number(8), number(10)]) for _ in range(12)]
        own = [f"u{number(2)}@mail.example.com", ".".join(str(rng.randrange(256)) for _ in range(4)), f"+1 ({number(3)}) 555-{number(4)}"]
        own += [card] if luhn(card) else []
        # Numbers that match by chance are found by the rules too.
        rows.append((len(rows), " ".join(filler[:6] + [rng.choice(own)] * rng.choice([0, 1, 1, 2]) + filler[6:])))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_links_complete_mentions_and_leave_other_numbers_alone(spark, corpus):
    field = P.fit_field(corpus)
    rows = [
        (1, "Call +49 (171) 555-7713 today. If busy, 171/555 7713 works too."),
        (2, "Card 4111 1111 1111 1111 was used; 4111.1111.1111.1111 was charged."),
        (3, "Write to jane@mail.example.com, that is jane (at) mail (dot) example.com"),
        (4, "Order 4111111111111112 of 20240131, 7713555 pieces"),
        (8, "4111111111111111 was charged, see 20240131111 4111111111111111"),
        (5, None),
        (6, ""),
        (7, "plain words"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.found for r in df.select("doc_id", P.personal_data("text", field).alias("found")).collect()}
    said = {d: [(s.kind, dict(rows)[d][s.start : s.end]) for s in spans if not s.by_rule] for d, spans in got.items()}
    assert said == {
        1: [("phone", "171/555 7713")],
        2: [("card", "4111.1111.1111.1111")],
        3: [("email", "jane (at) mail (dot) example.com")],
        8: [("card", "4111111111111111")],
        **{d: [] for d in (4, 5, 6, 7)},
    }
    own = corpus.select("text", P.personal_data("text", field).alias("found")).collect()
    assert all([(s.start, P.KINDS.index(s.kind), s.end) for s in r.found if s.by_rule] == plain_rules(r.text) for r in own)
    # What is added stands among digits that rules take for one overlong number: whole cards, ends of known phones.
    added = {(s.kind, r.text[s.start : s.end]) for r in own for s in r.found if not s.by_rule}
    assert all(luhn(said) if kind == "card" else said.startswith("555-") for kind, said in added)


def test_a_corpus_without_findings_labels_nothing(spark):
    for rows in ([], [("7713555 and 12345678901",)], [(None,)]):
        df = spark.createDataFrame(rows, "text string")
        assert all(not r[0] for r in df.select(P.personal_data("text", P.fit_field(df))).collect())
