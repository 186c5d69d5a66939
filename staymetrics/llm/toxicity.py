"""Toxicity scores from restored text.

Disguised words are restored first (see ``deobfuscate``). Evidence is then looked up per word and summed
over the distinct words of a text: whole words and word beginnings that labelled toxic texts have more
often than clean ones. It is learned from all labelled texts, and each family of near copies counts as one
text: its members share that weight. Tasks add up their own texts, so only sums are shuffled.

A feature seen in few texts may be toxic by chance. Its evidence is therefore weighted by the chance
that it is a telling one: features are a mixture of neutral ones, whose share of toxic texts scatters
around that of all texts, and telling ones, which are mostly seen in toxic texts. So rare features
count little alone, but several of them add up.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.llm.deobfuscate import SPACED_OUT, SPACED_OUT_RUN, character_costs, plain_words
from staymetrics.llm.words import FOLDED_WORDS, runs, text_blocks, words_of

_BEGINNINGS = (4, 5, 6)
_WORDS_OF_BEGINNING = 3
_CLEAN_SCORE = 0.02
_TELLING = (9.0, 1.0)  # toxic and clean texts that a telling feature starts with
_SCATTER = 5.0  # texts that a neutral feature starts with, toxic at the share of all texts
_LEAST_CHANCE = 0.01
_KNOWN_FIELDS = 300_000


@dataclass(frozen=True)
class ToxicityModel:
    """``evidence``: by how much a feature raises the log-odds that a text is toxic."""

    costs: np.ndarray
    evidence: dict[str, float]


def features(word: str) -> list[str]:
    """The whole word, and its beginnings marked by a dash."""
    return [word, *(f"{word[:n]}-" for n in _BEGINNINGS if len(word) > n)]


def _fields(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Stretches between white space, with spaced-out runs repeated as one stretch, and their rows."""
    fields = pc.ascii_split_whitespace(texts)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(fields).to_numpy())
    flat, more, of = fields.flatten(), [], []
    for row in np.flatnonzero(pc.match_substring_regex(texts, SPACED_OUT).to_numpy(zero_copy_only=False)):
        for run in SPACED_OUT_RUN.findall(texts[row].as_py()):
            more.append(run)
            of.append(row)
    return np.concatenate([rows, np.array(of, np.int64)]), pa.concat_arrays([flat, pa.array(more, flat.type)]).dictionary_encode()


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hash of each text's three-word runs. Near copies mostly agree on it."""
    for block in text_blocks(batches):
        words = words_of(block["text"], FOLDED_WORDS)
        family = np.zeros(len(block), np.uint64)
        for width in (1, 3):  # texts of fewer than three words go by their words
            hashes, rows, _ = words.windows(width)
            at = runs(rows)
            if len(at):
                family[rows[at]] = np.minimum.reduceat(hashes, at)
        yield pa.record_batch([block["doc_id"], pa.array(family.view(np.int64))], ["doc_id", "family"])


def _count_features(costs: np.ndarray):
    """Toxic and clean texts that have each feature, by their weight, for the texts of one task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[str]] = {}
        sums: tuple[defaultdict[str, float], ...] = (defaultdict(float), defaultdict(float))

        def summed() -> Iterator[pa.RecordBatch]:
            for toxic, found in enumerate(sums):
                weights = pa.array(found.values(), pa.float64())
                none = pa.array(np.zeros(len(found)))
                yield pa.record_batch([pa.array(found.keys(), pa.string()), *((weights, none) if toxic else (none, weights))], ["feature", "t", "c"])
                found.clear()

        for block in text_blocks(batches):
            places, fields = _fields(block["text"])
            distinct = fields.dictionary.to_pylist()
            if len(known) + len(distinct) > _KNOWN_FIELDS:
                known.clear()
            for field in distinct:
                if field not in known:
                    known[field] = [f for w in plain_words(field, costs) for f in features(w)] if field else []
            own: list[set[str]] = [set() for _ in range(len(block))]
            for row, field in zip(places.tolist(), fields.indices.to_pylist(), strict=True):
                own[row].update(known[distinct[field]])
            for found, toxic, weight in zip(own, block["toxic"].to_pylist(), block["weight"].to_pylist(), strict=True):
                total = sums[toxic]
                for feature in found:
                    total[feature] += weight
            if sum(map(len, sums)) > _KNOWN_FIELDS:
                yield from summed()
        yield from summed()

    return count


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y) for x, y in zip(a, b, strict=True)])


def feature_weights(toxic: np.ndarray, clean: np.ndarray, features: np.ndarray, share: float) -> np.ndarray:
    """Evidence of a feature seen in so many toxic and clean texts, where ``features`` features were seen
    in just as many and ``share`` of all texts is toxic."""
    first = np.zeros(1)
    likelihood = [
        _log_beta(toxic + a, clean + b) - _log_beta(first + a, first + b)
        for a, b in (_TELLING, (_SCATTER * share, _SCATTER * (1 - share)))
    ]
    ratio, part = likelihood[0] - likelihood[1], 0.01
    for _ in range(200):
        chance = 1 / (1 + np.exp(-np.clip(ratio + math.log(part / (1 - part)), -500, 500)))
        part = (chance @ features + 0.5) / (features.sum() + 1)
    odds = (toxic + _TELLING[0]) / (clean + _TELLING[1]) * (1 - share) / share
    return np.where((chance > _LEAST_CHANCE) & (odds > 1), np.log1p(chance * (odds - 1)), 0)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the ``documents`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1."""
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    costs = character_costs(documents)
    marks = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    members = texts.mapInArrow(_families, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, family long").join(marks, "doc_id")
    families = members.groupBy("family", "toxic").agg((1 / F.count("*")).alias("weight"))
    weights = members.join(families, ["family", "toxic"]).groupBy("doc_id", "toxic").agg(F.max("weight").alias("weight")).checkpoint()
    totals = dict(weights.groupBy("toxic").count().collect())
    if len(totals) < 2:
        return ToxicityModel(costs, {})
    sums = texts.join(weights, "doc_id").select("text", "toxic", "weight").mapInArrow(_count_features(costs), "feature string, t double, c double")
    counts = sums.groupBy("feature").agg(*[F.round(F.sum(x)).cast("long").alias(x) for x in "tc"]).where("t + c > 0").checkpoint()
    alike = counts.where("feature not like '%-'").groupBy("t", "c").count().collect()
    toxic, clean, n = np.array(alike, float).reshape(-1, 3).T
    weights = feature_weights(toxic, clean, n, totals[1] / (totals[0] + totals[1]))
    telling = {(r.t, r.c): float(w) for r, w in zip(alike, weights, strict=True) if w > 0 and r.t > 1}
    if not telling:
        return ToxicityModel(costs, {})
    table = counts.sparkSession.createDataFrame([(t, c, w) for (t, c), w in telling.items()], "t long, c long, weight double")
    evidence = dict(counts.join(F.broadcast(table), ["t", "c"]).select("feature", "weight").collect())
    # A beginning says more than the words it was seen in only if there are several of them.
    words = Counter(b for f, w in evidence.items() if w > 1 and not f.endswith("-") for b in features(f)[1:])
    return ToxicityModel(costs, {f: w for f, w in evidence.items() if not f.endswith("-") or words[f] >= _WORDS_OF_BEGINNING})


def score_texts(texts: pa.Array, model: ToxicityModel, known: dict[str, dict[str, float]]) -> np.ndarray:
    """Scores from 0 to 1; ``known`` keeps the telling words of stretches seen before."""
    rows, fields = _fields(texts.fill_null(""))
    distinct = fields.dictionary.to_pylist()
    if len(known) + len(distinct) > _KNOWN_FIELDS:
        known.clear()
    for field in distinct:
        if field not in known:
            found = {w: max(model.evidence.get(f, 0.0) for f in features(w)) for w in plain_words(field, model.costs)} if field else {}
            known[field] = {w: weight for w, weight in found.items() if weight}
    telling, places = np.array([bool(known[f]) for f in distinct], bool), fields.indices.to_numpy()
    hits = np.flatnonzero(telling[places])
    words: dict[int, dict[str, float]] = defaultdict(dict)
    for row, place in zip(rows[hits].tolist(), places[hits].tolist(), strict=True):
        words[row].update(known[distinct[place]])
    odds = np.full(len(texts), math.log(_CLEAN_SCORE / (1 - _CLEAN_SCORE)))
    for row, found in words.items():
        odds[row] += sum(found.values())
    return 1 / (1 + np.exp(-odds))


def toxicity_column(text: Column | str, model: ToxicityModel, documents: DataFrame) -> Column:
    """Score of a text column, from 0 to 1 with 1 for toxic. Null and empty texts score as clean."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, dict[str, float]] = {}
        for column in batches:
            blocks = text_blocks([pa.record_batch([column], ["text"])])
            yield pa.array(np.concatenate([np.zeros(0), *(score_texts(b["text"], shared.value, known) for b in blocks)]))

    return score(text)
