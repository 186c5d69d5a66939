"""Exact Jaccard join of documents on distinct word shingles, reported as linked groups.

Two sets with similarity of at least s and sizes a and b differ in at most (a + b)(1 - s) / (1 + s)
shingles. Within a band of sizes that bound is H, so when shingles are dealt over segments by hash:

- of H + 1 segments at least one is the same in both sets, or
- of (H + 1) / 2 segments at least one differs by a single shingle, which both sets show when every
  segment is also indexed with each of its shingles left out.

``_segments`` picks the cheaper of the two for each band from the index entries it needs and the
unrelated texts it would bring together. The second kind gets some segments more than it needs, so
that each set can leave out its smallest ones, which unrelated texts share most easily.

Documents that share an entry form loose groups. Each partition of the index passes on one link a document
at most, to the smallest one it is connected with there, and where a document's links come together one of them
is left, so a large group has as many links as documents and not more with every partition. Inside loose groups, whole shingle sets are compared
exactly, in blocks of bounded size, and only the groups found in a block leave it, never its pairs. Of equal
sets only the one with the smallest id is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.llm.hash_exchange import DEALT, deal_documents, deal_hashes, dealt, entries_of
from staymetrics.llm.words import FOLDED_WORDS, mix, runs, text_blocks, words_of
from staymetrics.operators.components import connected_components

_BAND_GROWTH = 1.5
_SHARED = 0.5  # share of shingles that unrelated texts on one subject have in common
_CANDIDATE_COST = 1000  # a needless comparison, in index entries
_SPARE = 0.1  # segments beyond those needed, for each shingle that may differ
_SALTS = 16
_RANGES = 8
_ROWS_AT_ONCE = 64
_BLOCK_SETS = 256
_BLOCK_SHINGLES = 1 << 20


@dataclass(frozen=True)
class Likeness:
    """Sets of ``width``-word shingles are linked if they share at least ``same`` of every ``of``."""

    width: int
    same: int
    of: int

    @property
    def smallest(self) -> int:
        """Below this size only equal sets are linked."""
        return -(-self.same // (self.of - self.same))

    def differ(self, sizes: int) -> int:
        """In how many shingles linked sets can differ that have ``sizes`` together."""
        return sizes * (self.of - self.same) // (self.of + self.same)


@lru_cache(maxsize=1024)
def _band(like: Likeness, k: int) -> tuple[int, int]:
    """Smallest size of band ``k`` and of the next one. Linked sets lie in one band or in neighbouring ones."""
    low = _band(like, k - 1)[1] if k else like.smallest
    return low, max(int(low * _BAND_GROWTH), -(-low * like.of // like.same))


@lru_cache(maxsize=1024)
def _segments(like: Likeness, k: int) -> tuple[int, bool]:
    """Number of segments of band ``k``, and whether they are indexed with one shingle left out."""
    low, high = _band(like, k)
    differ = like.differ(2 * (high - 1))
    size = (low + high) / 2
    whole, loose = differ + 1, differ // 2 + 1 + int(differ * _SPARE)
    cost_whole = whole * (1 + _CANDIDATE_COST * _SHARED ** (size / whole))
    cost_loose = loose + size + _CANDIDATE_COST * (loose + size) * _SHARED ** (size / loose)
    return (loose, True) if cost_loose < cost_whole else (whole, False)


def _entries(shingles: np.ndarray, like: Likeness, k: int) -> np.ndarray:
    """Index entries of a sorted set under the segments of band ``k``."""
    count, left_out = _segments(like, k)
    segment = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    codes = mix(shingles)
    bounds = np.searchsorted(segment, np.arange(count + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
    totals = sums[bounds[1:]] - sums[bounds[:-1]]
    names = np.arange(count, dtype=np.uint64) + np.uint64((k + 1) << 32)
    if left_out:
        # A linked set differs by two or more shingles in at most half as many segments as it has shingles
        # that differ. All others match, and the largest match is no smaller than ``least``.
        largest = min(len(shingles) * like.of // like.same, _band(like, k)[1] - 1)
        matching = count - like.differ(len(shingles) + largest) // 2
        sizes = np.diff(bounds)
        least = np.partition(sizes, matching - 1)[matching - 1] - 1
        part = sizes[segment] > least
        return np.concatenate([mix(mix(names) + totals)[sizes >= least], mix(mix(names[segment]) + totals[segment] - codes)[part]])
    # Two sets may agree in an empty segment alone. Then every other segment differs by exactly one
    # shingle, so the next one with each shingle left out stands in for the empty one.
    empty = np.flatnonzero(bounds[1:] == bounds[:-1])
    out = [np.delete(mix(mix(names) + totals), empty)]
    for e in empty:
        following = (e + 1) % count
        own = codes[bounds[following] : bounds[following + 1]]
        name = mix(names[e : e + 1] + np.uint64(1 << 62))
        out.append(mix(name + totals[following] - np.append(own, np.uint64(0))))
    return np.concatenate(out)


def _sets(block: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every row."""
    words = words_of(block["text"], FOLDED_WORDS)
    hashes, rows, _ = words.windows(width)
    at = np.searchsorted(rows, np.arange(len(block) + 1))
    for row, count in enumerate(words.counts()):
        if 0 < count < width:
            whole = np.zeros(1, np.uint64)
            for word in range(words.first[row], words.first[row + 1]):
                whole = mix(whole + words.hashes[word : word + 1])
            yield whole
        else:
            own = np.sort(hashes[at[row] : at[row + 1]])
            yield own[runs(own)]


def _digest(shingles: np.ndarray) -> bytes:
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)]).tobytes()


def _profile(width: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [(len(s), _digest(s)) for s in _sets(block, width)]
            sizes, digests = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([block["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())], ["doc_id", "n_shingles", "digest"])

    return profile


def _index(parts: int, like: Likeness):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            docs, entries = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for doc, shingles in zip(block["doc_id"].to_pylist(), _sets(block, like.width), strict=True):
                if len(shingles) < like.smallest:
                    continue
                k = 0
                while _band(like, k)[1] <= len(shingles):
                    k += 1
                own = [_entries(shingles, like, k)]
                if like.of * len(shingles) >= like.same * _band(like, k)[1]:
                    own.append(_entries(shingles, like, k + 1))
                entries += own
                docs.append(np.full(sum(map(len, own)), doc))
            # Only the smallest document of an entry goes on to its partition; the others are tied to it here.
            links, distinct, smallest = _meetings(np.concatenate(docs), np.concatenate(entries))
            yield dealt([*((part + parts, *packed) for part, *packed in _deal_links(links, parts)), *deal_hashes(smallest, distinct, parts)])

    return index


def _smallest_connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents in ``a`` and ``b``, with the smallest one that each is connected with through pairs."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    label = np.arange(len(ids))
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        np.minimum.at(lower, b, label[a])
        np.minimum.at(lower, label, lower)
        lower = lower[lower]
        if (lower == label).all():
            return ids, ids[label]
        label = lower


def _meetings(docs: np.ndarray, entries: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
    """``((node, group), entries, smallest)``: documents that share entries with the smallest one they are
    connected with, and the distinct entries with their smallest documents."""
    order = np.argsort(entries)
    docs, entries = docs[order], entries[order]
    at = runs(entries)
    if not len(at):
        return (docs, docs), entries, docs
    smallest = np.minimum.reduceat(docs, at)
    lowest = np.repeat(smallest, np.diff(np.append(at, len(docs))))
    apart = lowest != docs
    node, group = _smallest_connected(docs[apart], lowest[apart])
    return (node[node != group], group[node != group]), entries[at], smallest


def _deal_links(links: tuple[np.ndarray, np.ndarray], parts: int) -> list[tuple[int, bytes, bytes, bytes]]:
    node, group = links
    return deal_documents(node, group.view(np.uint64), parts)


def _meet(parts: int):
    """Links between documents that share an entry, packed by the linked document's partition."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(_RANGES)]
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                some = batch.slice(start, _ROWS_AT_ONCE)
                tied = pc.greater_equal(some["part"], parts)
                found = some.filter(tied)
                yield found.set_column(0, "part", pc.subtract(found["part"], pa.scalar(parts, pa.int32())))
                docs, entries = entries_of(some.filter(pc.invert(tied)))
                of = (entries >> np.uint64(20)) % np.uint64(_RANGES)
                for r in range(_RANGES):
                    held[r].append((docs[of == r], entries[of == r]))
        # Equal entries fall into one range, so ranges are settled one after another.
        links = []
        while held:
            docs, entries = (np.concatenate(part) for part in zip(*held.pop() or [(np.zeros(0, np.int64), np.zeros(0, np.uint64))], strict=True))
            links.append(_meetings(docs, entries)[0])
        node, group = _smallest_connected(*(np.concatenate(part) for part in zip(*links, strict=True)))
        yield dealt(_deal_links((node[node != group], group[node != group]), parts))

    return meet


def _fewest_links(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One link for each document in ``(node, group)`` pairs, to the smallest one they connect it with."""
    node = group = np.zeros(0, np.int64)
    for more in pairs:
        node, group = _smallest_connected(*(np.concatenate(both) for both in zip((node, group), more, strict=True)))
    moved = node != group
    return pa.record_batch([pa.array(group[moved]), pa.array(node[moved])], ["group", "node"])


def _distinct_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacked = (entries_of(batch) for batch in batches)
    yield _fewest_links((node, group.view(np.int64)) for node, group in unpacked)


def _links_of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _fewest_links((batch["node"].to_numpy(), batch["group"].to_numpy()) for batch in batches)


def _with_sets(width: int):
    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = pa.array([s.tobytes() for s in _sets(block, width)], pa.binary())
            yield pa.record_batch([block["doc_id"], block["loose"], block["blocks"], sets], ["doc_id", "loose", "blocks", "shingles"])

    return with_sets


def linked_groups(sets: list[np.ndarray], like: Likeness) -> np.ndarray:
    """For each set the first set that it is linked with, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    shingles, member = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles)
    at = runs(shingles[order])
    column = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(order))))
    shared = np.diff(np.append(at, len(order)))[column] > 1
    column, member = np.unique(column[shared], return_inverse=True)[1], member[order][shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, (4 << 20) // len(sets))
    for start in range(0, column[-1] + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [start, start + step])
        part = np.zeros((len(sets), step), np.float32)
        part[member[a:b], column[a:b] - start] = 1
        common += part @ part.T
    both = common.astype(np.int64)
    linked = like.of * both >= like.same * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    labels = np.arange(len(sets))
    while True:
        lower = np.where(linked, labels[None, :], len(sets)).min(1)
        if (lower == labels).all():
            return labels
        labels = lower[lower]


def _compare(like: Likeness):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups inside each block; rows of one block follow each other."""
        key, docs, sets = None, [], []

        def found() -> pa.RecordBatch:
            labels = linked_groups(sets, like)
            ids = np.array(docs)
            group, node = ids[labels], ids
            moved = group != node
            return pa.record_batch([pa.array(group[moved]), pa.array(node[moved])], ["group", "node"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] != key:
                    if len(sets) > 1:
                        yield found()
                    key, docs, sets = row["key"], [], []
                docs.append(row["doc_id"])
                sets.append(np.frombuffer(row["shingles"], np.uint64))
        if len(sets) > 1:
            yield found()

    return compare


_PAIRS = "`group` long, node long"


def _components(pairs: DataFrame) -> DataFrame:
    """``(node, component)`` of every document named in ``pairs``."""
    pairs = pairs.distinct().checkpoint()
    nodes = pairs.select("node").union(pairs.select("group")).distinct()
    members = pairs.union(pairs.select("group", F.col("group").alias("node"))).distinct()
    return connected_components(nodes, members)


def jaccard_groups(documents: DataFrame, width: int = 3, similarity: float = 0.9) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``similarity``, from 0.5 to below 1. Words are maximal runs without ASCII white space, with A-Z
    lower-cased. A text of fewer than ``width`` words has one shingle, its whole sequence; a null or
    blank text has none and is linked with nothing.
    ``component_id`` is the smallest ``doc_id`` reachable by links, the document itself included.
    Rows that repeat a ``doc_id`` count as one document that has the links of all its texts. A row
    without ``doc_id`` is linked with nothing and has no component. Other columns are ignored.
    """
    if not 0.5 <= similarity < 1:
        raise ValueError(f"similarity must be from 0.5 to below 1, not {similarity}")
    like = Likeness(width, *Fraction(str(similarity)).as_integer_ratio())
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    profile = rows.mapInArrow(_profile(width), "doc_id long, n_shingles long, digest binary").checkpoint()
    filled = profile.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Only documents with an equal set need a look at their class. A class may be very large, so its rows are spread.
    salt = F.pmod(F.col("doc_id"), F.lit(_SALTS)).alias("salt")
    salted = classes.where("first < last").select("digest", "first", F.explode(F.array(*[F.lit(s).cast("long") for s in range(_SALTS)])).alias("salt"))
    copies = filled.select("digest", "doc_id", salt).join(salted, ["digest", "salt"])
    copies = copies.where("doc_id > first").select(F.col("first").alias("group"), F.col("doc_id").alias("node")).distinct().checkpoint()

    known = rows.where(F.col("doc_id").isNotNull())
    per_doc = profile.groupBy("doc_id").agg(F.sum("n_shingles").alias("size"), (F.min("digest") != F.max("digest")).alias("several"))
    # Of equal sets the smallest id stands for all. Ids with other texts besides stay.
    alike = copies.select(F.col("node").alias("doc_id")).join(per_doc.where("several"), "doc_id", "left_anti").distinct()
    index = known.join(alike, "doc_id", "left_anti").mapInArrow(_index(parts, like), DEALT).repartitionById(parts, F.col("part") % parts)
    met = index.mapInArrow(_meet(parts), DEALT).repartitionById(parts, F.col("part")).mapInArrow(_distinct_links, _PAIRS)
    loose = _components(met).select(F.col("node").alias("doc_id"), F.col("component").alias("loose"))
    sized = loose.join(per_doc, "doc_id")
    blocks = sized.groupBy("loose").agg(F.count("*").alias("sets"), F.sum("size").alias("size")).where("sets > 1")
    blocks = blocks.select("loose", F.greatest(F.ceil(F.col("sets") / _BLOCK_SETS), F.ceil(F.col("size") / _BLOCK_SHINGLES)).cast("int").alias("blocks"))
    sets = known.join(loose.join(blocks, "loose"), "doc_id").mapInArrow(_with_sets(width), "doc_id long, loose long, blocks int, shingles binary")

    # Every two blocks of a loose group meet once.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    partners = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    met_sets = sets.withColumn("own", own).select("doc_id", "shingles", "loose", "own", F.explode(partners).alias("other"))
    key = F.concat_ws("-", "loose", F.least("own", "other"), F.greatest("own", "other"))
    keyed = met_sets.select(key.alias("key"), "doc_id", "shingles").repartition("key").sortWithinPartitions("key")
    linked = keyed.mapInArrow(_compare(like), _PAIRS)

    # A document of a large group is linked in many blocks.
    linked = linked.union(copies).repartition("node").mapInArrow(_links_of_pairs, _PAIRS)
    components = _components(linked).select(F.col("node").alias("doc_id"), "component")
    return profile.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
