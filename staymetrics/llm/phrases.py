"""Frequent phrases of each language, ranked by how much more often their words meet than chance has it.

Counting follows SON partitioning. Each block of texts is a shard and is mined completely, at a support
lowered in proportion to its share of the words: a phrase that is frequent overall must be frequent, by
that measure, in at least one shard. Shards share out three quarters of the support only, so what they find
must also exceed it by the last quarter, all shards together; that leaves out phrases that one shard has by
chance. The candidates are spread to all tasks as a bit table of fixed size, and one more pass counts exactly
those phrases over all texts. Phrases that share their bits with candidates are counted too and fall out by their
exact count. In a large corpus a shard is so small a part that its support reaches one. Then nothing can be
ruled out beforehand, and the last pass counts all.

Phrases travel as 64-bit hashes with their counts, packed by the partition that adds them up. Only frequent
ones are looked up again to get their words, each in one of the shards that have it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.llm.words import alphabet, mix, runs, text_blocks, text_bytes, words_of

LONGEST = 5
NO_LANGUAGE = "und"
_BREAKS = list(b".,;:!?\n\v\f\r")
_BLANKS = list(b" \t")
_WORDS = alphabet(_BLANKS + _BREAKS, fold_case=True)
_SHARD_BYTES = 16 << 20
_BLOCK_BYTES = 1 << 18  # hashing takes many times a text's size
_TABLE_BITS = 27  # 16 MB
_SEGMENT_BITS = 23
_FEW = 255
_ADD_AT_ONCE = 4_000_000
_AT_ONCE = 1 << 18
_SHARD_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_BREAK = np.isin(np.arange(256), _BREAKS)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Blocks of texts, ``_SHARD_BYTES`` to twice as much together, each list a shard. A rest joins the blocks before it,
    as a small shard would find everything frequent."""
    ready, held, size = [], [], 0
    for block in text_blocks(batches, limit=_SHARD_BYTES):
        length = pc.sum(pc.binary_length(block["text"])).as_py() or 0
        if held and size + length > _SHARD_BYTES:
            if ready:
                yield ready
            ready, held, size = held, [], 0
        held.append(block)
        size += length
    if ready or held:
        yield ready + held


def _shard_id(blocks: list[pa.RecordBatch]) -> int:
    """The same for the same texts, in any order. Never 0."""
    total = 0
    for block in blocks:
        data, at = text_bytes(block["text"])
        total += sum(zlib.crc32(data[a:b]) for a, b in pairwise(at.tolist()))
    return total & 0x7FFFFFFF | 1


class Block:
    """Words of a few texts: their hashes by language, and how many words each piece has from there on, up to
    ``LONGEST``. Only words of one piece form phrases."""

    def __init__(self, texts: pa.RecordBatch):
        langs = texts["lang"].dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        salts = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in self.langs], np.uint64)
        self.spelled = words_of(texts["text"], _WORDS)
        counts = self.spelled.counts()
        self.lang = np.repeat(langs.indices.to_numpy(), counts)
        self.words = mix(self.spelled.hashes + salts[self.lang])
        piece = np.cumsum(_IS_BREAK[self.spelled.data])[self.spelled.starts] + np.repeat(np.arange(len(texts)), counts)
        self.room = np.ones(len(piece), np.uint8)
        for k in range(1, LONGEST):
            self.room[:-k] += piece[:-k] == piece[k:]


class Shard:
    """Hashes, languages and room of all words of a shard. The texts are not kept."""

    def __init__(self, blocks: list[pa.RecordBatch]):
        self.langs = pa.chunked_array([block["lang"] for block in blocks]).unique().to_pylist()
        codes = {lang: code for code, lang in enumerate(self.langs)}
        # As long as there can be words. What is not written to takes no memory.
        most = sum(len(block) + pc.sum(pc.binary_length(block["text"])).as_py() for block in blocks) // 2 + 1
        found = [np.empty(most, kind) for kind in (np.uint64, np.min_scalar_type(len(codes)), np.uint8)]
        size = 0
        for block in map(Block, text_blocks(blocks, limit=_BLOCK_BYTES)):
            lang = np.array([codes[lang] for lang in block.langs])[block.lang]
            for whole, part in zip(found, (block.words, lang, block.room), strict=True):
                whole[size : size + len(part)] = part
            size += len(lang)
        self.words, self.lang, self.room = (whole[:size] for whole in found)


def _phrases(of: Block | Shard) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the hash of so many words from each word on, and whether they form a phrase. The next length
    overwrites the hashes, to save memory."""
    hashes = of.words.copy()
    for k in range(1, LONGEST + 1):
        last = len(hashes) - k + 1
        for start in range(0, last if k > 1 else 0, _AT_ONCE):
            some = slice(start, min(start + _AT_ONCE, last))
            hashes[some] = mix(hashes[some] * np.uint64(2 * k + 1) + of.words[some.start + k - 1 : some.stop + k - 1])
        yield k, hashes, of.room >= k


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, limit=_BLOCK_BYTES):
        words = words_of(block["text"], _WORDS)
        yield pa.record_batch([block["lang"], pa.array(words.counts(), pa.int64())], ["lang", "n"])


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _bit_rows(hashes: np.ndarray) -> pa.RecordBatch:
    """Places of hashes in the bit table, two for each, in one row for each segment of it."""
    bits = np.unique(_bit(np.concatenate([hashes, mix(hashes)])))
    segment = bits >> _SEGMENT_BITS
    at = runs(segment)
    inside = (bits & ((1 << _SEGMENT_BITS) - 1)).astype(np.uint32)
    parts = [part.tobytes() for part in np.split(inside, at[1:])] if len(at) else []
    return pa.record_batch([pa.array(segment[at], pa.int32()), pa.array(parts, pa.binary())], ["segment", "bits"])


_COUNTED = "part int, shard int, hashes binary, few binary, many binary"


def _packed(hashes: np.ndarray, shard: int, parts: int) -> pa.RecordBatch:
    """How often a shard has each hash, one row for each partition that adds them up. Partitions own ranges of hashes.
    Sorts in place, to save memory."""
    hashes.sort()
    bounds = np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)
    rows = []
    for part, own in enumerate(np.split(hashes, np.searchsorted(hashes, bounds))):
        if len(own):
            at = runs(own)
            counts = np.diff(np.append(at, len(own)))
            # One byte a count; the few larger ones follow in full.
            few = np.minimum(counts, _FEW).astype(np.uint8)
            rows.append((part, shard, own[at].tobytes(), few.tobytes(), counts[few == _FEW].tobytes()))
    part, shards, *binary = zip(*rows, strict=True) if rows else ((), (), (), (), ())
    columns = [pa.array(part, pa.int32()), pa.array(shards, pa.int32()), *(pa.array(x, pa.binary()) for x in binary)]
    return pa.record_batch(columns, ["part", "shard", "hashes", "few", "many"])


def _repeats(hashes: np.ndarray, least: int) -> np.ndarray:
    """Hashes that occur ``least`` times or more, without the first ``least - 1`` of each. Sorts in place."""
    hashes.sort()
    later = hashes[least - 1 :]
    return later[later == hashes[: len(later)]]


def _mine(totals: dict[str, int], support: int, parts: int):
    """Phrases that reach a shard's share of three quarters of the support, with the count from there on.

    All shares together stay below three quarters, so the counts of a frequent phrase add up to more than a quarter.
    """

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in map(Shard, _shards(batches)):
            sizes = np.bincount(shard.lang, minlength=len(shard.langs)).tolist()
            local = [max(1, -(-3 * support * size // max(1, 4 * totals[lang]))) for lang, size in zip(shard.langs, sizes, strict=True)]
            for _, hashes, real in _phrases(shard):
                yield _packed(np.concatenate([_repeats(hashes[real & (shard.lang == code)], least) for code, least in enumerate(local)]), 0, parts)

    return mine


def _in_shard(hashes: np.ndarray, shard: int | np.ndarray) -> np.ndarray:
    """Another hash for each shard; that of shard 0 is the phrase's own."""
    return hashes + np.asarray(shard).astype(np.uint64) * _SHARD_STEP if np.any(shard) else hashes


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _bit_rows(_in_shard(batch["id"].to_numpy().view(np.uint64), batch["shard"].to_numpy()))


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, bits in zip(batch["segment"].to_pylist(), batch["bits"].to_pylist(), strict=True):
            tables.setdefault(segment, np.zeros(1 << _SEGMENT_BITS, bool))[np.frombuffer(bits, np.uint32)] = True
    packed = [np.packbits(table).tobytes() for table in tables.values()]
    yield pa.record_batch([pa.array(list(tables), pa.int32()), pa.array(packed, pa.binary())], ["segment", "bits"])


def _bit_table(rows: DataFrame) -> Broadcast:
    """The union of all rows' places: ``2 ** _TABLE_BITS`` bits, whatever the size of the corpus."""
    segments = 1 << (_TABLE_BITS - _SEGMENT_BITS)
    table = np.zeros((segments, (1 << _SEGMENT_BITS) // 8), np.uint8)
    for segment, bits in rows.repartition(segments, "segment").mapInArrow(_unite, "segment int, bits binary").collect():
        table[segment] = np.frombuffer(bits, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(table.reshape(-1))


def _marked(table: Broadcast, hashes: np.ndarray) -> np.ndarray:
    bit_of = lambda bit: ((table.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1).astype(bool)
    marked = np.empty(len(hashes), bool)
    for start in range(0, len(hashes), _AT_ONCE):
        some = hashes[start : start + _AT_ONCE]
        found = bit_of(_bit(some))
        found[found] = bit_of(_bit(mix(some[found])))
        marked[start : start + len(some)] = found
    return marked


def _deal(table: Broadcast | None, parts: int):
    """Counts of all marked phrases of each shard, or of all. Single words need no look-up, so they name no shard."""

    marked = lambda hashes: hashes if table is None else hashes[_marked(table, hashes)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _shards(batches):
            own_id = _shard_id(blocks)
            for k, hashes, real in _phrases(Shard(blocks)):
                yield _packed(marked(hashes[real]), own_id if k > 1 else 0, parts)

    return deal


def _merged(columns: list[list[np.ndarray]], least: int = 1) -> list[list[np.ndarray]]:
    """Distinct hashes with the sum of their counts, if ``least`` or more, and one of their shards. Empties the given
    lists and takes a sixteenth of the hashes at a time, to save memory."""
    whole = []
    for column in columns:
        whole.append(np.concatenate(column))
        column.clear()
    hashes, counts, shards = whole
    slot = hashes.astype(np.uint8) & 15
    out = [[column[:0]] for column in whole]
    for one in range(16):
        own = np.flatnonzero(slot == one)
        own = own[np.argsort(hashes[own])]
        at = runs(hashes[own])
        if len(at):
            total = np.add.reduceat(counts[own], at)
            often = total >= least
            first = own[at[often]]
            for column, values in zip(out, (hashes[first], total[often], shards[first]), strict=True):
                column.append(values)
    return out


def _add(support: int):
    """Phrases of one partition with their exact counts and one of their shards, if frequent."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, known, waiting = [[np.zeros(0, kind)] for kind in (np.uint64, np.int64, np.int32)], 0, 0
        for batch in batches:
            (hashes, at), (few, _), (many, _) = (text_bytes(batch[c]) for c in ("hashes", "few", "many"))
            count = few.astype(np.int64)
            count[few == _FEW] = many.view(np.int64)
            shard = np.repeat(batch["shard"].to_numpy(), np.diff(at) // 8)
            for column, values in zip(columns, (hashes.view(np.uint64), count, shard), strict=True):
                column.append(values)
            waiting += len(count)
            del hashes, few, many, count, shard, values
            if waiting > max(_ADD_AT_ONCE, known):
                columns = _merged(columns)
                known, waiting = sum(map(len, columns[0])), 0
        h, c, s = map(np.concatenate, _merged(columns, support))
        yield pa.record_batch([pa.array(h.view(np.int64)), pa.array(c), pa.array(s)], ["id", "f", "shard"])

    return add


_SPELLED = "id long, lang string, phrase string, first array<long>, rest array<long>"


def _spell(table: Broadcast, anywhere: bool):
    """Words of each phrase of two words or more that is marked for its shard, or ``anywhere``, with the ids of both
    parts of each cut. Takes a few texts at a time, as no phrase goes beyond one."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for blocks in _shards(batches):
            own_id = 0 if anywhere else _shard_id(blocks)
            for block in map(Block, text_blocks(blocks, limit=_BLOCK_BYTES)):
                hashes_of, text = {}, block.spelled
                for k, hashes, real in _phrases(block):
                    hashes_of[k] = hashes.copy()
                    if k == 1:
                        continue
                    places = np.flatnonzero(real)
                    places = places[_marked(table, _in_shard(hashes[places], own_id))]
                    new, one = np.unique(hashes[places], return_index=True)
                    fresh = ~np.isin(new, known)
                    places, new = places[one[fresh]], new[fresh]
                    if not len(new):
                        continue
                    known = np.concatenate([known, new])
                    phrases = [b" ".join(text.data[text.starts[i] : text.ends[i]].tobytes() for i in range(p, p + k)).lower().decode() for p in places]
                    first = np.stack([hashes_of[cut][places].view(np.int64) for cut in range(1, k)], 1)
                    rest = np.stack([hashes_of[k - cut][places + cut].view(np.int64) for cut in range(1, k)], 1)
                    at = pa.array(np.arange(len(places) + 1) * (k - 1), pa.int32())
                    langs = pa.array(block.langs, pa.string()).take(pa.array(block.lang[places]))
                    lists = [pa.ListArray.from_arrays(at, pa.array(part.reshape(-1))) for part in (first, rest)]
                    yield pa.record_batch([pa.array(new.view(np.int64)), langs, pa.array(phrases, pa.string()), *lists], ["id", "lang", "phrase", "first", "rest"])

    return spell


def phrase_scores(documents: DataFrame, support: int = 100, top: int | None = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: phrases of two to five words seen ``support`` times or more.

    Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, pieces into words at spaces and tabs, with
    A-Z lower-cased. All counts are exact and per ``lang`` (null: ``und``), overlaps included: ``n`` words in all,
    ``a`` places of the phrase, ``l`` and ``r`` of its two parts at the cut with the lowest score,
    ``floor(1000 * a * n / (l * r))``; of equal ones the first. A phrase inside a longer one that is seen as often
    says nothing of its own and is left out. ``rank`` orders each language by score, then ``a``, both descending,
    then by phrase; the first ``top`` are returned, or all for None. Null texts are empty. Repeated rows count
    each time. Other columns are ignored.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sizes = rows.mapInArrow(_count_words, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n")).checkpoint()
    totals = dict(sizes.collect())  # one row a language
    candidates = None
    if 3 * support * _SHARD_BYTES / 6 > 4 * max(totals.values(), default=0):  # about six bytes a word
        mined = rows.mapInArrow(_mine(totals, support, parts), _COUNTED).repartitionById(parts, F.col("part"))
        candidates = _bit_table(mined.mapInArrow(lambda batches: _mark(_add(support // 4 + 1)(batches)), "segment int, bits binary"))
    dealt = rows.mapInArrow(_deal(candidates, parts), _COUNTED)
    frequent = dealt.repartitionById(parts, F.col("part")).mapInArrow(_add(support), "id long, f long, shard int").checkpoint()

    def in_words(found: DataFrame, anywhere: bool) -> DataFrame:
        marks = _bit_table(found.select("id", (F.lit(0) if anywhere else F.col("shard")).alias("shard")).mapInArrow(_mark, "segment int, bits binary"))
        spelled = rows.mapInArrow(_spell(marks, anywhere), _SPELLED).groupBy("id").agg(*[F.any_value(c).alias(c) for c in ("lang", "phrase", "first", "rest")])
        return spelled.join(found.select("id", F.col("f").alias("a")), "id")

    several = frequent.where("shard != 0")
    phrases = in_words(several, anywhere=False).checkpoint()
    # Texts that come in other blocks when they are read again may leave a phrase outside its shard.
    lost = several.join(phrases, "id", "left_anti")
    if not lost.isEmpty():
        phrases = phrases.union(in_words(lost, anywhere=True))
    cuts = phrases.select("id", "lang", "phrase", "a", F.size("first").alias("cuts"), F.posexplode(F.arrays_zip("first", "rest")).alias("cut", "parts"))
    first, rest = (frequent.select(F.col("id").alias(f"{name}_id"), F.col("f").alias(name)) for name in ("l", "r"))
    cuts = cuts.join(first, F.col("parts.first") == F.col("l_id")).join(rest, F.col("parts.rest") == F.col("r_id")).checkpoint()
    # A phrase as frequent as a longer one around it is as frequent as one with a single word more.
    shorter = F.when((F.col("cut") == F.col("cuts") - 1) & (F.col("l") == F.col("a")), F.col("l_id"))
    later = F.when((F.col("cut") == 0) & (F.col("r") == F.col("a")), F.col("r_id"))
    inside = cuts.select(F.explode(F.array(shorter, later)).alias("id")).where("id is not null").distinct()

    n = spark.createDataFrame(list(totals.items()), "lang string, n long")
    exact = cuts.join(inside, "id", "left_anti").join(F.broadcast(n), "lang")
    for name in "alrn":
        exact = exact.withColumn(f"{name}_", F.col(name).cast("decimal(19,0)"))
    scored = exact.withColumn("score", F.expr("(a_ * n_ * 1000) div (l_ * r_)"))
    lowest = scored.groupBy("id").agg(*[F.any_value(c).alias(c) for c in ("lang", "phrase", "a", "n")], F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")).cast("long")
    out = lowest.select("lang", rank.alias("rank"), "phrase", "a", "low.l", "low.r", "n", "low.score")
    return out if top is None else out.where(F.col("rank") <= top)
