"""Threshold-scaled fingerprints of texts, built from SQL functions alone.

A fingerprint keeps every five-word shingle hash below a fixed share of the hash range. The share
does not depend on the text, so fingerprints of very unequal texts compare directly: the part of one
found in the other estimates containment, and the union of two is the fingerprint of both texts
together. A text without any hash below the threshold keeps its smallest one, so that only texts
without words have an empty fingerprint.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5
KEPT_SHARE = 1 / 8
_BELOW = int(-(2**63) + 2**64 * KEPT_SHARE)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of a text column: ascending distinct hashes."""
    clean = df.withColumn("_words", F.split(F.trim(F.translate(text, "\t\n\x0b\f\r", "     ")), " +"))
    hashed = clean.withColumn(
        "_hashes",
        F.when(F.element_at("_words", 1) == "", F.array().cast("array<bigint>")).otherwise(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size("_words") - (SHINGLE - 1), F.lit(1))),
                lambda i: F.xxhash64(F.slice("_words", i, SHINGLE)),
            )
        ),
    )
    low = hashed.withColumn("_low", F.filter("_hashes", lambda h: h < _BELOW))
    smallest = F.when(F.size("_hashes") == 0, F.col("_hashes")).otherwise(F.array(F.array_min("_hashes")))
    kept = F.when(F.size("_low") == 0, smallest).otherwise(F.array_sort(F.array_distinct("_low")))
    return low.withColumn(name, kept).drop("_words", "_hashes", "_low")


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of two texts taken together."""
    both = F.array_sort(F.array_union(a, b))
    low = F.filter(both, lambda h: h < _BELOW)
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has; 1 for an empty ``a``."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity; 1 for two empty fingerprints."""
    common = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(common / (F.size(a) + F.size(b) - common))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.hex(h))), " ")


def with_following(df: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """``df`` with ``next_<column>``: values of the row after it in descending ``order``, the last row
    being followed by the first.

    Rows are dealt over ranges of ``order`` of about equal size, and the first row of each range is
    also sent to the range before, so no task sees more than its range. Rows with equal ``order`` are
    taken by their columns; rows without a value come last.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = sorted(set(df.agg(F.percentile_approx(order, shares, 1000)).first()[0] or []))
    place = F.coalesce(F.col(order), F.lit(-(2**63)))
    ranged = df.withColumn("_range", F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b < place)))
    # One row per range.
    tops = sorted((r["_range"], r.top) for r in ranged.groupBy("_range").agg(F.max(place).alias("top")).collect())
    if not tops:
        return df.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    first = F.create_map(*chain.from_iterable((F.lit(r), F.lit(top)) for r, top in tops))
    before = F.create_map(*chain.from_iterable((F.lit(r), F.lit(tops[(i + 1) % len(tops)][0])) for i, (r, _) in enumerate(tops)))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    visit = F.struct(before[F.col("_range")].alias("range"), F.lit(True).alias("guest"))
    seats = F.when(place == first[F.col("_range")], F.array(own, visit)).otherwise(F.array(own))
    seated = ranged.withColumn("_seat", F.explode(seats))
    rows = Window.partitionBy("_seat.range").orderBy("_seat.guest", F.desc_nulls_last(order), *columns)
    return (
        seated.select("*", *(F.lead(c).over(rows).alias(f"next_{c}") for c in columns))
        .where(~F.col("_seat.guest"))
        .drop("_range", "_seat")
    )


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, to see how they follow a known change.

    The edited text has its last third replaced by the beginning of the next document in descending
    ``doc_id`` order. Returns ``doc_id``, ``text``, ``edited``, ``fingerprint``, ``edited_fingerprint``
    and ``next_fingerprint`` for every row; a null text counts as empty and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    paired = with_following(with_fingerprint(texts, "text", "fingerprint"), "doc_id", ["text", "fingerprint"])
    replaced = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - replaced), F.substring("next_text", F.lit(1), replaced))
    return with_fingerprint(paired.withColumn("edited", edited).drop("next_text"), "edited", "edited_fingerprint")
