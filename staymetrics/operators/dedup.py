"""Removal of repeated rows.

Copies of one record share a key and are identical, so keeping any one of them is exact. The
aggregation behind ``dropDuplicates`` combines copies map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value, for tables whose rows with equal keys are copies."""
    return df.dropDuplicates(list(keys))


def dedup_exact(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal."""
    return df.distinct()


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` columns giving each row's place in the files it was read from.

    ``df`` must be a direct file read (the hidden ``_metadata`` column is only available there).
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the whole row that comes last by ``order``; a NULL key part is a key value.

    Implemented as ``max_by`` over a struct of the row, so it aggregates map-side.
    """
    values = [c for c in df.columns if c not in keys and c not in order]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
    out = df.groupBy(*keys).agg(latest.alias("_last"))
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])
