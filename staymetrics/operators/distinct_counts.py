"""Distinct counts per group without gathering a group in one task.

Rows are first combined per (group, value) pair, so a value that repeats costs one row, and the pairs are
then counted per group. The result is exact for groups of every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, keys: Sequence[str], value: str, count_name: str, distinct_name: str) -> DataFrame:
    """Per group: the row count and the number of distinct non-NULL ``value``s.

    NULL key values form groups of their own.
    """
    pairs = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(*keys).agg(F.sum("_n").alias(count_name), F.count(value).alias(distinct_name))
