"""Exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Steps between neighbouring buckets, on a logarithmic scale.
_BUCKETS = 100_000


def grouped_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(*keys, median)``: the middle value of each group, or the mean of the middle two.

    Equal values are counted before anything is moved. Counts of narrow buckets then tell which buckets
    hold the middle, and only values of those are put in order, so no task sorts a whole group. Rows with
    a NULL key or value are left out.
    """
    filled = df.dropna(subset=[*keys, value])
    counts = filled.groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_bucket", F.floor(F.signum("_value") * F.log1p(F.abs("_value")) * _BUCKETS))
    group = Window.partitionBy(*keys)
    buckets = counts.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_in_bucket"))
    placed = buckets.select(
        *keys,
        "_bucket",
        (F.sum("_in_bucket").over(group.orderBy("_bucket")) - F.col("_in_bucket")).alias("_before"),
        "_in_bucket",
        F.sum("_in_bucket").over(group).alias("_total"),
    )
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    middle = placed.where((F.col("_before") < high) & (F.col("_before") + F.col("_in_bucket") >= low))
    inside = counts.join(middle, [*keys, "_bucket"])
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_bucket").orderBy("_value"))
    ranked = inside.select(*keys, "_value", "_n", "_total", last.alias("_last"))
    holds = lambda rank: (F.col("_last") - F.col("_n") < rank) & (F.col("_last") >= rank)
    ends = ranked.groupBy(*keys).agg(F.max(F.when(holds(low), F.col("_value"))).alias("_low"), F.max(F.when(holds(high), F.col("_value"))).alias("_high"))
    return ends.select(*keys, ((F.col("_low") + F.col("_high")) / 2).alias("median"))
