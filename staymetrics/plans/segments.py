"""Company segments by lifetime channel mix (k-means over log-scaled channel totals).

Features are ln(1 + max(0, total)) of each lifetime counter total. Starting centroids come
from Spark ML's k-means|| initialisation; Lloyd iterations then run as DataFrame aggregations
(assign each company to its nearest centroid, average per segment) until no assignment changes,
which leaves a stable state: every used segment is non-empty, each centroid is the mean of its
members and every company is nearest to its own centroid. Only the k centroids travel to the
driver between iterations.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.plans.channels import company_channel_flags
from staymetrics.sources.schemas import COUNTER_COLUMNS

SEGMENTS = 5
SEED = 7
FEATURES = [f"c{i}" for i in range(len(COUNTER_COLUMNS))]


def activity_features(daily_indicators: DataFrame) -> DataFrame:
    """Per company, ln(1 + max(0, lifetime total)) of every counter (NULL totals as 0)."""
    totals = company_channel_flags(daily_indicators)
    cols = [
        F.log1p(F.greatest(F.coalesce(F.col("total_" + c.removeprefix("count_")), F.lit(0)), F.lit(0)).cast("double")).alias(f)
        for c, f in zip(COUNTER_COLUMNS, FEATURES)
    ]
    return totals.select("company_id", *cols)


def _nearest(centroids: dict[int, list[float]]) -> Column:
    """Index of the nearest centroid (lowest index on ties)."""
    candidates = []
    for j, center in sorted(centroids.items()):
        dist = sum(((F.col(f) - F.lit(c)) ** 2 for f, c in zip(FEATURES, center)), F.lit(0.0))
        candidates.append(F.struct(dist.alias("d"), F.lit(j).alias("j")))
    return F.array_min(F.array(*candidates))["j"]


def _initial_centroids(features: DataFrame, k: int, seed: int) -> dict[int, list[float]]:
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="v").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=5).fit(assembled)
    return {j: [float(x) for x in c] for j, c in enumerate(model.clusterCenters())}


def _means(assigned: DataFrame) -> tuple[dict[int, list[float]], int]:
    rows = assigned.groupBy("segment").agg(
        *[F.avg(f).alias(f) for f in FEATURES], F.sum(F.col("_changed").cast("long")).alias("_changed")
    ).collect()
    centroids = {int(r.segment): [float(r[f]) for f in FEATURES] for r in rows}
    changed = sum(int(r["_changed"] or 0) for r in rows)
    return centroids, changed


def company_activity_segments(
    daily_indicators: DataFrame, k: int = SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Each company's segment and its segment's centroid ``c0``..``c9`` in a stable state.

    Iterations go on until no company moves, or until centroids come back to an earlier state, which
    only happens when companies lie equally near to two of them.
    """
    features = activity_features(daily_indicators).checkpoint()
    centroids = _initial_centroids(features, k, seed)
    previous, n_changed, seen = None, 1, set()
    while n_changed:
        current = _nearest(centroids)
        changed = F.lit(True) if previous is None else current != _nearest(previous)
        assigned = features.select("company_id", *FEATURES, current.alias("segment"), changed.alias("_changed"))
        new_centroids, n_changed = _means(assigned)
        previous, centroids = centroids, new_centroids
        state = tuple((j, *(round(x, 9) for x in center)) for j, center in sorted(centroids.items()))
        if state in seen:
            break
        seen.add(state)
    segment = _nearest(previous)
    table = features.sparkSession.createDataFrame(
        [(j, *c) for j, c in sorted(centroids.items())], ["segment", *FEATURES]
    )
    return (
        features.select("company_id", segment.cast("int").alias("segment"))
        .join(F.broadcast(table.withColumn("segment", F.col("segment").cast("int"))), "segment")
        .select("company_id", "segment", *FEATURES)
    )
