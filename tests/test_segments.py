"""Company segments form a stable k-means state over the channel-mix features."""

from __future__ import annotations

import math

from staymetrics import jobs
from staymetrics.plans.segments import FEATURES, activity_features
from staymetrics.sources.tables import read_table


def test_segments_are_a_stable_kmeans_state(spark, sf001):
    out = jobs.company_activity_segments(spark, sf001).collect()
    feats = {r.company_id: [r[f] for f in FEATURES] for r in activity_features(read_table(spark, sf001, "daily_indicators")).collect()}
    assert {r.company_id for r in out} == set(feats)
    centroids = {}
    members = {}
    for r in out:
        centroids[r.segment] = [r[f] for f in FEATURES]
        members.setdefault(r.segment, []).append(feats[r.company_id])
    assert 1 <= len(centroids) <= 5 and all(0 <= s <= 4 for s in centroids)
    for s, rows in members.items():
        mean = [sum(col) / len(rows) for col in zip(*rows)]
        assert all(abs(a - b) <= 1e-6 for a, b in zip(mean, centroids[s]))
    for r in out:
        x = feats[r.company_id]
        own = math.dist(x, centroids[r.segment])
        assert all(own <= math.dist(x, c) + 1e-9 for c in centroids.values())
