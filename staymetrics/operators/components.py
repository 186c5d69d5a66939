"""Connected components of a bipartite membership graph (members and the groups they share).

Labels start as each member's own id; every round, a group takes the smallest label among its
members and each member the smallest label among its groups, then each member jumps to the
label of its label when that is smaller (labels always name a member of the same component, so
a long chain settles in far fewer rounds than its length). All steps are grouped aggregations
or joins keyed by member or group that combine map-side, so a group with very many members is
never gathered in one task, and no member pairs are ever formed.

The membership table is checkpointed once and the labels every round, so each round reads
materialized data instead of re-deriving the memberships from the source tables, and the
lineage stays one round long. Rounds stop when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """``(node, component)`` with ``component`` the smallest node id in its component.

    ``nodes`` has column ``node``; ``memberships`` has ``group`` and ``node``. Members not in
    ``nodes`` are ignored. Needs a checkpoint folder on the session's context. Labels only ever
    fall, so the rounds come to an end.
    """
    members = (
        memberships.select("group", "node").join(nodes.select("node"), "node", "left_semi").distinct().checkpoint()
    )
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        group_labels = members.join(labels, "node").groupBy("group").agg(F.min("label").alias("glabel"))
        offered = members.join(group_labels, "group").groupBy("node").agg(F.min("glabel").alias("offer"))
        propagated = labels.join(offered, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
        )
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        updated = (
            propagated.join(hop, "label", "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = (
            updated.join(labels.withColumnRenamed("label", "before"), "node")
            .where(F.col("label") != F.col("before"))
            .limit(1)
            .count()
        )
        labels = updated
        if not changed:
            return labels.withColumnRenamed("label", "component")
