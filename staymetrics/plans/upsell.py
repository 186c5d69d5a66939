"""Which product to offer each company next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.plans.activations import PRODUCT_LABELS
from staymetrics.plans.directory import company_enabled

PRODUCTS = sorted(PRODUCT_LABELS.values())


def product_upsell_list(companies: DataFrame, activations: DataFrame) -> DataFrame:
    """Per enabled company and product it lacks, how many of its peers use that product.

    Peers are the enabled companies with at least the same products, the company itself included. There
    are at most 64 sets of products, so companies are counted per set first, and each set's count is
    added to the sets it contains; companies are never compared with each other.
    """
    bit = F.coalesce(*[F.when(F.col("product") == p, F.lit(1 << i)) for i, p in enumerate(PRODUCTS)])
    owned = activations.groupBy("company_id").agg(F.bit_or(bit).alias("owned"))
    enabled = company_enabled(companies).where("enabled").select("company_id")
    sets = enabled.join(owned, "company_id", "left").select("company_id", F.coalesce("owned", F.lit(0)).alias("owned"))

    counts = sets.groupBy("owned").agg(F.count(F.lit(1)).alias("n"))
    every = F.sequence(F.lit(0), F.lit((1 << len(PRODUCTS)) - 1))
    contained = F.filter(every, lambda part: part.bitwiseAND(F.col("owned")) == part)
    adopters = [F.sum(F.when(F.col("owned").bitwiseAND(F.lit(1 << i)) != 0, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(PRODUCTS))]
    peers = counts.select("owned", "n", F.explode(contained).alias("part")).groupBy("part").agg(F.sum("n").alias("n_peers"), *adopters)

    offers = F.array(*[F.struct(F.lit(1 << i).alias("bit"), F.lit(p).alias("product"), F.col(f"n{i}").alias("n_adopters")) for i, p in enumerate(PRODUCTS)])
    lacking = peers.select(F.col("part").alias("owned"), "n_peers", F.inline(offers)).where(F.col("owned").bitwiseAND(F.col("bit")) == 0)
    rank = F.rank().over(Window.partitionBy("owned").orderBy(F.col("n_adopters").desc()))
    ranked = lacking.select("owned", "product", "n_peers", "n_adopters", (F.col("n_adopters") / F.col("n_peers")).alias("share"), rank.alias("offer_rank"))
    # One row per set of products and product: 192 at most.
    return sets.join(F.broadcast(ranked), "owned").drop("owned")
