"""Clean a corpus of documents and encode what is left.

Each stage takes the documents its predecessor kept and returns them with the same columns; the last
returns token ids. ``run`` writes every stage's result as Parquet to a new folder under
``spark.checkpoint.dir`` and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.llm.chunk_bpe import encode_column
from staymetrics.llm.decontaminate import benchmark_hits
from staymetrics.llm.jaccard_join import jaccard_groups
from staymetrics.llm.substring_dedup import cut_repeated_passages
from staymetrics.llm.toxicity import fit_toxicity, toxicity_column
from staymetrics.session import checkpoint_root
from staymetrics.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half. Documents without text stay."""
    checkpoint_root(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    return docs.where(toxicity_column("text", model, docs) < 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share most five-word shingles the one with the smallest id."""
    checkpoint_root(spark)
    others = jaccard_groups(docs, width=5, similarity=0.8).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds; ``n_chars`` follows the text."""
    others = F.struct(F.lit(0), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others")
    kept = cut_repeated_passages(docs.select("doc_id", "text", others), keep=["others"])
    changed = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select([changed.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = benchmark_hits("text", spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.where(F.size(found["words"]) == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document."""
    return docs.select("doc_id", encode_column("text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``sf_dir``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
