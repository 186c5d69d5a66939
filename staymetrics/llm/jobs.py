"""Runnable corpus jobs: each reads its tables under ``root`` and returns one row per input row (the
licence scan: per notice) with digests, so that results of whole corpora can be compared cheaply.

Vocabulary files are looked for in ``tokenizer_dir``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staymetrics.llm.chunk_bpe import ChunkEncoder
from staymetrics.llm.decontaminate import benchmark_hits
from staymetrics.llm.fingerprint import as_text, edited_fingerprints, likeness
from staymetrics.llm.html_text import main_texts
from staymetrics.llm.jaccard_join import jaccard_groups
from staymetrics.llm.language import language_column
from staymetrics.llm.license_scan import default_templates, license_notices
from staymetrics.llm.periodic_runs import periodic_runs
from staymetrics.llm.personal_data import KINDS, fit_field, personal_data
from staymetrics.llm.phrases import phrase_scores
from staymetrics.llm.substring_dedup import cut_repeated_passages
from staymetrics.llm.token_store import read_documents, write_token_ids
from staymetrics.llm.toxicity import fit_toxicity, toxicity_column
from staymetrics.session import checkpoint_root
from staymetrics.sources.tables import table_path

END_ID = 1
_TOKENS = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(table_path(root, name))


def _vocabulary(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> Column:
    """Of a checksum of the id: a fixed split into training and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def token_digests(text: Column | str, ranks_file: str) -> Column:
    """Number of ids, and digests of the ids and of the text decoded from them."""
    with open(ranks_file, "rb") as f:
        ranks = f.read()

    @F.arrow_udf(_TOKENS)
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(ranks)
        numbers = list(map(str, range(1 << 17)))
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for texts in batches:
            counts, ids_sha, text_sha = [], [], []
            for found in encoder.encode_all(texts):
                ids = found.tolist()
                counts.append(len(ids))
                ids_sha.append(sha(",".join(map(numbers.__getitem__, ids))))
                text_sha.append(sha(encoder.decode(ids)))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())], _TOKENS.names)

    return digests(text)


def encode_and_decode(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level token ids of every document, and the text they decode to, as digests."""
    found = token_digests("text", _vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir))
    return _table(spark, root, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by nearly equal sets of three-word shingles."""
    return jaccard_groups(_table(spark, root, "documents"))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return license_notices(_table(spark, root, "documents"), default_templates(spark))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited version and with the next document."""
    found = edited_fingerprints(_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    score = toxicity_column("text", fit_toxicity(documents, labels.where(_remainder(5) != 0)), documents)
    scored = documents.select("doc_id", (_remainder(5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of every document to a new folder and describe what is read back."""
    documents = _table(spark, root, "documents")
    path = f"{checkpoint_root(spark)}/token-ids-{uuid.uuid4()}"
    write_token_ids(documents, _vocabulary("word_bpe_49k.json", tokenizer_dir), END_ID, path)
    crc = F.crc32("ids")
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", crc.alias("ids_crc32"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a passage of the benchmark."""
    found = benchmark_hits("text", _table(spark, root, "benchmark"))
    rows = _table(spark, root, "documents").select("doc_id", found.alias("found"))
    return rows.select(
        "doc_id",
        "found.n_words",
        F.size("found.words").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.words") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left in every document once passages of earlier documents are cut."""
    found = cut_repeated_passages(_table(spark, root, "documents"))
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, root, "documents")
    found = language_column("text", documents.select("doc_id", "text", "lang").where(_remainder(4) != 2))
    rows = documents.select("doc_id", (_remainder(4) == 2).alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: the longest one, and digests of all runs and of what is left."""
    found = documents.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.runs", "found.text")
    # The greatest length wins, then the smallest start, then the smallest period.
    order = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    rows = found.withColumn("longest", F.array_max(order))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrase_scores(_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: what rules find, by kind, and all spans with those that links add."""
    documents = _table(spark, root, "documents")
    found = documents.select("doc_id", personal_data("text", fit_field(documents)).alias("spans"))
    by_rule = F.filter("spans", lambda s: s.by_rule)
    count = lambda kind: F.size(F.filter(by_rule, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(listed(by_rule), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
