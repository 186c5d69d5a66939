"""Merging arriving batches of a source table into keyed target tables.

Batches arrive as a file stream. Per key the row that arrived last stays: by time of its file, the file's
name, then its place in the file. The target keeps that order (see ``staymetrics.publish.parts``), so
replays change nothing and any split into batches gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.publish.parts import merge_rows, read_merged
from staymetrics.session import configure_session
from staymetrics.sources.schemas import SOURCE_SCHEMAS
from staymetrics.streaming.runner import checkpoint_for, stream_table, stream_tables

ARRIVAL_ORDER = ["_written", "_file", "_row"]


def merge_stream(spark: SparkSession, root: str, source: str, name: str, keys: Sequence[str]) -> DataFrame:
    """Merge all available batches of ``source`` into table ``name`` keyed by ``keys``."""
    configure_session(spark)
    target = stream_tables(spark, root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The first batch of a checkpoint starts from an empty table, so nothing is left of an earlier run.
        merge_rows(batch, name, target, keys, ARRIVAL_ORDER, afresh=batch_id == 0, run_id=f"batch-{batch_id}")

    stream = stream_table(spark, root, source).select(
        "*",
        F.col("_metadata.file_modification_time").alias("_written"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_for(spark, name, root, target))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_merged(spark, target, name, SOURCE_SCHEMAS[source])


def indicator_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Company-day counters where a newer row for a company and day replaces the older one."""
    return merge_stream(spark, root, "daily_indicators", "indicator_upsert_merge", ["company_id", "grouped_date"])


def reservation_merge_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Bookings keyed by id: new ids are inserted, replayed copies are absorbed."""
    return merge_stream(spark, root, "reservations", "reservation_merge_snapshot", ["id"])
