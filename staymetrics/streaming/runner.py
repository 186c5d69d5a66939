"""Running a streaming job over a source table until the data present now is processed.

Streams read a table's files with its declared schema. The path is given as a one-name glob
so that both a single exported file and a folder that keeps receiving files can be streamed.
Progress and operator state live in a checkpoint folder under ``spark.checkpoint.dir``, keyed by
job, source and target folder: a stopped job resumes where it stopped and never counts a file twice,
and a job that publishes to a new folder starts from the first file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staymetrics.publish.tables import publish_report, publish_root, read_published
from staymetrics.session import checkpoint_root
from staymetrics.sources.schemas import SOURCE_SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream of its files, oldest first."""
    path = f"{root.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def source_key(root: str) -> str:
    """A short name for a folder, under which stream state and tables are kept."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def checkpoint_for(spark: SparkSession, job: str, root: str, target: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/streams/{job}/{source_key(root)}-{source_key(target)}"


def stream_tables(spark: SparkSession, root: str) -> str:
    """Folder of the tables published from streams over one source folder."""
    return f"{publish_root(spark)}/streams/{source_key(root)}"


def publish_each_batch(name: str, target: str, digits: int = 2) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that publishes each batch's whole result as table ``name``.

    Replaying a batch republishes the same content, so the sink is idempotent.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish_report(batch, name, target, run_id=f"batch-{batch_id}", digits=digits)

    return sink


def run_available(
    result: DataFrame, name: str, checkpoint: str, target: str, output_mode: str = "complete"
) -> None:
    """Process all data available now, publishing the result table after every batch."""
    query = (
        result.writeStream.outputMode(output_mode)
        .foreachBatch(publish_each_batch(name, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(f"{name}_{checkpoint.rsplit('/', 1)[-1]}")
        .start()
    )
    query.awaitTermination()


def run_and_read(
    spark: SparkSession,
    root: str,
    name: str,
    build: Callable[[SparkSession, str], DataFrame],
    output_mode: str = "complete",
    target: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Build a streaming result from the sources, run it over the available data and return the
    published table."""
    target = target or stream_tables(spark, root)
    checkpoint = checkpoint or checkpoint_for(spark, name, root, target)
    run_available(build(spark, root), name, checkpoint, target, output_mode)
    return read_published(spark, target, name)
