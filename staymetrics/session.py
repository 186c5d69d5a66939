"""Session settings every job relies on.

Reports compare text flags exactly, cast money strictly and reason about midnight in UTC, so
they need ANSI SQL semantics and a UTC session clock. Adaptive execution is switched on so the
join strategy, partition coalescing and skew splitting follow the real data sizes at run time.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the reports depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


_LOCAL_CHECKPOINT_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stream state, as named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage set by the operator; the folder itself (not a
    per-application subfolder) is returned, so stream state found there survives restarts.
    Only a local session without the setting (as in tests) gets a fresh local folder.
    """
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        value = _LOCAL_CHECKPOINT_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="staymetrics-ckpt-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def local_session(
    app_name: str = "staymetrics", cores: int | None = None, checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with the report settings, for development and tests."""
    master = f"local[{cores}]" if cores else "local[*]"
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", os.environ.get("STAYMETRICS_SHUFFLE_PARTITIONS", "8"))
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure_session(spark)
