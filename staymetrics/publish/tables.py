"""Publishing report tables with atomic replacement.

A publication writes the new content to a fresh version folder under the table's folder and,
only after that write has committed, appends one row to the publication log. Readers resolve a
table through the log, so they see the previous version until the new one is complete, a failed
write leaves the previous content readable, and a schema change needs no migration. The log
records the as-of date of each publication, which is what lets a stopped refresh resume.

Tables published under the session's publish folder also have a name in the catalog, so SQL reads them
as ``staymetrics_reports.<table>``. The name is a view of one version, switched in one step once the
publication is in the log. A catalog that forgets names between sessions gets them back from the log
with :func:`name_published_tables`.

The log is partitioned by table name, so resolving one table reads only that table's entries.
Old versions are kept; removing them is a retention decision for the operator.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from staymetrics.functions.rounding import round_double_columns
from staymetrics.sources.catalog import quoted

LOG = logging.getLogger("staymetrics.publish")

PUBLISH_ROOT_SETTING = "spark.staymetrics.publish.root"
DATABASE_SETTING = "spark.staymetrics.publish.database"
DEFAULT_DATABASE = "staymetrics_reports"
LOG_FOLDER = "_publications"

LOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("version", StringType(), False),
        StructField("path", StringType(), False),
        StructField("n_rows", LongType(), False),
        StructField("as_of", DateType(), True),
        StructField("run_id", StringType(), True),
        StructField("published_at", TimestampNTZType(), False),
    ]
)


@dataclass(frozen=True)
class Publication:
    table_name: str
    version: str
    path: str
    n_rows: int
    as_of: dt.date | None
    run_id: str | None


def publish_root(spark: SparkSession) -> str:
    """Folder holding published tables: the session setting, else beside the warehouse."""
    root = spark.conf.get(PUBLISH_ROOT_SETTING, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local") and not sc.getConf().contains("spark.sql.warehouse.dir"):
        raise RuntimeError(f"set {PUBLISH_ROOT_SETTING} or spark.sql.warehouse.dir to a shared folder")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/staymetrics_reports"


def report_database(spark: SparkSession) -> str:
    """Catalog database of the published tables' names."""
    return spark.conf.get(DATABASE_SETTING, DEFAULT_DATABASE)


def _name_tables(spark: SparkSession, done: Iterable[Publication]) -> None:
    """Let each table's name stand for the given version."""
    database = report_database(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for p in done:
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(database, p.table_name)} AS SELECT * FROM parquet.{quoted(p.path)}")


def name_published_tables(spark: SparkSession) -> list[str]:
    """Name every published table in the catalog, as a new session without a lasting catalog needs it."""
    order = F.struct("published_at", "version")
    log = publications(spark, publish_root(spark)).groupBy("table_name").agg(F.max_by(F.struct(*LOG_SCHEMA.names[1:6]), order).alias("now"))
    current = [Publication(r.table_name, *r.now) for r in log.collect()]
    _name_tables(spark, current)
    return sorted(p.table_name for p in current)


def _log_path(root: str) -> str:
    return f"{root}/{LOG_FOLDER}"


def write_version(df: DataFrame, name: str, root: str, as_of: dt.date | None = None, run_id: str | None = None) -> Publication:
    """Write ``df`` as a new, not yet visible version of table ``name``.

    The row count is read back from the written files' Parquet footers, so the data is computed
    once and counting costs no scan of the rows.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{root}/{name}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    n_rows = df.sparkSession.read.schema(df.schema).parquet(path).count()
    return Publication(name, version, path, int(n_rows), as_of, run_id)


def record_publications(spark: SparkSession, root: str, done: list[Publication]) -> None:
    """Make written versions visible: one append to the log for all of them."""
    if not done:
        return
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(p.table_name, p.version, p.path, p.n_rows, p.as_of, p.run_id, now) for p in done]
    entries = spark.createDataFrame(rows, LOG_SCHEMA)
    entries.coalesce(1).write.mode("append").partitionBy("table_name").parquet(_log_path(root))
    if root.rstrip("/") == publish_root(spark):
        _name_tables(spark, done)
    for p in done:
        LOG.info("published %s: %d rows (version %s)", p.table_name, p.n_rows, p.version)


def publish_table(
    df: DataFrame,
    name: str,
    root: str,
    as_of: dt.date | None = None,
    run_id: str | None = None,
) -> Publication:
    """Write ``df`` as the new whole content of table ``name`` and record it in the log."""
    pub = write_version(df, name, root, as_of, run_id)
    record_publications(df.sparkSession, root, [pub])
    return pub


def publish_report(
    df: DataFrame, name: str, root: str, as_of: dt.date | None = None, run_id: str | None = None, digits: int = 2
) -> Publication:
    """Publish a report with its double columns rounded half-to-even to ``digits`` places."""
    return publish_table(round_double_columns(df, digits), name, root, as_of, run_id)


def publications(spark: SparkSession, root: str) -> DataFrame:
    """The publication log (empty when nothing was published under ``root``)."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(root))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def latest_publication(spark: SparkSession, root: str, name: str) -> Publication | None:
    row = (
        publications(spark, root)
        .where(F.col("table_name") == name)
        .orderBy(F.col("published_at").desc(), F.col("version").desc())
        .limit(1)
        .collect()
    )
    if not row:
        return None
    r = row[0]
    return Publication(r.table_name, r.version, r.path, r.n_rows, r.as_of, r.run_id)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current content of a published table."""
    pub = latest_publication(spark, root, name)
    if pub is None:
        raise LookupError(f"table {name!r} has not been published under {root}")
    return spark.read.parquet(pub.path)


def publish_and_read(df: DataFrame, name: str, root: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Publish a report and return the published table as read back."""
    spark = df.sparkSession
    root = root or publish_root(spark)
    rounded = round_double_columns(df)
    pub = publish_table(rounded, name, root, as_of)
    return spark.read.schema(rounded.schema).parquet(pub.path)
