"""Refreshing all published reports for one as-of date.

A refresh checks the sources, then computes and publishes the eight reports in a fixed order.
The first failure stops it: reports already published stay replaced, the failed and later ones
keep their previous content (publication is atomic per table, see ``tables``). Every
publication is logged with its as-of date, so :func:`resume_refresh` can finish a stopped run by
publishing only what is missing for that date.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from staymetrics.functions.dates import DEFAULT_AS_OF
from staymetrics.functions.rounding import round_double_columns
from staymetrics.plans import activations as A
from staymetrics.plans import channels as CH
from staymetrics.plans import churn as CU
from staymetrics.plans import contracts as CO
from staymetrics.plans import directory as DI
from staymetrics.plans import sales as SA
from staymetrics.publish.tables import Publication, publications, publish_report, record_publications, write_version
from staymetrics.sources.schema_check import require_declared_schemas, schema_findings
from staymetrics.sources.tables import SourceTables

ReportBuilder = Callable[[SourceTables, dt.date], DataFrame]


class InvalidTenantLists(RuntimeError):
    """Some tenant company-id lists are not JSON arrays of scalars."""


# The published reports, in refresh order.
REPORTS: dict[str, ReportBuilder] = {
    "company_directory": lambda t, as_of: DI.company_directory(t.companies, t.flow_orgs),
    "recent_sales_split": lambda t, as_of: SA.recent_sales_split(t.reservations, as_of),
    "booking_engine_summary": lambda t, as_of: SA.booking_engine_summary(t.reservations, t.companies),
    "channel_activation_dates": lambda t, as_of: CH.channel_activation_dates(t.daily_indicators),
    "active_addon_contracts": lambda t, as_of: CO.active_addon_contracts(t.contracts, t.flow_contracts, t.flow_plans),
    "product_activations": lambda t, as_of: A.product_activations(
        t.attendance_conversations,
        t.daily_indicators,
        t.flow_orgs,
        t.flow_runs,
        t.flow_events,
        t.wallets,
        t.companies,
        t.contracts,
        t.countries,
    ),
    "company_sales_scorecard": lambda t, as_of: SA.company_sales_scorecard(t.companies, t.reservations, as_of),
    "pre_churn_activity": lambda t, as_of: CU.pre_churn_activity(t.contracts, t.daily_indicators),
}
# Report versions written at the same time during a refresh.
MAX_CONCURRENT_WRITES = 8
# Reports that read tenant company-id lists and must not run when one is malformed.
TENANT_LIST_READERS = {"company_directory", "product_activations"}

REFRESH_SCHEMA = StructType([StructField("report", StringType(), False), StructField("n_rows", LongType(), False)])
RESUME_SCHEMA = StructType(
    [
        StructField("report", StringType(), False),
        StructField("n_rows", LongType(), False),
        StructField("resumed", BooleanType(), False),
    ]
)


def check_tenant_lists(tables: SourceTables) -> None:
    """Refuse to run reports over tenant lists that are not JSON arrays of scalars."""
    bad = DI.tenant_id_array_validation(tables.flow_orgs).limit(1).count()
    if bad:
        raise InvalidTenantLists("malformed tenant company-id lists; see tenant_id_array_validation")


def checked_sources(spark: SparkSession, root: str, names: Iterable[str]) -> SourceTables:
    """Checked sources for the named reports."""
    require_declared_schemas(schema_findings(spark, root))
    tables = SourceTables(spark, root)
    if TENANT_LIST_READERS.intersection(names):
        check_tenant_lists(tables)
    return tables


def publish_reports(
    tables: SourceTables,
    names: list[str],
    target: str,
    as_of: dt.date,
    run_id: str,
    reports: dict[str, ReportBuilder] | None = None,
) -> list[Publication]:
    """Publish the named reports in order, stopping at the first failure.

    The reports' new versions are written concurrently (one Spark job each), then made visible
    in report order up to the first report that failed; that report and all later ones keep
    their previous content, and the first failure is raised.
    """
    reports = reports or REPORTS
    spark = tables.spark

    def write(name: str) -> Publication:
        return write_version(round_double_columns(reports[name](tables, as_of)), name, target, as_of, run_id)

    with ThreadPoolExecutor(max_workers=max(1, min(len(names), MAX_CONCURRENT_WRITES))) as pool:
        futures = [pool.submit(write, name) for name in names]
        outcomes = []
        for future in futures:
            try:
                outcomes.append((future.result(), None))
            except Exception as exc:
                outcomes.append((None, exc))
    done: list[Publication] = []
    failure = None
    for pub, exc in outcomes:
        if exc is not None:
            failure = exc
            break
        done.append(pub)
    record_publications(spark, target, done)
    if failure is not None:
        raise failure
    return done


def refresh_reports(
    spark: SparkSession,
    root: str,
    target: str,
    as_of: dt.date = DEFAULT_AS_OF,
    reports: dict[str, ReportBuilder] | None = None,
) -> DataFrame:
    """Recompute and publish every report for ``as_of``; one ``(report, n_rows)`` row each."""
    reports = reports or REPORTS
    tables = checked_sources(spark, root, reports)
    run_id = _new_run(root)
    done = publish_reports(tables, list(reports), target, as_of, run_id, reports)
    return spark.createDataFrame([(p.table_name, p.n_rows) for p in done], REFRESH_SCHEMA)


def _source(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _new_run(root: str) -> str:
    """A run id that also tells which source folder the run reads."""
    return f"{_source(root)}-{uuid.uuid4().hex}"


def completed_for(spark: SparkSession, root: str, target: str, as_of: dt.date, names: list[str]) -> tuple[str, dict[str, int]]:
    """The latest refresh of ``root`` for ``as_of``, and the rows of each report whose current version
    comes from it. Without such a refresh, a new run id and no reports."""
    log = publications(spark, target).where(F.col("table_name").isin(names))
    order = F.struct("published_at", "version")
    current = log.groupBy("table_name").agg(F.max_by(F.struct("as_of", "run_id", "n_rows"), order).alias("now"), F.max("published_at").alias("at"))
    rows = [r for r in current.collect() if r.now.as_of == as_of and (r.now.run_id or "").startswith(_source(root))]
    if not rows:
        return _new_run(root), {}
    run_id = max(rows, key=lambda r: r["at"]).now.run_id
    return run_id, {r.table_name: int(r.now.n_rows) for r in rows if r.now.run_id == run_id}


def resume_refresh(
    spark: SparkSession,
    root: str,
    target: str,
    as_of: dt.date = DEFAULT_AS_OF,
    reports: dict[str, ReportBuilder] | None = None,
) -> DataFrame:
    """Finish a stopped refresh of ``root`` for ``as_of``: publish each report whose current version
    does not come from that refresh and leave the others untouched.

    A publication counts as completed only once it is in the log, which happens after its data
    is fully written, so an interrupted publication is simply redone.
    """
    reports = reports or REPORTS
    names = list(reports)
    run_id, completed = completed_for(spark, root, target, as_of, names)
    missing = [n for n in names if n not in completed]
    rows = []
    if missing:
        tables = checked_sources(spark, root, missing)
        published = {p.table_name: p.n_rows for p in publish_reports(tables, missing, target, as_of, run_id, reports)}
    else:
        published = {}
    for name in names:
        if name in published:
            rows.append((name, published[name], True))
        else:
            rows.append((name, completed[name], False))
    return spark.createDataFrame(rows, RESUME_SCHEMA)


def sql_to_table(spark: SparkSession, root: str, sql: str, name: str, target: str, as_of: dt.date | None = None) -> DataFrame:
    """Run Spark SQL over the source tables (registered as views under their names), round its
    double columns to two places and publish the result as the whole content of ``name``."""
    SourceTables(spark, root).register_views()
    result = spark.sql(sql)
    pub = publish_report(result, name, target, as_of)
    return spark.read.parquet(pub.path)
