"""Runnable jobs: each reads the source exports under a root folder and returns its result.

Every job takes ``(spark, root)`` so it can be scheduled on its own. Report jobs publish their
result as a fully replaced table (see ``staymetrics.publish``) and return the table as read
back; the other jobs return their DataFrame without writing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from staymetrics.functions.dates import DEFAULT_AS_OF
from staymetrics.plans import activations as A
from staymetrics.plans import analytics as AN
from staymetrics.plans import approximate as AP
from staymetrics.plans import channels as CH
from staymetrics.plans import churn as CU
from staymetrics.plans import churn_risk as CR
from staymetrics.plans import contracts as CO
from staymetrics.plans import directory as DI
from staymetrics.plans import erasure as ER
from staymetrics.plans import history as HI
from staymetrics.plans import links as LI
from staymetrics.plans import prices as PC
from staymetrics.plans import profile as PR
from staymetrics.plans import quality as QU
from staymetrics.plans import revenue_changes as RC
from staymetrics.plans import sales as SA
from staymetrics.plans import segments as SG
from staymetrics.plans import upsell as UP
from staymetrics.publish import refresh as RF
from staymetrics.publish.checks import REPORT_CHECKS, run_checks
from staymetrics.publish.ordered import ordered_report_files as publish_ordered
from staymetrics.publish.tables import publish_and_read, publish_root, publish_table, record_publications, report_database, write_version
from staymetrics.session import checkpoint_root, configure_session
from staymetrics.sources import schema_check as SC
from staymetrics.sources.catalog import register_exports
from staymetrics.sources.schema_check import require_declared_schemas, schema_findings
from staymetrics.sources.tables import SourceTables, read_table


def _sources(spark: SparkSession, root: str) -> SourceTables:
    configure_session(spark)
    return SourceTables(spark, root)


def _with_tenant_lists(spark: SparkSession, root: str) -> SourceTables:
    """Sources of a report that reads tenants' company lists; refuses lists that are not well-formed."""
    t = _sources(spark, root)
    RF.check_tenant_lists(t)
    return t


def _activations(t: SourceTables) -> DataFrame:
    return A.all_activations(t.attendance_conversations, t.daily_indicators, t.flow_orgs, t.flow_runs, t.flow_events, t.wallets)


# The eight published reports -------------------------------------------------------------


def company_directory(spark: SparkSession, root: str) -> DataFrame:
    t = _with_tenant_lists(spark, root)
    return publish_and_read(DI.company_directory(t.companies, t.flow_orgs), "company_directory")


def recent_sales_split(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _sources(spark, root)
    return publish_and_read(SA.recent_sales_split(t.reservations, as_of), "recent_sales_split", as_of=as_of)


def booking_engine_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return publish_and_read(SA.booking_engine_summary(t.reservations, t.companies), "booking_engine_summary")


def channel_activation_dates(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return publish_and_read(CH.channel_activation_dates(t.daily_indicators), "channel_activation_dates")


def active_addon_contracts(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    report = CO.active_addon_contracts(t.contracts, t.flow_contracts, t.flow_plans)
    return publish_and_read(report, "active_addon_contracts")


def product_activations(spark: SparkSession, root: str) -> DataFrame:
    t = _with_tenant_lists(spark, root)
    report = A.product_activations(
        t.attendance_conversations,
        t.daily_indicators,
        t.flow_orgs,
        t.flow_runs,
        t.flow_events,
        t.wallets,
        t.companies,
        t.contracts,
        t.countries,
    )
    return publish_and_read(report, "product_activations")


def company_sales_scorecard(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _sources(spark, root)
    report = SA.company_sales_scorecard(t.companies, t.reservations, as_of)
    return publish_and_read(report, "company_sales_scorecard", as_of=as_of)


def pre_churn_activity(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return publish_and_read(CU.pre_churn_activity(t.contracts, t.daily_indicators), "pre_churn_activity")


# Product activations, one product at a time ----------------------------------------------


def activation_webchat(spark: SparkSession, root: str) -> DataFrame:
    return A.activation_webchat(_sources(spark, root).attendance_conversations)


def activation_whatsapp(spark: SparkSession, root: str) -> DataFrame:
    return A.activation_whatsapp(_sources(spark, root).attendance_conversations)


def activation_voice(spark: SparkSession, root: str) -> DataFrame:
    return A.activation_voice(_sources(spark, root).daily_indicators)


def activation_workflow(spark: SparkSession, root: str) -> DataFrame:
    t = _with_tenant_lists(spark, root)
    return A.activation_workflow(t.flow_orgs, t.flow_runs)


def activation_workflow_send(spark: SparkSession, root: str) -> DataFrame:
    t = _with_tenant_lists(spark, root)
    return A.activation_workflow_send(t.flow_orgs, t.flow_events)


def activation_credits(spark: SparkSession, root: str) -> DataFrame:
    return A.activation_credits(_sources(spark, root).wallets)


# Building blocks of the reports, runnable on their own ------------------------------------


def company_settings(spark: SparkSession, root: str) -> DataFrame:
    return DI.company_settings(_sources(spark, root).companies)


def tenant_names(spark: SparkSession, root: str) -> DataFrame:
    return DI.tenant_names(_sources(spark, root).flow_orgs)


def tenant_company_links(spark: SparkSession, root: str) -> DataFrame:
    return DI.tenant_company_links(_sources(spark, root).flow_orgs)


def company_first_contract(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return CO.company_first_contract(t.companies, t.contracts, t.countries)


def latest_booking_engine(spark: SparkSession, root: str) -> DataFrame:
    return SA.latest_booking_engine(_sources(spark, root).reservations)


def trailing_sales_windows(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return SA.trailing_sales_windows(_sources(spark, root).reservations, as_of)


def channel_running_totals(spark: SparkSession, root: str) -> DataFrame:
    return CH.channel_running_totals(_sources(spark, root).daily_indicators)


def churn_window_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return CU.churn_window_rows(t.contracts, t.daily_indicators)


def human_attended_days(spark: SparkSession, root: str) -> DataFrame:
    return CH.human_attended_days(_sources(spark, root).daily_indicators)


def company_channel_flags(spark: SparkSession, root: str) -> DataFrame:
    return CH.company_channel_flags(_sources(spark, root).daily_indicators)


def bot_human_lifetime_sales(spark: SparkSession, root: str) -> DataFrame:
    return SA.bot_human_lifetime_sales(_sources(spark, root).reservations)


def round_report_floats(spark: SparkSession, root: str) -> DataFrame:
    return SA.round_report_floats(_sources(spark, root).reservations)


# Analytics ---------------------------------------------------------------------------------


def last_activity_before_churn(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return CU.last_activity_before_churn(t.contracts, t.daily_indicators)


def tenant_run_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return AN.tenant_run_stats(t.flow_runs, t.flow_orgs)


def inactive_enabled_companies(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return QU.inactive_enabled_companies(t.companies, t.reservations, t.daily_indicators)


def company_profile(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _sources(spark, root)
    return publish_and_read(PR.company_profile(t, as_of), "company_profile", as_of=as_of)


def normalized_engine_summary(spark: SparkSession, root: str) -> DataFrame:
    return AN.normalized_engine_summary(_sources(spark, root).reservations)


def monthly_engine_adoption(spark: SparkSession, root: str) -> DataFrame:
    return AN.monthly_engine_adoption(_sources(spark, root).reservations)


def monthly_company_revenue(spark: SparkSession, root: str) -> DataFrame:
    return AN.monthly_company_revenue(_sources(spark, root).reservations)


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return AN.revenue_by_country(t.reservations, t.companies, t.contracts, t.countries)


def booking_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return AN.booking_cohort_retention(_sources(spark, root).reservations)


def channel_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return CH.channel_mix_by_month(_sources(spark, root).daily_indicators)


def flow_run_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return AN.flow_run_success_rate(_sources(spark, root).flow_runs)


def product_adoption_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.product_adoption_summary(_activations(_sources(spark, root)))


def days_to_first_sale(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return SA.days_to_first_sale(t.companies, t.reservations)


def scorecard_history(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the scorecards of all past month ends as one table."""
    t = _sources(spark, root)
    return publish_and_read(HI.scorecard_history(t.companies, t.reservations), "scorecard_history")


def activation_revenue_change(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _sources(spark, root)
    return RC.activation_revenue_change(_activations(t), t.reservations, as_of)


def monthly_revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    return RC.monthly_revenue_bridge(_sources(spark, root).reservations)


def addon_plan_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return RC.addon_plan_revenue(t.contracts, t.flow_contracts, t.flow_plans, t.reservations)


def booking_engine_retention(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return RC.booking_engine_retention(_sources(spark, root).reservations, as_of)


def booking_engine_switches(spark: SparkSession, root: str) -> DataFrame:
    return AN.booking_engine_switches(_sources(spark, root).reservations)


def addon_churn_by_plan(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return CO.addon_churn_by_plan(t.flow_contracts, t.flow_plans)


# Data quality ------------------------------------------------------------------------------


def reservations_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the de-duplicated bookings as ``reservations_dedup`` and returns them."""
    t = _sources(spark, root)
    return _publish_plain(QU.reservations_dedup(t.reservations), "reservations_dedup")


def conversations_dedup(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return _publish_plain(QU.conversations_dedup(t.attendance_conversations), "conversations_dedup")


def daily_indicators_dedup(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return _publish_plain(QU.daily_indicators_dedup(t.daily_indicators), "daily_indicators_dedup")


def reservation_price_validation(spark: SparkSession, root: str) -> DataFrame:
    """Writes clean and quarantined bookings and returns the list of invalid money texts."""
    t = _sources(spark, root)
    clean, quarantine = QU.split_by_money_validity(t.reservations)
    target = publish_root(spark)
    publish_table(clean, "reservations_clean", target)
    publish_table(quarantine, "reservations_quarantine", target)
    return QU.invalid_money_rows(t.reservations)


def company_json_validation(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return _publish_plain(DI.company_json_validation(t.companies), "company_json_validation")


def tenant_id_array_validation(spark: SparkSession, root: str) -> DataFrame:
    return DI.tenant_id_array_validation(_sources(spark, root).flow_orgs)


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return _publish_plain(QU.orphan_reference_report(t), "orphan_reference_report")


def source_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Returns the per-table check; fails after listing when a table does not match."""
    configure_session(spark)
    findings = schema_findings(spark, root)
    result = SC.source_schema_check(spark, root)
    if not all(ok for _, _, ok in findings):
        _publish_plain(result, "source_schema_check")
        require_declared_schemas(findings)
    return result


# Publishing and refresh --------------------------------------------------------------------

# Example statement for sql_to_table: BRL revenue per booking currency.
CURRENCY_REVENUE_SQL = """
SELECT currency,
       count(*) AS n_reservations,
       sum(try_cast(total_price_brl AS double)) AS revenue_brl
FROM reservations
GROUP BY currency
"""


def publish_report_table(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Publishes the recent sales split as an atomically replaced table and reads it back."""
    t = _sources(spark, root)
    return publish_and_read(SA.recent_sales_split(t.reservations, as_of), "recent_sales_split", as_of=as_of)


def sql_to_table(spark: SparkSession, root: str, sql: str = CURRENCY_REVENUE_SQL, name: str = "revenue_by_currency") -> DataFrame:
    """Publishes the result of a caller's SQL. Sources go by their own name or as ``database.table``."""
    configure_session(spark)
    register_exports(spark, root)
    return RF.sql_to_table(spark, root, sql, name, publish_root(spark))


def published_report_checks(
    spark: SparkSession, root: str, as_of: dt.date | None = None, checks: Mapping[str, str] = REPORT_CHECKS
) -> DataFrame:
    """Refreshes all reports for ``as_of`` (default: today), runs SQL checks over them and the sources, and
    publishes how many rows each check finds."""
    configure_session(spark)
    register_exports(spark, root)
    RF.refresh_reports(spark, root, publish_root(spark), as_of or dt.datetime.now(dt.timezone.utc).date())
    return _publish_plain(run_checks(spark, checks, report_database(spark)), "published_report_checks")


def refresh_reports(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    configure_session(spark)
    return RF.refresh_reports(spark, root, publish_root(spark), as_of)


def resume_refresh(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    configure_session(spark)
    return RF.resume_refresh(spark, root, publish_root(spark), as_of)


def _publish_plain(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    pub = publish_table(df, name, publish_root(spark))
    return spark.read.parquet(pub.path)


# Approximate analytics, sampling and clusters ------------------------------------------------


def approx_companies_per_engine(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_companies_per_engine(_sources(spark, root).reservations)


def approx_monthly_bookers(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_monthly_bookers(_sources(spark, root).reservations)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_price_quantiles(_sources(spark, root).reservations)


def approx_heavy_booking_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies with at least 1% of all bookings; the total is counted first (from file footers)."""
    reservations = _sources(spark, root).reservations
    return AP.heavy_booking_companies(reservations, reservations.count())


def booking_sample(spark: SparkSession, root: str) -> DataFrame:
    configure_session(spark)
    return AP.booking_sample(read_table(spark, root, "reservations"))


def company_link_components(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    checkpoint_root(spark)
    return LI.company_link_components(t.companies, t.flow_orgs, t.wallets)


def daily_booking_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return AN.daily_booking_anomalies(_sources(spark, root).reservations)


def company_activity_segments(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    checkpoint_root(spark)
    return SG.company_activity_segments(t.daily_indicators)


def company_revenue_forecast(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _sources(spark, root)
    return SA.company_revenue_forecast(t.companies, t.reservations, as_of)


def churn_risk_scores(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _sources(spark, root)
    return CR.churn_risk_scores(t.contracts, t.daily_indicators, as_of)


def revenue_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return AN.revenue_by_currency(_sources(spark, root).reservations)


def engine_price_mix(spark: SparkSession, root: str) -> DataFrame:
    return AN.engine_price_mix(_sources(spark, root).reservations)


def monthly_sessions_and_bookings(spark: SparkSession, root: str) -> DataFrame:
    t = _sources(spark, root)
    return AN.monthly_sessions_and_bookings(t.attendance_conversations, t.reservations)


def product_upsell_list(spark: SparkSession, root: str) -> DataFrame:
    t = _with_tenant_lists(spark, root)
    return UP.product_upsell_list(t.companies, _activations(t))


def reservation_price_repair(spark: SparkSession, root: str) -> DataFrame:
    """Bookings with their price in BRL, repaired where possible, as a published table."""
    return _publish_plain(PC.reservation_price_repair(_sources(spark, root).reservations), "repaired_prices")


def ordered_report_files(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    configure_session(spark)
    return publish_ordered(spark, root, publish_root(spark), as_of)


def erase_company_data(spark: SparkSession, root: str, company_ids: list[str] | None = None) -> DataFrame:
    """Publish copies of all tables without the given companies, by default test accounts, as
    ``<table>_erased``; one row per table with what was removed and changed.

    The copies become visible together, once all are written.
    """
    configure_session(spark)
    checkpoint_root(spark)
    t = {name: read_table(spark, root, name) for name in ER.TABLES}
    if company_ids is None:
        erased = ER.sandbox_companies(t["companies"])
    else:
        erased = spark.createDataFrame([(c,) for c in set(company_ids)], "company_id string")
    target, done, rows = publish_root(spark), [], []
    for name, kept in ER.without_companies(t, erased.checkpoint()).items():
        n_changed = 0
        if "_changed" in kept.columns:
            kept = kept.checkpoint()
            n_changed = kept.where("_changed").count()
        pub = write_version(kept.drop("_changed"), f"{name}_erased", target)
        done.append(pub)
        n_rows = t[name].count()
        rows.append((name, n_rows, n_rows - pub.n_rows, n_changed))
    record_publications(spark, target, done)
    return spark.createDataFrame(rows, "table_name string, n_rows long, n_removed long, n_changed long")
