"""Reports and sources by name: replacements switch in one step, and SQL spans databases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from staymetrics import jobs
from staymetrics.plans.sales import company_sales_scorecard
from staymetrics.publish.refresh import InvalidTenantLists
from staymetrics.publish.tables import name_published_tables, publish_table
from staymetrics.sources.catalog import CatalogTables, register_exports
from staymetrics.sources.tables import SourceTables
from tests.compare import duckdb_rows

NAME = "staymetrics_reports.t"


@pytest.fixture
def root(spark):
    setting = "spark.staymetrics.publish.root"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, tempfile.mkdtemp(prefix="publish-"))
    yield spark.conf.get(setting)
    spark.conf.set(setting, usual)


def test_a_name_stands_for_old_or_new_content(spark, root):
    publish_table(spark.createDataFrame([("a", 1)], "k string, n long"), "t", root)
    reader = spark.table(NAME)
    failing = spark.createDataFrame([("b", "x")], "k string, n string").select("k", F.col("n").cast("long").alias("n"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        publish_table(failing, "t", root)
    assert spark.sql(f"SELECT * FROM {NAME}").collect() == [("a", 1)]
    publish_table(spark.createDataFrame([(2.5,)], "other double"), "t", root)
    assert spark.sql(f"SELECT * FROM {NAME}").collect() == [(2.5,)]
    assert reader.collect() == [("a", 1)]  # a query planned before the switch still reads its version


def test_names_come_back_from_the_log(spark, root):
    for n in (1, 2):
        publish_table(spark.range(n), "t", root)
    spark.sql(f"DROP VIEW {NAME}")
    assert name_published_tables(spark) == ["t"]
    assert spark.table(NAME).count() == 2


def test_tables_elsewhere_get_no_name(spark, root):
    publish_table(spark.range(3), "elsewhere", tempfile.mkdtemp(prefix="publish-"))
    assert not spark.catalog.tableExists("staymetrics_reports.elsewhere")


def test_reports_read_catalog_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    register_exports(spark, folder)
    results = [sorted(map(str, company_sales_scorecard(t.companies, t.reservations).drop("booking_engine").collect())) for t in (CatalogTables(spark), SourceTables(spark, folder))]
    assert results[0] == results[1]


def test_default_checks_match_plain_statements(spark, data_dir, root):
    folder = os.path.join(data_dir, "sf0.01")
    got = dict(jobs.published_report_checks(spark, folder, dt.date(2024, 12, 31)).collect())
    tables = {n: spark.table(f"staymetrics_reports.{n}").toPandas() for n in ("active_addon_contracts", "product_activations", "recent_sales_split", "company_sales_scorecard")}
    _, companies = duckdb_rows("SELECT company_id, CAST(created_at AS DATE) FROM companies", folder)
    _, churned = duckdb_rows("SELECT company_id FROM contracts WHERE churn = 'true'", folder)
    created, products = dict(companies), tables["product_activations"]
    flow = set(products[products["product"] == "Flow"]["company_id"])
    started = [(c, dt.date.fromisoformat(d)) for c, d in zip(products["company_id"], products["activation_dt"], strict=True) if d and c in created]
    card = tables["company_sales_scorecard"]
    selling = set(card[card["n_sales_30d"] > 0]["company_id"])
    assert got == {
        "unused_addon": sum(c not in flow for c in tables["active_addon_contracts"]["company_id"]),
        "active_before_creation": sum(d < created[c] for c, d in started),
        "sales_of_unknown_company": sum(c not in created for c in tables["recent_sales_split"]["company_id"]),
        "churned_but_selling": sum(c in selling for (c,) in churned),
    }
    assert got["churned_but_selling"] > 0
    assert dict(spark.table("staymetrics_reports.published_report_checks").collect()) == got


def test_a_callers_checks_and_statement(spark, data_dir, root):
    folder = os.path.join(data_dir, "sf0.001")
    checks = {
        "none": "SELECT * FROM hotels.companies WHERE company_id IS NULL",
        "repeats": "SELECT r.id FROM bookings.reservations r JOIN hotels.companies c ON c.company_id = r.company_id",
    }
    got = dict(jobs.published_report_checks(spark, folder, checks=checks).collect())
    _, want = duckdb_rows("SELECT count(*) FROM reservations WHERE company_id IN (SELECT company_id FROM companies)", folder)
    assert got == {"none": 0, "repeats": want[0][0]}
    out = jobs.sql_to_table(spark, folder, "SELECT count(*) / 8D AS share FROM hotels.companies JOIN reservations USING (company_id)", "joined")
    assert out.collect() == spark.table("staymetrics_reports.joined").collect() == [(round(want[0][0] / 8, 2),)]


def test_malformed_tenant_lists_block_every_report_that_reads_them(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="tenants-")
    for name in os.listdir(os.path.join(data_dir, "sf0.001")):
        os.symlink(os.path.join(data_dir, "sf0.001", name), os.path.join(folder, name))
    os.unlink(os.path.join(folder, "flow_orgs.parquet"))
    orgs = SourceTables(spark, os.path.join(data_dir, "sf0.001")).flow_orgs
    orgs.withColumn("ids_external_partner", F.lit("[1, ")).write.parquet(os.path.join(folder, "flow_orgs.parquet"))
    for job in (jobs.company_directory, jobs.product_activations, jobs.activation_workflow, jobs.activation_workflow_send, jobs.refresh_reports):
        with pytest.raises(InvalidTenantLists):
            job(spark, folder)
    assert jobs.activation_credits(spark, folder).count() > 0
