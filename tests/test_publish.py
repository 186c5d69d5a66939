"""Publishing replaces a table atomically; refreshes stop at the first failure and resume."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from staymetrics.publish import refresh as RF
from staymetrics.publish.tables import latest_publication, publish_report, publish_table, read_published


def _target():
    return tempfile.mkdtemp(prefix="publish-")


def test_replace_rerun_schema_change_and_empty(spark):
    target = _target()
    first = spark.createDataFrame([("a", 1.125), ("b", 2.675)], "k string, v double")
    publish_report(first, "t", target)
    assert sorted(map(tuple, read_published(spark, target, "t").collect())) == [("a", 1.12), ("b", 2.68)]
    publish_report(first, "t", target)
    assert read_published(spark, target, "t").count() == 2
    changed = spark.createDataFrame([(1, "x")], "id int, label string")
    publish_table(changed, "t", target)
    again = read_published(spark, target, "t")
    assert again.columns == ["id", "label"] and again.count() == 1
    empty = spark.createDataFrame([], "k string, v double")
    pub = publish_table(empty, "t", target)
    back = read_published(spark, target, "t")
    assert pub.n_rows == 0 and back.count() == 0 and back.columns == ["k", "v"]


def test_failed_write_keeps_previous_content(spark):
    target = _target()
    publish_table(spark.createDataFrame([("a", 1)], "k string, n long"), "t", target)
    before = latest_publication(spark, target, "t")
    # A value that fails only while the new content is written (ANSI cast error in a task).
    failing = spark.createDataFrame([("b", "not a number")], "k string, n string").select(
        "k", F.col("n").cast("long").alias("n")
    )
    with pytest.raises(Exception):
        publish_table(failing, "t", target)
    assert latest_publication(spark, target, "t") == before
    assert [tuple(r) for r in read_published(spark, target, "t").collect()] == [("a", 1)]


def _reports_with_failure(fail_at: str):
    reports = dict(RF.REPORTS)

    def broken(tables, as_of):
        return tables.reservations.select(F.col("total_price").cast("long").alias("price"))

    reports[fail_at] = broken
    return reports


def test_refresh_stops_at_first_failure_and_resume_completes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    target = _target()
    as_of = dt.date(2024, 12, 31)
    with pytest.raises(Exception):
        RF.refresh_reports(spark, root, target, as_of, reports=_reports_with_failure("channel_activation_dates"))
    published = {n for n in RF.REPORTS if latest_publication(spark, target, n) is not None}
    assert published == {"company_directory", "recent_sales_split", "booking_engine_summary"}
    first_versions = {n: latest_publication(spark, target, n).version for n in published}
    resumed = {r.report: (r.n_rows, r.resumed) for r in RF.resume_refresh(spark, root, target, as_of).collect()}
    assert {n for n, (_, was_resumed) in resumed.items() if was_resumed} == set(RF.REPORTS) - published
    for n in published:
        assert latest_publication(spark, target, n).version == first_versions[n]
    fresh_target = _target()
    full = {r.report: r.n_rows for r in RF.refresh_reports(spark, root, fresh_target, as_of).collect()}
    assert {n: rows for n, (rows, _) in resumed.items()} == full
    for n in RF.REPORTS:
        assert read_published(spark, target, n).count() == full[n]
    again = RF.resume_refresh(spark, root, target, as_of).collect()
    assert not any(r.resumed for r in again)


def test_resume_redoes_reports_of_another_date_or_source(spark, data_dir):
    root, target = f"{data_dir}/sf0.001", _target()
    first, other = dt.date(2024, 12, 31), dt.date(2024, 6, 30)
    few = {n: RF.REPORTS[n] for n in ("recent_sales_split", "company_sales_scorecard")}
    want = {r.report: r.n_rows for r in RF.refresh_reports(spark, root, target, first, reports=few).collect()}
    RF.refresh_reports(spark, root, target, other, reports=few)
    for source in (root, f"{data_dir}/odd", root):
        resumed = RF.resume_refresh(spark, source, target, first, reports=few).collect()
        assert all(r.resumed for r in resumed)
        assert all(read_published(spark, target, r.report).count() == r.n_rows for r in resumed)
    assert {r.report: r.n_rows for r in resumed} == want


def test_a_report_that_cannot_be_planned_leaves_earlier_ones_published(spark, data_dir):
    target = _target()
    reports = {"recent_sales_split": RF.REPORTS["recent_sales_split"], "broken": lambda tables, as_of: tables.reservations.select("no_such_column")}
    with pytest.raises(Exception, match="no_such_column"):
        RF.refresh_reports(spark, f"{data_dir}/sf0.001", target, reports=reports)
    assert latest_publication(spark, target, "recent_sales_split") is not None
    assert latest_publication(spark, target, "broken") is None


def test_refresh_row_counts_match_reports(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    target = _target()
    out = {r.report: r.n_rows for r in RF.refresh_reports(spark, root, target).collect()}
    assert list(out) == list(RF.REPORTS)
    for name, n in out.items():
        assert read_published(spark, target, name).count() == n
