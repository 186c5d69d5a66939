"""Plan shape of the reports: no Python work, no cartesian products, filters reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from staymetrics.publish.refresh import REPORTS
from staymetrics.sources.tables import SourceTables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


@pytest.mark.parametrize("name", list(REPORTS))
def test_report_plan_stays_in_the_jvm(spark, sf001, name):
    tables = SourceTables(spark, sf001)
    plan = _plan(REPORTS[name](tables, None))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_date_window_reaches_the_parquet_scan(spark, sf001):
    tables = SourceTables(spark, sf001)
    plan = _plan(REPORTS["recent_sales_split"](tables, "2024-12-31"))
    assert "PushedFilters: [IsNotNull(reservation_date), GreaterThanOrEqual(reservation_date," in plan


def test_scans_read_only_needed_columns(spark, sf001):
    tables = SourceTables(spark, sf001)
    plan = _plan(REPORTS["recent_sales_split"](tables, "2024-12-31"))
    assert "ReadSchema: struct<company_id:string,user_id:bigint,reservation_date:timestamp_ntz,total_price_brl:string>" in plan


def test_scorecard_never_sorts_raw_sales(spark, sf001):
    plan = _plan(REPORTS["company_sales_scorecard"](SourceTables(spark, sf001), "2024-12-31"))
    physical = plan[plan.index("== Physical Plan ==") :]
    # The aggregation nearest to the scan is printed last.
    lowest = [line for line in physical.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate" in lowest and "SortAggregate" not in lowest
    assert "booking_engine" in lowest
