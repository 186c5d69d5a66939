"""Checks in SQL over source tables and published reports.

A check is a name and a statement that gives the offending rows. It names every table as
``database.table``, sources and reports alike, so an analyst can write one without knowing where data lies.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.sources.catalog import quoted

#: Contradictions between reports, or between a report and its sources. ``{reports}`` is the reports' database.
REPORT_CHECKS = {
    "unused_addon": """
        SELECT a.* FROM {reports}.active_addon_contracts a
        LEFT ANTI JOIN {reports}.product_activations p ON p.company_id = a.company_id AND p.product = 'Flow'
    """,
    "active_before_creation": """
        SELECT p.* FROM {reports}.product_activations p
        JOIN hotels.companies c ON c.company_id = p.company_id
        WHERE CAST(p.activation_dt AS DATE) < CAST(c.created_at AS DATE)
    """,
    "sales_of_unknown_company": """
        SELECT s.* FROM {reports}.recent_sales_split s
        LEFT ANTI JOIN hotels.companies c ON c.company_id = s.company_id
    """,
    "churned_but_selling": """
        SELECT k.* FROM sales.contracts k
        LEFT SEMI JOIN {reports}.company_sales_scorecard s ON s.company_id = k.company_id AND s.n_sales_30d > 0
        WHERE k.churn = 'true'
    """,
}


def run_checks(spark: SparkSession, checks: Mapping[str, str], reports: str) -> DataFrame:
    """``(check_name, n_rows)`` for every check, 0 where it finds nothing. ``reports`` is the database that
    ``{reports}`` in a statement stands for."""
    counts = [
        spark.sql(text.replace("{reports}", quoted(reports))).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("check_name"), "n_rows")
        for name, text in checks.items()
    ]
    return reduce(DataFrame.unionByName, counts) if counts else spark.createDataFrame([], "check_name string, n_rows long")
