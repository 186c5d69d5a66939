"""Reports as files that read in the report's order."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymetrics.functions.dates import DEFAULT_AS_OF
from staymetrics.functions.rounding import round_double_columns
from staymetrics.publish.refresh import REPORTS, checked_sources, publish_reports

# Sort columns of each report; a minus means descending. NULLs come last either way.
REPORT_ORDERS = {
    "company_directory": ["company_id"],
    "recent_sales_split": ["-total_revenue"],
    "booking_engine_summary": ["booking_engine"],
    "channel_activation_dates": ["company_id"],
    "active_addon_contracts": ["company_id"],
    "product_activations": ["-activation_dt"],
    "company_sales_scorecard": ["-revenue_30d", "-n_sales_30d", "company_id"],
}


def in_order(report: DataFrame, order: list[str]) -> DataFrame:
    """The report sorted over all partitions by ranges; a hash of the row splits runs of equal keys."""
    keys = [F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c).asc_nulls_last() for c in order]
    return report.orderBy(*keys, F.xxhash64(*report.columns))


def read_in_order(spark: SparkSession, path: str) -> DataFrame:
    """The rows below ``path`` with their ``position``, from 1, when files are read in name order.

    Only the number of rows per file is summed up in one place; rows are numbered where they are read.
    """
    rows = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")
    return rows.join(F.broadcast(files.select("_file", before.alias("_before"))), "_file").withColumn(
        "position", F.col("_before") + F.col("_row") + 1
    ).drop("_file", "_row", "_before")


def ordered_report_files(spark: SparkSession, root: str, target: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Publish each sorted report as ``<report>_ordered`` and return its rows' sort values by position.

    ``sort_text`` or ``sort_number`` holds the first sort column, whichever type it has.
    """

    def builder(name: str):
        return lambda tables, day: in_order(round_double_columns(REPORTS[name](tables, day)), REPORT_ORDERS[name])

    tables = checked_sources(spark, root, REPORT_ORDERS)
    builders = {f"{name}_ordered": builder(name) for name in REPORT_ORDERS}
    done = publish_reports(tables, list(builders), target, as_of, uuid.uuid4().hex, builders)
    parts = []
    for pub, (name, order) in zip(done, REPORT_ORDERS.items(), strict=True):
        first = order[0].lstrip("-")
        is_number = first.endswith(("revenue", "revenue_30d"))
        text = F.lit(None) if is_number else F.col(first)
        number = F.col(first) if is_number else F.lit(None)
        parts.append(
            read_in_order(spark, pub.path).select(
                F.lit(name).alias("report"), "position", text.cast("string").alias("sort_text"), number.cast("double").alias("sort_number")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
