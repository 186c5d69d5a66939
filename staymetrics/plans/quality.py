"""Data-quality jobs: repeated rows, invalid money text, dangling references, inactive accounts.

Checks against another table first reduce the referencing column to its distinct values (or
value counts), which aggregates map-side, so a company that owns a large share of the rows
never forms one oversized join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.functions.money import is_valid_money
from staymetrics.operators.dedup import dedup_by_key, dedup_exact
from staymetrics.plans.directory import company_enabled

MONEY_COLUMNS = ("total_price", "total_price_brl")


def reservations_dedup(reservations: DataFrame) -> DataFrame:
    """One row per reservation id; rows sharing an id are copies of one booking."""
    return dedup_by_key(reservations, ["id"])


def conversations_dedup(attendance_conversations: DataFrame) -> DataFrame:
    """One row per conversation id; rows sharing an id are copies of one conversation."""
    return dedup_by_key(attendance_conversations, ["conversation_id"])


def daily_indicators_dedup(daily_indicators: DataFrame) -> DataFrame:
    """Each distinct counter row once; distinct rows of one company and day are all kept."""
    return dedup_exact(daily_indicators)


def invalid_money_rows(reservations: DataFrame) -> DataFrame:
    """One row per reservation row and money column holding text that is not a number."""
    parts = [
        reservations.where(~is_valid_money(F.col(c))).select(
            "id", F.lit(c).alias("column_name"), F.col(c).alias("raw_value")
        )
        for c in MONEY_COLUMNS
    ]
    return parts[0].unionByName(parts[1])


def split_by_money_validity(reservations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: rows whose money texts are all valid, and the other rows whole."""
    valid = F.lit(True)
    for c in MONEY_COLUMNS:
        valid = valid & is_valid_money(F.col(c))
    return reservations.where(valid), reservations.where(~valid)


# (table, column, referenced table, referenced key) for every checked reference.
REFERENCE_CHECKS = [
    ("reservations", "company_id", "companies", "company_id"),
    ("daily_indicators", "company_id", "companies", "company_id"),
    ("attendance_conversations", "company_id", "companies", "company_id"),
    ("contracts", "company_id", "companies", "company_id"),
    ("flow_runs", "id_organization", "flow_orgs", "id_organization"),
    ("flow_events", "id_organization", "flow_orgs", "id_organization"),
    ("contracts", "flow_contract_id", "flow_contracts", "flow_contract_id"),
    ("flow_contracts", "flow_pricing_plan_id", "flow_plans", "flow_pricing_plan_id"),
]


def orphan_reference_report(tables) -> DataFrame:
    """Rows whose reference matches no key of the referenced table, per table and column.

    Each referencing column is reduced to value counts before it meets the distinct keys of the
    referenced table, so the join holds one row per value instead of one per fact row.
    """
    parts = []
    for table, column, ref_table, ref_key in REFERENCE_CHECKS:
        counts = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        keys = tables[ref_table].select(F.col(ref_key).alias("_value")).distinct().withColumn("_found", F.lit(True))
        joined = counts.join(keys, "_value", "left")
        parts.append(
            joined.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_orphans"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "n_rows", "n_orphans")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def inactive_enabled_companies(companies: DataFrame, reservations: DataFrame, daily_indicators: DataFrame) -> DataFrame:
    """Enabled companies that appear in no reservation and no daily counter row."""
    enabled = company_enabled(companies).where(F.col("enabled")).select("company_id")
    booked = reservations.select("company_id").distinct()
    active = daily_indicators.select("company_id").distinct()
    quiet = enabled.join(booked, "company_id", "left_anti").join(active, "company_id", "left_anti")
    return companies.select("company_id", "created_at").join(quiet, "company_id", "left_semi")
