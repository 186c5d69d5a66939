"""Contract reports: live add-ons, each company's first contract and add-on churn by plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.functions import json as J


def active_addon_contracts(contracts: DataFrame, flow_contracts: DataFrame, flow_plans: DataFrame) -> DataFrame:
    """Approved, unchurned contracts with the workflow add-on, with their live add-on contract
    and its pricing plan. Flags compare as exact text, so NULL fails each test, except that an
    add-on's ``churned`` may be NULL."""
    live = contracts.where(
        (F.col("approved") == "true") & (F.col("churn") == "false") & (F.col("has_flow") == "true")
    ).select("company_id", "flow_contract_id")
    addons = flow_contracts.where((F.col("churned") == "false") | F.col("churned").isNull())
    plans = flow_plans.select("flow_pricing_plan_id", F.col("name").alias("plan_name"))
    return (
        live.join(addons, "flow_contract_id", "inner")
        .join(plans, "flow_pricing_plan_id", "inner")
        .select("company_id", "plan_name", "approved_at", "churned", "churned_at")
    )


def company_first_contract(companies: DataFrame, contracts: DataFrame, countries: DataFrame) -> DataFrame:
    """Each company's first listed contract (``$.0.contractId`` of its contract list) and that
    contract's country. The contract may belong to another company; missing links give NULL."""
    first = companies.select(
        "company_id", J.scalar(J.parse(F.col("company_contracts")), 0, "contractId").alias("contract_id")
    )
    contract_cols = contracts.select(
        F.col("id").alias("_contract_key"),
        "business_name",
        "company_name",
        F.col("cnpj").alias("tax_id"),
        "country_id",
    )
    country_cols = countries.select(F.col("id").alias("_country_key"), "country_name", F.col("initials").alias("country_initials"))
    with_contract = first.join(
        contract_cols, F.col("contract_id").try_cast("long") == F.col("_contract_key"), "left"
    )
    with_country = with_contract.join(country_cols, F.col("country_id") == F.col("_country_key"), "left")
    return with_country.select(
        "company_id",
        "contract_id",
        "business_name",
        "company_name",
        "tax_id",
        "country_id",
        "country_name",
        "country_initials",
    )


def addon_churn_by_plan(flow_contracts: DataFrame, flow_plans: DataFrame) -> DataFrame:
    """Per pricing plan: add-on contracts, churned and live counts, and the median days to churn."""
    days = F.datediff(F.to_date("churned_at"), F.to_date("approved_at"))
    churned = F.col("churned") == "true"
    counted = flow_contracts.groupBy("flow_pricing_plan_id").agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.count_if(churned).alias("n_churned"),
        F.count_if((F.col("churned") == "false") | F.col("churned").isNull()).alias("n_live"),
        F.median(F.when(churned, days.cast("double"))).alias("median_days_to_churn"),
    )
    plans = flow_plans.select("flow_pricing_plan_id", F.col("name").alias("plan_name"))
    return counted.join(plans, "flow_pricing_plan_id", "left").select(
        "flow_pricing_plan_id", "plan_name", "n_contracts", "n_churned", "n_live", "median_days_to_churn"
    )
