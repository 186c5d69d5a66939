"""First activation date of each product per company, and the combined product report.

Every product reduces its facts to the earliest date per company. Where facts belong to a
workflow tenant, they are reduced per tenant first and only the per-tenant minimum is expanded
to the companies the tenant lists, so the expansion never multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.functions import json as J
from staymetrics.functions.dates import date_text
from staymetrics.operators.joins import expand_id_list
from staymetrics.plans.contracts import company_first_contract

# Product labels of the activation report, one per product.
PRODUCT_LABELS = {
    "webchat": "bot",
    "whatsapp": "WhatsApp",
    "voice": "Voip",
    "workflow": "Flow",
    "workflow_send": "Flow - Envio WA",
    "credits": "WhatsApp Credits",
}
WORKFLOW_PARTNER_ID = 1
WHATSAPP_SENT_EVENT = 5
CREDITS_WALLET_TYPE = 2
IGNORE_ALERTS_TAG = "ignore-alerts"

ACTIVATION_COLUMNS = ["company_id", "product", "activation_dt"]


def _labelled(df: DataFrame, product: str, first: str) -> DataFrame:
    return df.select("company_id", F.lit(product).alias("product"), date_text(F.col(first)).alias("activation_dt"))


def activation_webchat(attendance_conversations: DataFrame, label: str = PRODUCT_LABELS["webchat"]) -> DataFrame:
    """Earliest web-chat session per company with more than one distinct web-chat session.

    "More than one distinct session" is tested as the smallest and largest session id
    differing, which aggregates map-side instead of gathering every session id of a company.
    """
    web = attendance_conversations.where(F.col("channel") == "chat_web")
    per_company = web.groupBy("company_id").agg(
        F.min("attendance_created_at").alias("first_at"),
        F.min("attendance_id").alias("_lo"),
        F.max("attendance_id").alias("_hi"),
    )
    return _labelled(per_company.where(F.col("_lo") != F.col("_hi")), label, "first_at")


def activation_whatsapp(attendance_conversations: DataFrame, label: str = PRODUCT_LABELS["whatsapp"]) -> DataFrame:
    """Earliest WhatsApp session per company."""
    wa = attendance_conversations.where(F.col("channel") == "whatsapp")
    per_company = wa.groupBy("company_id").agg(F.min("attendance_created_at").alias("first_at"))
    return _labelled(per_company, label, "first_at")


def activation_voice(daily_indicators: DataFrame, label: str = PRODUCT_LABELS["voice"]) -> DataFrame:
    """Earliest day with positive voice activity per company (NULL when only undated rows)."""
    voice = daily_indicators.where(F.col("count_voice") > 0)
    per_company = voice.groupBy("company_id").agg(F.min("grouped_date").alias("first_at"))
    return _labelled(per_company, label, "first_at")


def workflow_tenants(flow_orgs: DataFrame) -> DataFrame:
    """Tenants of the workflow partner whose configuration is set and does not opt out of alerts."""
    return flow_orgs.where(
        (F.col("id_partner") == WORKFLOW_PARTNER_ID)
        & F.col("configuration").isNotNull()
        & ~F.col("configuration").contains(IGNORE_ALERTS_TAG)
    ).select("id_organization", "ids_external_partner")


def _credited_to_companies(per_tenant: DataFrame, flow_orgs: DataFrame, label: str) -> DataFrame:
    tenants = workflow_tenants(flow_orgs)
    joined = per_tenant.join(tenants, "id_organization", "inner")
    expanded = expand_id_list(joined, "ids_external_partner", text="unquoted")
    per_company = expanded.groupBy(F.col("listed_id").alias("company_id")).agg(F.min("first_at").alias("first_at"))
    return _labelled(per_company, label, "first_at")


def activation_workflow(flow_orgs: DataFrame, flow_runs: DataFrame, label: str = PRODUCT_LABELS["workflow"]) -> DataFrame:
    """Earliest finished workflow run of any tenant listing the company."""
    per_tenant = (
        flow_runs.where(F.col("status") == "finished")
        .groupBy("id_organization")
        .agg(F.min("created_at").alias("first_at"))
    )
    return _credited_to_companies(per_tenant, flow_orgs, label)


def activation_workflow_send(
    flow_orgs: DataFrame, flow_events: DataFrame, label: str = PRODUCT_LABELS["workflow_send"]
) -> DataFrame:
    """Earliest WhatsApp message sent by a workflow of any tenant listing the company."""
    per_tenant = (
        flow_events.where(F.col("id_app_event") == WHATSAPP_SENT_EVENT)
        .groupBy("id_organization")
        .agg(F.min("created_at").alias("first_at"))
    )
    return _credited_to_companies(per_tenant, flow_orgs, label)


def activation_credits(wallets: DataFrame, label: str = PRODUCT_LABELS["credits"]) -> DataFrame:
    """Earliest active WhatsApp-credit wallet, credited to the account's first external id.

    Accounts without a first id form one row with a NULL company.
    """
    active = wallets.where((F.col("id_wallet_type") == CREDITS_WALLET_TYPE) & (F.col("status") == "active"))
    company = J.scalar(J.parse(F.col("account_external_ids")), 0)
    per_company = active.groupBy(company.alias("company_id")).agg(F.min("created_at").alias("first_at"))
    return _labelled(per_company, label, "first_at")


def all_activations(
    attendance_conversations: DataFrame,
    daily_indicators: DataFrame,
    flow_orgs: DataFrame,
    flow_runs: DataFrame,
    flow_events: DataFrame,
    wallets: DataFrame,
) -> DataFrame:
    """Bag union of the six product activations."""
    parts = [
        activation_webchat(attendance_conversations),
        activation_whatsapp(attendance_conversations),
        activation_voice(daily_indicators),
        activation_workflow(flow_orgs, flow_runs),
        activation_workflow_send(flow_orgs, flow_events),
        activation_credits(wallets),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def product_activations(
    attendance_conversations: DataFrame,
    daily_indicators: DataFrame,
    flow_orgs: DataFrame,
    flow_runs: DataFrame,
    flow_events: DataFrame,
    wallets: DataFrame,
    companies: DataFrame,
    contracts: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """All product activations enriched with the company's first contract and its country."""
    activations = all_activations(attendance_conversations, daily_indicators, flow_orgs, flow_runs, flow_events, wallets)
    enrich = company_first_contract(companies, contracts, countries).drop("country_id")
    return activations.join(enrich, "company_id", "left").select(
        "company_id",
        "product",
        "activation_dt",
        "contract_id",
        "business_name",
        "company_name",
        "tax_id",
        "country_name",
        "country_initials",
    )


def product_adoption_summary(activations: DataFrame, voice_label: str = PRODUCT_LABELS["voice"]) -> DataFrame:
    """How many companies adopted each number of products, and how many of those use voice."""
    per_company = (
        activations.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count_distinct("product").cast("int").alias("n_products"),
            F.bool_or(F.col("product") == voice_label).alias("_voice"),
        )
    )
    return per_company.groupBy("n_products").agg(
        F.count(F.lit(1)).alias("n_companies"), F.count_if(F.col("_voice")).alias("companies_with_voice")
    )
