"""Company clusters linked by shared workflow tenants or credit accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.functions import json as J
from staymetrics.operators.components import connected_components
from staymetrics.plans.directory import tenant_company_links


def account_company_links(wallets: DataFrame) -> DataFrame:
    """``(id_account, company_id)`` for every string element of an account's id list."""
    arr = J.array_elements(J.parse(F.col("account_external_ids")))
    accounts = wallets.select("id_account", "account_external_ids").distinct()
    exploded = accounts.select("id_account", F.explode(arr).alias("e"))
    is_string = F.schema_of_variant(F.col("e")) == "STRING"
    return exploded.where(is_string).select("id_account", F.col("e").cast("string").alias("company_id"))


def company_link_components(companies: DataFrame, flow_orgs: DataFrame, wallets: DataFrame) -> DataFrame:
    """Each company's cluster: the smallest company id reachable through shared tenants or
    accounts, and the cluster size. Unlinked companies form clusters of one."""
    tenant_members = tenant_company_links(flow_orgs).select(
        F.concat(F.lit("tenant:"), F.col("id_organization").cast("string")).alias("group"), F.col("company_id").alias("node")
    )
    account_members = account_company_links(wallets).select(
        F.concat(F.lit("account:"), F.col("id_account").cast("string")).alias("group"), F.col("company_id").alias("node")
    )
    nodes = companies.select(F.col("company_id").alias("node")).distinct()
    components = connected_components(nodes, tenant_members.unionByName(account_members).where(F.col("node").isNotNull()))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("company_id"), F.col("component").alias("component_id"), "component_size"
    )
