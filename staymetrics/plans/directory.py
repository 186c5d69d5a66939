"""Company settings, workflow tenants and the company directory.

Settings and tenant lists are JSON text. Each document is parsed once into a variant column and
read with the shared scalar rule (see ``staymetrics.functions.json``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.functions import json as J
from staymetrics.operators.joins import expand_id_list

# Language fallback for a tenant's display name, in order of preference.
NAME_LOCALES = ("pt-br", "en-us", "es-es", "text")


def enabled_flag(disabled_raw):
    """A company is enabled when its ``disabled`` setting is missing or exactly 'false'."""
    return F.coalesce(disabled_raw, F.lit("false")) == F.lit("false")


def company_settings(companies: DataFrame) -> DataFrame:
    """Each company's settings: raw ``disabled`` value, enabled state, phone numbers and locale.

    Malformed or NULL settings have no keys, so such a company is enabled with no numbers.
    """
    doc = J.parse(F.col("json"))
    parsed = companies.select("company_id", F.col("json").isNotNull().alias("has_settings"), doc.alias("_doc"))
    disabled = J.scalar(F.col("_doc"), "disabled")
    return parsed.select(
        "company_id",
        disabled.alias("disabled_raw"),
        enabled_flag(disabled).alias("enabled"),
        J.scalar(F.col("_doc"), "whatsAppNumberGupshup").alias("whatsapp_number"),
        J.scalar(F.col("_doc"), "code7PhoneNumber").alias("voip_number"),
        J.scalar(F.col("_doc"), "locale").alias("locale"),
        "has_settings",
    )


def company_enabled(companies: DataFrame) -> DataFrame:
    """``(company_id, enabled)`` for every company."""
    disabled = J.scalar(J.parse(F.col("json")), "disabled")
    return companies.select("company_id", enabled_flag(disabled).alias("enabled"))


def tenant_names(flow_orgs: DataFrame) -> DataFrame:
    """Each tenant's display name: the first scalar among the fallback locales."""
    return flow_orgs.select(
        "id_organization",
        "status",
        J.first_scalar(J.parse(F.col("name_i18n")), NAME_LOCALES).alias("name"),
    )


def tenant_company_links(flow_orgs: DataFrame) -> DataFrame:
    """One row per element of each tenant's company-id list, with its position.

    Strings lose their quotes and numbers keep their JSON spelling; NULL and empty lists give no
    rows, and a repeated id gives one row per occurrence.
    """
    expanded = expand_id_list(
        flow_orgs.select("id_organization", "ids_external_partner", "status", "id_partner", "configuration"),
        "ids_external_partner",
    )
    return expanded.select(
        "id_organization",
        F.col("position").cast("int").alias("position"),
        F.col("listed_id").alias("company_id"),
        "status",
        "id_partner",
        "configuration",
    )


def company_directory(companies: DataFrame, flow_orgs: DataFrame) -> DataFrame:
    """Enabled companies with their WhatsApp and VoIP numbers and each active tenant's name.

    One row per enabled company and each element of an active tenant's list naming it; a
    company that no active tenant lists appears once with a NULL name.
    """
    settings = company_settings(companies).where(F.col("enabled"))
    active = flow_orgs.where(F.col("status") == F.lit("active"))
    named = active.select(
        "ids_external_partner",
        J.first_scalar(J.parse(F.col("name_i18n")), NAME_LOCALES).alias("flow_name"),
    )
    links = expand_id_list(named, "ids_external_partner").select(
        F.col("listed_id").alias("company_id"), "flow_name"
    ).where(F.col("company_id").isNotNull())
    return settings.join(links, "company_id", "left").select(
        "company_id", "whatsapp_number", "voip_number", "flow_name"
    )


def company_json_validation(companies: DataFrame) -> DataFrame:
    """Companies whose settings or contract-list text is not one well-formed JSON document."""
    checks = [
        companies.select(
            "company_id",
            F.lit(column).alias("column_name"),
            F.length(F.col(column)).cast("int").alias("raw_length"),
            J.is_well_formed(F.col(column)).alias("_ok"),
        )
        for column in ("json", "company_contracts")
    ]
    both = checks[0].unionByName(checks[1])
    return both.where(~F.col("_ok")).drop("_ok")


def tenant_id_array_validation(flow_orgs: DataFrame) -> DataFrame:
    """Tenants whose company-id list is not NULL and not a JSON array of scalars."""
    problem = J.array_problem(F.col("ids_external_partner"))
    return flow_orgs.select(
        "id_organization", F.col("ids_external_partner").alias("raw_value"), problem.alias("problem")
    ).where(F.col("problem").isNotNull())
