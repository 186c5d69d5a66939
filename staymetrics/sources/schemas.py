"""Declared schemas of the source exports.

JSON documents, money amounts and yes/no flags arrive as text and stay text at rest; they are
interpreted by the functions in ``staymetrics.functions``. Timestamps carry no zone and are UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, TS, D = StringType(), LongType(), TimestampNTZType(), DateType()

COUNTER_COLUMNS = [
    "count_site",
    "count_whatsapp",
    "count_instagram",
    "count_facebook",
    "count_email",
    "count_voice",
    "count_booking",
    "count_expedia",
    "count_tiktok",
    "count_human",
]

SOURCE_SCHEMAS: dict[str, StructType] = {
    "companies": _schema(("company_id", S), ("json", S), ("company_contracts", S), ("created_at", TS)),
    "reservations": _schema(
        ("id", L),
        ("company_id", S),
        ("user_id", L),
        ("reservation_date", TS),
        ("created_at", TS),
        ("currency", S),
        ("total_price", S),
        ("total_price_brl", S),
        ("booking_engine", S),
        ("id_pixel_event", L),
    ),
    "daily_indicators": _schema(("company_id", S), ("grouped_date", D), *[(c, L) for c in COUNTER_COLUMNS]),
    "flow_orgs": _schema(
        ("id_organization", L),
        ("ids_external_partner", S),
        ("name_i18n", S),
        ("status", S),
        ("id_partner", L),
        ("configuration", S),
        ("created_at", TS),
    ),
    "flow_runs": _schema(("id", L), ("id_organization", L), ("created_at", TS), ("status", S)),
    "flow_events": _schema(("id", L), ("id_organization", L), ("created_at", TS), ("id_app_event", L)),
    "contracts": _schema(
        ("id", L),
        ("company_id", S),
        ("approved", S),
        ("churn", S),
        ("has_flow", S),
        ("flow_contract_id", L),
        ("churned_at", S),
        ("business_name", S),
        ("company_name", S),
        ("cnpj", S),
        ("country_id", L),
    ),
    "flow_contracts": _schema(
        ("flow_contract_id", L),
        ("flow_pricing_plan_id", L),
        ("approved_at", TS),
        ("churned", S),
        ("churned_at", TS),
    ),
    "flow_plans": _schema(("flow_pricing_plan_id", L), ("name", S)),
    "countries": _schema(("id", L), ("country_name", S), ("initials", S)),
    "attendance_conversations": _schema(
        ("conversation_id", L),
        ("attendance_id", L),
        ("company_id", S),
        ("contact_channel_id", L),
        ("channel", S),
        ("attendance_created_at", TS),
    ),
    "wallets": _schema(
        ("id_wallet", L),
        ("id_account", L),
        ("account_external_ids", S),
        ("id_wallet_type", L),
        ("status", S),
        ("created_at", TS),
    ),
}

SOURCE_TABLES = list(SOURCE_SCHEMAS)

# Tables that name companies but feed no report, so a refresh doesn't ask for them.
OTHER_SCHEMAS: dict[str, StructType] = {
    "cancel_requests": _schema(("request_id", L), ("contract_id", L), ("company_id", S), ("requested_at", TS)),
}
