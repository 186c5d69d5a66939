"""Hand-computed cases for the JSON, money and rounding rules and the report boundaries."""

from __future__ import annotations

import datetime as dt


from staymetrics.functions import json as J
from staymetrics.functions.money import is_valid_money, money
from staymetrics.functions.rounding import round_half_even
from staymetrics.plans import activations as A
from staymetrics.plans import analytics as AN
from staymetrics.plans import channels as CH
from staymetrics.plans import churn as CU
from staymetrics.plans import contracts as CO
from staymetrics.plans import directory as DI
from staymetrics.plans import sales as SA
from staymetrics.sources.schemas import COUNTER_COLUMNS, SOURCE_SCHEMAS

D, T = dt.date, dt.datetime


def frame(spark, table, rows):
    """Rows given as dicts; missing columns are NULL."""
    schema = SOURCE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_json_scalar_rule(spark):
    docs = [
        ('{"d": false}', "false"),
        ('{"d": "false"}', "false"),
        ('{"d": 12}', "12"),
        ('{"d": true}', "true"),
        ('{"d": null}', None),
        ('{"d": {"x": 1}}', None),
        ('{"d": [1]}', None),
        ('{"d": 1', None),
        ("{}", None),
        (None, None),
    ]
    df = spark.createDataFrame([(d,) for d, _ in docs], "j string")
    got = [r[0] for r in df.select(J.scalar(J.parse("j"), "d")).collect()]
    assert got == [want for _, want in docs]


def test_indexed_step_and_locale_fallback(spark):
    df = spark.createDataFrame(
        [('[{"contractId": 7}]', '{"pt-br": "", "en-us": "x"}'), ('{"0": {"contractId": "8"}}', '{"pt-br": {}, "text": "t"}'), ("[]", None)],
        "c string, n string",
    )
    got = df.select(
        J.scalar(J.parse("c"), 0, "contractId"), J.first_scalar(J.parse("n"), DI.NAME_LOCALES)
    ).collect()
    assert [tuple(r) for r in got] == [("7", ""), ("8", "t"), (None, None)]


def test_money_rule_and_rounding(spark):
    texts = ["1234.50", "1234", "-5", "1e3", "", "N/A", "1.234,50", " 12", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(money("t"), is_valid_money("t")).collect()
    assert [r[0] for r in got] == [1234.5, 1234.0, -5.0, 1000.0, None, None, None, None, None]
    assert [r[1] for r in got] == [True, True, True, True, False, False, False, False, True]
    vals = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (None,)], "v double")
    assert [r[0] for r in vals.select(round_half_even("v", 2)).collect()] == [0.12, 1.01, 2.68, None]


def test_enabled_rule(spark):
    settings = [None, "{}", "{bad", '{"disabled": false}', '{"disabled": "false"}', '{"disabled": true}', '{"disabled": 0}', '{"disabled": "False"}']
    companies = frame(spark, "companies", [{"company_id": f"c{i}", "json": s} for i, s in enumerate(settings)])
    got = {r.company_id: r.enabled for r in DI.company_settings(companies).collect()}
    assert got == {"c0": True, "c1": True, "c2": True, "c3": True, "c4": True, "c5": False, "c6": False, "c7": False}


def test_directory_expands_tenants_without_dedup(spark):
    companies = frame(spark, "companies", [{"company_id": "a"}, {"company_id": "b"}, {"company_id": "c"}])
    orgs = frame(
        spark,
        "flow_orgs",
        [
            {"id_organization": 1, "status": "active", "ids_external_partner": '["a", "a"]', "name_i18n": '{"text": "T1"}'},
            {"id_organization": 2, "status": "active", "ids_external_partner": '["a"]', "name_i18n": '{"en-us": "T2"}'},
            {"id_organization": 3, "status": "Active", "ids_external_partner": '["b"]', "name_i18n": '{"text": "T3"}'},
        ],
    )
    got = sorted((r.company_id, r.flow_name) for r in DI.company_directory(companies, orgs).collect())
    assert got == [("a", "T1"), ("a", "T1"), ("a", "T2"), ("b", None), ("c", None)]


def test_recent_sales_window_and_null_sides(spark):
    res = frame(
        spark,
        "reservations",
        [
            {"id": 1, "company_id": "a", "reservation_date": T(2024, 2, 28), "total_price_brl": "5"},
            {"id": 2, "company_id": "a", "reservation_date": T(2024, 2, 29), "total_price_brl": "10"},
            {"id": 3, "company_id": "a", "reservation_date": T(2024, 6, 5), "total_price_brl": None},
        ],
    )
    got = [tuple(r) for r in SA.recent_sales_split(res, D(2024, 5, 31)).collect()]
    assert got == [("a", 2, None, 10.0, 10.0)]


def test_engine_summary_filters_and_labels(spark):
    companies = frame(spark, "companies", [{"company_id": "a"}, {"company_id": "a.b"}, {"company_id": "z", "json": '{"disabled": true}'}])
    rows = [
        {"id": 1, "company_id": "a", "booking_engine": None, "id_pixel_event": 1, "total_price": "10", "total_price_brl": "50", "created_at": T(2024, 1, 1)},
        {"id": 2, "company_id": "a", "booking_engine": "Não identificado", "id_pixel_event": 1, "total_price": "N/A", "created_at": T(2024, 1, 2)},
        {"id": 3, "company_id": "a.b", "booking_engine": None, "id_pixel_event": 1, "total_price": "7", "created_at": T(2024, 1, 3)},
        {"id": 4, "company_id": "a", "booking_engine": None, "id_pixel_event": None, "total_price": "7", "created_at": T(2024, 1, 4)},
        {"id": 5, "company_id": "unknown", "booking_engine": None, "id_pixel_event": 1, "total_price": "7", "created_at": T(2024, 1, 5)},
        {"id": 6, "company_id": "z", "booking_engine": None, "id_pixel_event": 1, "total_price": "1", "created_at": T(2024, 1, 6)},
    ]
    got = sorted((r.booking_engine, r.n_reservations, r.n_companies, r.n_enabled_companies, r.revenue) for r in SA.booking_engine_summary(frame(spark, "reservations", rows), companies).collect())
    assert got == [("Não identificado", 1, 1, 1, 0.0), ("Não identificado", 2, 2, 1, 11.0)]


def _daily(spark, rows):
    base = {c: 0 for c in COUNTER_COLUMNS}
    return frame(spark, "daily_indicators", [{**base, **r} for r in rows])


def test_activation_threshold_peers_and_null_dates(spark):
    rows = [
        {"company_id": "a", "grouped_date": D(2024, 1, 1), "count_site": 3},
        {"company_id": "a", "grouped_date": D(2024, 1, 2), "count_site": 3},
        {"company_id": "a", "grouped_date": D(2024, 1, 3), "count_site": 1},
        {"company_id": "b", "grouped_date": D(2024, 1, 1), "count_site": 3},
        {"company_id": "b", "grouped_date": D(2024, 1, 2), "count_site": 3},
        {"company_id": "c", "grouped_date": D(2024, 1, 1), "count_site": 8},
        {"company_id": "c", "grouped_date": D(2024, 1, 1), "count_site": -4},
        {"company_id": "d", "grouped_date": None, "count_site": 9},
        {"company_id": "d", "grouped_date": D(2024, 1, 1), "count_site": 1},
    ]
    got = {r.company_id: r.webchat_date for r in CH.channel_activation_dates(_daily(spark, rows)).collect()}
    assert got == {"a": D(2024, 1, 3), "b": None, "c": None, "d": None}


def test_addon_contract_flags(spark):
    contracts = frame(
        spark,
        "contracts",
        [
            {"id": 1, "company_id": "a", "approved": "true", "churn": "false", "has_flow": "true", "flow_contract_id": 10, "business_name": "x"},
            {"id": 2, "company_id": "b", "approved": "true", "churn": None, "has_flow": "true", "flow_contract_id": 11, "business_name": "x"},
        ],
    )
    addons = frame(spark, "flow_contracts", [{"flow_contract_id": 10, "flow_pricing_plan_id": 1, "churned": None}, {"flow_contract_id": 11, "flow_pricing_plan_id": 1, "churned": "false"}])
    plans = frame(spark, "flow_plans", [{"flow_pricing_plan_id": 1, "name": "P"}])
    got = [(r.company_id, r.plan_name, r.churned) for r in CO.active_addon_contracts(contracts, addons, plans).collect()]
    assert got == [("a", "P", None)]


def test_webchat_needs_two_sessions_and_credits_first_id(spark):
    conv = frame(
        spark,
        "attendance_conversations",
        [
            {"conversation_id": 1, "attendance_id": 1, "company_id": "a", "channel": "chat_web", "attendance_created_at": T(2024, 1, 5)},
            {"conversation_id": 2, "attendance_id": 1, "company_id": "a", "channel": "chat_web", "attendance_created_at": T(2024, 1, 5)},
            {"conversation_id": 3, "attendance_id": 2, "company_id": "b", "channel": "chat_web", "attendance_created_at": T(2024, 1, 7, 23)},
            {"conversation_id": 4, "attendance_id": 3, "company_id": "b", "channel": "chat_web", "attendance_created_at": T(2024, 1, 6, 1)},
            {"conversation_id": 5, "attendance_id": 4, "company_id": "b", "channel": "Chat_Web", "attendance_created_at": T(2023, 1, 1)},
        ],
    )
    assert [tuple(r) for r in A.activation_webchat(conv).collect()] == [("b", "bot", "2024-01-06")]
    wallets = frame(
        spark,
        "wallets",
        [
            {"id_wallet": 1, "id_account": 1, "account_external_ids": '["a", "b"]', "id_wallet_type": 2, "status": "active", "created_at": T(2024, 2, 1)},
            {"id_wallet": 2, "id_account": 2, "account_external_ids": "[]", "id_wallet_type": 2, "status": "active", "created_at": T(2024, 3, 1)},
            {"id_wallet": 3, "id_account": 3, "account_external_ids": '{"0": "c"}', "id_wallet_type": 2, "status": "active", "created_at": T(2024, 4, 1)},
            {"id_wallet": 4, "id_account": 4, "account_external_ids": '["d"]', "id_wallet_type": 2, "status": "closed", "created_at": T(2024, 4, 1)},
        ],
    )
    got = sorted((r.company_id or "", r.activation_dt) for r in A.activation_credits(wallets).collect())
    assert got == [("", "2024-03-01"), ("a", "2024-02-01"), ("c", "2024-04-01")]


def test_workflow_tenant_rules(spark):
    orgs = frame(
        spark,
        "flow_orgs",
        [
            {"id_organization": 1, "id_partner": 1, "status": "inactive", "configuration": "{}", "ids_external_partner": '["a", 5]'},
            {"id_organization": 2, "id_partner": 1, "status": "active", "configuration": None, "ids_external_partner": '["b"]'},
            {"id_organization": 3, "id_partner": 1, "status": "active", "configuration": '{"tags": ["ignore-alerts"]}', "ids_external_partner": '["c"]'},
            {"id_organization": 4, "id_partner": 1, "status": "active", "configuration": '{"tags": ["Ignore-Alerts"]}', "ids_external_partner": '["d"]'},
        ],
    )
    runs = frame(spark, "flow_runs", [{"id": i, "id_organization": i, "status": "finished", "created_at": T(2024, 1, i)} for i in range(1, 5)])
    got = sorted(tuple(r) for r in A.activation_workflow(orgs, runs).collect())
    assert got == [("5", "Flow", "2024-01-01"), ("a", "Flow", "2024-01-01"), ("d", "Flow", "2024-01-04")]


def test_scorecard_cap_windows_and_empty_company(spark):
    as_of = D(2024, 12, 31)
    companies = frame(spark, "companies", [{"company_id": "a"}, {"company_id": "empty"}])
    ages = [30, 31, 90, 91, -1]
    rows = [
        {"id": i, "company_id": "a", "reservation_date": T(2024, 12, 31) - dt.timedelta(days=d), "total_price_brl": "1"}
        for i, d in enumerate(ages)
    ]
    rows += [
        {"id": 10, "company_id": "a", "reservation_date": T(2020, 1, 1), "total_price_brl": "99999.99"},
        {"id": 11, "company_id": "a", "reservation_date": T(2020, 1, 1), "total_price_brl": "100000"},
    ]
    got = {r.company_id: tuple(r)[1:] for r in SA.company_sales_scorecard(companies, frame(spark, "reservations", rows), as_of).collect()}
    assert got["a"][2:] == (6, 100004.99, 2, 2.0, 4, 4.0)
    assert got["empty"] == (False, None, 0, None, 0, 0.0, 0, 0.0)


def test_pre_churn_window_boundaries_and_pooling(spark):
    contracts = frame(
        spark,
        "contracts",
        [
            {"id": 1, "company_id": "m", "churned_at": "2024-04-01 00:00:00", "business_name": "x"},
            {"id": 2, "company_id": "n", "churned_at": "2024-04-01 12:00:00", "business_name": "x"},
            {"id": 3, "company_id": "p", "churned_at": "2024-04-01 12:00:00", "business_name": "x"},
            {"id": 4, "company_id": "p", "churned_at": "2024-04-05 12:00:00", "business_name": "x"},
            {"id": 5, "company_id": "q", "churned_at": "2024-04-01 00:00:00", "business_name": "x"},
            {"id": 6, "company_id": "z", "churned_at": "2024-04-01 00:00:00", "business_name": "x"},
        ],
    )
    days = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3), D(2024, 3, 31), D(2024, 4, 1)]
    rows = [{"company_id": c, "grouped_date": d, "count_site": 1} for c in ("m", "n") for d in days]
    rows += [{"company_id": "p", "grouped_date": D(2024, 3, 30), "count_site": 5, "count_human": 1}]
    rows += [{"company_id": "q", "grouped_date": D(2024, 3, 1)}]
    pairs = sorted((r.contract_id, r.grouped_date) for r in CU.churn_window_rows(contracts, _daily(spark, rows)).collect())
    assert [d for c, d in pairs if c == 1] == [D(2024, 1, 2), D(2024, 1, 3), D(2024, 3, 31)]
    assert [d for c, d in pairs if c == 2] == [D(2024, 1, 3), D(2024, 3, 31), D(2024, 4, 1)]
    got = {}
    for r in CU.pre_churn_activity(contracts, _daily(spark, rows)).collect():
        got.setdefault(r.company_id, []).append((r.n_webchat, r.active_webchat, r.human_days))
    assert got["p"] == [(10, True, 1), (10, True, 1)]
    assert got["q"] == [(0, False, 0)]
    assert got["z"] == [(None, None, None)]


def test_monthly_sessions_and_bookings_groups(spark):
    conversations = frame(
        spark,
        "attendance_conversations",
        [
            {"attendance_id": 1, "company_id": "a", "attendance_created_at": T(2024, 3, 1, 9)},
            {"attendance_id": 1, "company_id": "a", "attendance_created_at": T(2024, 3, 1, 9)},
            {"attendance_id": 2, "company_id": "a", "attendance_created_at": T(2024, 3, 31, 23, 59)},
            {"attendance_id": 3, "company_id": None, "attendance_created_at": T(2024, 3, 2)},
            {"attendance_id": 4, "company_id": "a", "attendance_created_at": None},
            {"attendance_id": None, "company_id": "a", "attendance_created_at": T(2024, 3, 3)},
        ],
    )
    reservations = frame(
        spark,
        "reservations",
        [
            {"id": 10, "company_id": "a", "reservation_date": T(2024, 3, 5)},
            {"id": 10, "company_id": "a", "reservation_date": T(2024, 3, 5)},
            {"id": 11, "company_id": "a", "reservation_date": T(2024, 4, 1)},
            {"id": 12, "company_id": None, "reservation_date": T(2024, 3, 9)},
            {"id": 13, "company_id": None, "reservation_date": T(2024, 3, 10)},
            {"id": 14, "company_id": "b", "reservation_date": None},
        ],
    )
    got = sorted(
        (tuple(r) for r in AN.monthly_sessions_and_bookings(conversations, reservations).collect()),
        key=lambda r: (r[0] or "", r[1]),
    )
    assert got == [
        (None, D(2024, 3, 1), 1, 2, 2.0),
        ("a", D(2024, 3, 1), 2, 1, 0.5),
        ("a", D(2024, 4, 1), 0, 1, None),
    ]
