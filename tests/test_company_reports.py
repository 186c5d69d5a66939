"""Activation dates and activity before churn against a plain calculation per company."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from staymetrics import jobs
from staymetrics.sources.tables import read_table

CHANNELS = ["site", "whatsapp", "instagram", "facebook", "email", "voice", "booking", "expedia", "tiktok"]


def by_company(spark, root):
    rows = defaultdict(list)
    for r in read_table(spark, root, "daily_indicators").collect():
        rows[r.company_id].append(r)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_activation_dates(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = {}
    for company, rows in by_company(spark, root).items():
        dates = []
        for column in ("count_site", "count_whatsapp", "count_voice"):
            days = sorted({r.grouped_date for r in rows if r.grouped_date})
            total = lambda day, c=column: sum(r[c] or 0 for r in rows if r.grouped_date and r.grouped_date <= day)
            dates.append(next((d for d in days if total(d) >= 7), None))
        want[company] = tuple(dates)
    got = {r.company_id: (r.webchat_date, r.whatsapp_date, r.voice_date) for r in jobs.channel_activation_dates(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_activity_before_churn(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows, anchors = by_company(spark, root), defaultdict(list)
    for c in read_table(spark, root, "contracts").collect():
        if c.churned_at:
            anchors[c.company_id].append(dt.datetime.fromisoformat(c.churned_at))
    want = []
    for company, times in anchors.items():
        midnight = lambda r: dt.datetime.combine(r.grouped_date, dt.time())
        pool = [r for at in times for r in rows.get(company, ()) if r.grouped_date and at - dt.timedelta(90) <= midnight(r) < at]
        sums = {c: [r[f"count_{c}"] for r in pool if r[f"count_{c}"] is not None] for c in CHANNELS}
        human = defaultdict(int)
        for r in pool:
            human[r.grouped_date] += r.count_human or 0
        figures = [None] * 12
        if pool:
            figures = [sum(sums[c]) if sums[c] else None for c in ("site", "whatsapp")]
            figures += [sum(sums[c]) > 0 for c in CHANNELS] + [sum(n > 0 for n in human.values())]
        want += [(company, at, *figures) for at in times]
    got = [tuple(r) for r in jobs.pre_churn_activity(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
