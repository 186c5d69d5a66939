"""The scorecard history over made-up bookings, dealt over many tasks."""

from __future__ import annotations

import datetime as dt
import random

from staymetrics.plans import history


def test_tasks_follow_the_table_and_the_figures_do_not_change(spark, monkeypatch):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(2000):
        recorded = start + dt.timedelta(days=rng.randrange(200), seconds=i)
        company = "large" if i % 2 else f"c{rng.randrange(40)}"
        made = recorded + dt.timedelta(days=rng.randrange(-150, 120))
        rows.append((company, made, recorded, str(rng.randrange(1, 900)), rng.choice("abc"), rng.choice([None, 1])))
    rows += [(None, start, start, "5", "a", 1), ("c1", start, None, "5", "a", 1), ("c1", None, start, "5", "a", None), ("unlisted", start, start, "5", "a", 1)]
    bookings = spark.createDataFrame(
        rows, "company_id string, reservation_date timestamp_ntz, created_at timestamp_ntz, total_price_brl string, booking_engine string, id_pixel_event long"
    )
    listed = [f"c{i}" for i in range(40)] + ["large", "large"]
    companies = spark.createDataFrame([(c,) for c in listed], "company_id string")
    monkeypatch.setattr(history, "SALES_PER_TASK", 100)
    result = history.scorecard_history(companies, bookings)
    assert result.rdd.getNumPartitions() == 21

    ends = sorted({(dt.date(r[2].year, r[2].month, 1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1) for r in rows if r[2]})
    expected = {}
    for end in ends:
        for company in set(listed):
            known = [r for r in rows if r[0] == company and r[2] and r[2].date() <= end]
            if known:
                days = [((end - r[1].date()).days if r[1] else None, float(r[3])) for r in known]
                within = [[price for day, price in days if day is not None and day <= w] for w in (30, 90)]
                dated = [r for r in known if r[1]]
                engine = max(dated, key=lambda r: (r[1], r[4]))[4] if dated else "a"
                expected[end, company] = (any(r[5] for r in known), engine, len(known), sum(p for _, p in days), *(f(w) for w in within for f in (len, sum)))
    got = {(r.as_of, r.company_id): tuple(r)[2:] for r in result.collect()}
    assert got == expected
