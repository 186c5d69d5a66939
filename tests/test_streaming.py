"""Streaming jobs over a table split into files and processed across a stop and restart must
end with the same result as the same computation over the whole table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staymetrics.functions.rounding import round_double_columns
from staymetrics.plans.channels import channel_activation_dates
from staymetrics.sources.tables import read_table
from staymetrics.streaming import jobs as SJ
from tests.compare import normalized
from tests.skewed import skewed_copy


def _split_copy(spark, root, name, out_root, parts):
    """Write ``name`` as ``parts`` files in file order under ``out_root``; return file paths."""
    df = read_table(spark, root, name).withColumn("_pos", F.monotonically_increasing_id())
    folder = os.path.join(out_root, "staging", name)
    df.repartitionByRange(parts, "_pos").sortWithinPartitions("_pos").drop("_pos").write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _link_files(files, root, name, start=0):
    table_dir = os.path.join(root, f"{name}.parquet")
    os.makedirs(table_dir, exist_ok=True)
    for i, f in enumerate(files, start):
        os.link(f, os.path.join(table_dir, f"part-{i:05d}.parquet"))


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.fixture()
def stream_root(spark, sf001):
    """A source folder that receives a table's files in two steps."""
    return tempfile.mkdtemp(prefix="stream-src-")


CASES = {
    "streaming_company_sales": ("reservations", lambda df: SJ.company_sales_result(df)),
    "streaming_hourly_bookings": ("reservations", SJ.hourly_bookings_result),
    "streaming_sliding_revenue": ("reservations", lambda df: SJ.sliding_revenue_result(SJ.daily_revenue_totals(df))),
    "streaming_activation_dates": ("daily_indicators", channel_activation_dates),
    "streaming_session_bursts": ("attendance_conversations", SJ.session_bursts_result),
    "streaming_channel_first_use": (
        "attendance_conversations",
        lambda df: SJ.combine_channel_first_use(SJ.channel_sessions_result(df), SJ.channel_conversations_result(df)),
    ),
}


@pytest.mark.parametrize("job", sorted(CASES))
def test_stream_survives_restart_and_matches_batch(spark, sf001, stream_root, job):
    table, batch_version = CASES[job]
    files = _split_copy(spark, sf001, table, stream_root, 4)
    half = len(files) // 2
    _link_files(files[:half], stream_root, table)
    getattr(SJ, job)(spark, stream_root)
    _link_files(files[half:], stream_root, table, start=half)
    got = getattr(SJ, job)(spark, stream_root)
    expected = round_double_columns(batch_version(read_table(spark, sf001, table)))
    assert _rows(got.select(*expected.columns)) == _rows(expected)


@pytest.mark.parametrize("job", sorted(CASES))
def test_stream_matches_batch_with_a_hot_company(spark, sf001, stream_root, job):
    table, batch_version = CASES[job]
    skewed = skewed_copy(sf001, tempfile.mkdtemp(prefix="skewed-"))
    files = _split_copy(spark, skewed, table, stream_root, 4)
    _link_files(files[:2], stream_root, table)
    getattr(SJ, job)(spark, stream_root)
    _link_files(files[2:], stream_root, table, start=2)
    got = getattr(SJ, job)(spark, stream_root)
    expected = round_double_columns(batch_version(read_table(spark, skewed, table)))
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_closed_days_count_every_timely_booking_however_files_arrive(spark, sf001, stream_root):
    files = _split_copy(spark, sf001, "reservations", stream_root, 4)
    results = []
    for steps in ([files], [files[:1], files[1:3], files[3:]]):
        root, start = tempfile.mkdtemp(prefix="stream-src-"), 0
        for arrived in steps:
            _link_files(arrived, root, "reservations", start=start)
            start += len(arrived)
            got = SJ.streaming_daily_bookings_watermark(spark, root)
        results.append(sorted(tuple(r) for r in got.collect()))
    bookings = [(r.company_id, r.reservation_date.date(), r.created_at.date()) for r in read_table(spark, sf001, "reservations").collect()]
    closed_before = max(recorded for _, _, recorded in bookings) - dt.timedelta(days=3)
    expected = Counter((c, day) for c, day, recorded in bookings if day < closed_before and recorded <= day + dt.timedelta(days=3))
    assert results[0] == results[1] == sorted((*key, n) for key, n in expected.items())
    assert sum(expected.values()) > 0.9 * len(bookings)


@pytest.mark.parametrize("job", sorted({*CASES, "streaming_daily_bookings_watermark"}))
def test_results_of_two_source_folders_stay_apart(spark, sf001, stream_root, job):
    table = CASES.get(job, ("reservations",))[0]
    _link_files(_split_copy(spark, sf001, table, stream_root, 4)[:1], stream_root, table)
    first = _rows(getattr(SJ, job)(spark, stream_root))
    assert _rows(getattr(SJ, job)(spark, sf001)) != first
    assert _rows(getattr(SJ, job)(spark, stream_root)) == first


def test_sliding_revenue_counts_each_booking_in_seven_windows(spark):
    # Made-up bookings for the test.
    at = dt.datetime(2024, 3, 5, 23, 59)
    rows = [("c1", at, "10.5"), ("c1", at + dt.timedelta(days=2), None), ("c1", None, "1")]
    df = spark.createDataFrame(rows, "company_id string, reservation_date timestamp_ntz, total_price_brl string")
    got = {r.window_start.date(): (r.n_reservations, r.revenue_brl) for r in SJ.sliding_revenue_result(SJ.daily_revenue_totals(df)).collect()}
    day = lambda d, m=3: dt.date(2024, m, d)
    assert got == {
        **{day(d, 2): (1, 10.5) for d in (28, 29)},
        **{day(d): (2, 10.5) for d in range(1, 6)},
        **{day(d): (1, None) for d in (6, 7)},
    }


def test_session_bursts_split_on_gaps_over_thirty_minutes(spark):
    # Made-up sessions for the test: 0:00 and 0:30 touch (same burst), 1:00:00.000001 starts a new one.
    rows = [
        (1, 10, "c1", dt.datetime(2024, 1, 1, 0, 0)),
        (2, 10, "c1", dt.datetime(2024, 1, 1, 0, 0)),
        (3, 11, "c1", dt.datetime(2024, 1, 1, 0, 30)),
        (4, 12, "c1", dt.datetime(2024, 1, 1, 1, 0, 0, 1)),
    ]
    df = spark.createDataFrame(rows, "conversation_id long, attendance_id long, company_id string, attendance_created_at timestamp_ntz")
    got = sorted(tuple(r) for r in SJ.session_bursts_result(df).collect())
    assert got == [
        ("c1", dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 30), 2),
        ("c1", dt.datetime(2024, 1, 1, 1, 0, 0, 1), dt.datetime(2024, 1, 1, 1, 0, 0, 1), 1),
    ]


def _bursts_brute_force(times, gap):
    bursts = []
    for t in sorted(times):
        if bursts and t - bursts[-1][1] <= gap:
            bursts[-1][1] = t
            bursts[-1][2] += 1
        else:
            bursts.append([t, t, 1])
    return [tuple(b) for b in bursts]


def test_session_bursts_match_a_plain_pass_over_each_company(spark, sf001):
    sessions = defaultdict(dict)
    for r in read_table(spark, sf001, "attendance_conversations").collect():
        sessions[r.company_id][r.attendance_id] = r.attendance_created_at
    expected = [(c, *burst) for c, own in sessions.items() for burst in _bursts_brute_force(own.values(), dt.timedelta(minutes=30))]
    assert sorted(tuple(r) for r in SJ.streaming_session_bursts(spark, sf001).collect()) == sorted(expected)
