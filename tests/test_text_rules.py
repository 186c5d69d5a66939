"""What counts as one JSON document, a company list and an amount, and what survives a CSV export."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from staymetrics import jobs
from staymetrics.functions.json import array_problem, is_well_formed
from staymetrics.functions.money import is_valid_money
from staymetrics.sources.csv_results import read_csv_result, write_csv_result


def texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_only_one_document_is_well_formed(spark):
    cases = {
        '{"a":1}': True, ' [1, 2] ': True, "null": True, '"x"': True, '{"a":1,"a":2}': True, "{}": True,
        '{"a":1} garbage': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, '1,"w":2': False, "": False, '{"a":': False, "1] [2": False,
    }
    rows = texts(spark, cases).select("t", is_well_formed("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == cases


def test_company_lists(spark):
    cases = {'["a", 1, null]': None, "[]": None, '["a"] x': "malformed", "{}": "not_array", "[[1]]": "nested", "[true]": "boolean"}
    rows = texts(spark, cases).select("t", array_problem("t").alias("p")).collect()
    assert {r.t: r.p for r in rows} == cases


def test_an_amount_has_no_line_break(spark):
    cases = {"12": True, "12\n": False, "-1.5e3": True, " 1": False}
    rows = texts(spark, cases).select("t", is_valid_money("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == cases


def test_empty_text_and_null_stay_apart_in_csv(spark, tmp_path):
    rows = [("", "x"), (None, "y"), ('a "b",\n c', "")]
    write_csv_result(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "out"))
    back = read_csv_result(spark, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_the_sample_does_not_depend_on_the_folder(spark, data_dir, tmp_path):
    shutil.copy(f"{data_dir}/sf0.01/reservations.parquet", tmp_path / "reservations.parquet")
    one, two = (jobs.booking_sample(spark, root).orderBy(F.col("id")) for root in (f"{data_dir}/sf0.01", str(tmp_path)))
    assert one.count() > 50
    assert sorted(map(repr, one.collect())) == sorted(map(repr, two.collect()))


def test_streams_over_two_folders_keep_their_own_tables(spark, data_dir):
    from staymetrics.streaming.jobs import streaming_hourly_bookings
    from staymetrics.streaming.merges import reservation_merge_snapshot

    for job in (streaming_hourly_bookings, reservation_merge_snapshot):
        counts = [job(spark, f"{data_dir}/{folder}").count() for folder in ("sf0.001", "odd", "sf0.001")]
        assert counts[0] == counts[2] != counts[1]
