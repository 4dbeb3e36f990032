"""Startup parsing, validation, date/hour derivation and first-start picking.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storepulse.operators import startups as su
from storepulse.plans import activity


def _messages(spark, rows):
    return spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, topic string, value string")


T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def test_parse_reasons(spark):
    rows = [
        (0, 1, T0, "t", '{"mid":"a","ts":1704124800000,"uid":"7","ext":{"k":[1]}}'),
        (0, 2, T0, "t", '{"mid":"a","ts":"1704124800000"}'),
        (0, 3, T0, "t", '{"mid":"a","ts":'),
        (0, 4, T0, "t", None),
        (0, 5, T0, "t", '[{"mid":"a","ts":1}]'),
        (0, 6, T0, "t", '{"ts":1}'),
        (0, 7, T0, "t", '{"mid":"","ts":1}'),
        (0, 8, T0, "t", '{"mid":5,"ts":1}'),
        (0, 9, T0, "t", '{"mid":"a","ts":null}'),
        (0, 10, T0, "t", '{"mid":"a","ts":"12a"}'),
        (0, 11, T0, "t", '{"mid":"a","ts":1.5}'),
        (0, 12, T0, "t", '{"mid":" A ","ts":2,"type":"Startup","uid":3}'),
        (0, 13, T0, "t", '{"mid":"a","ts":"123\\n"}'),
    ]
    got = {r["offset"]: r for r in su.parse_startups(_messages(spark, rows)).collect()}
    assert got[1]["reason"] is None and got[1]["ts"] == 1704124800000 and got[1]["uid"] == "7"
    assert got[2]["reason"] is None and got[2]["ts"] == 1704124800000
    assert [got[i]["reason"] for i in (3, 4, 5)] == ["bad_json"] * 3
    assert [got[i]["reason"] for i in (6, 7, 8)] == ["no_mid"] * 3
    assert [got[i]["reason"] for i in (9, 10, 11, 13)] == ["bad_ts"] * 4
    assert got[12]["mid"] == " A " and got[12]["type"] == "Startup" and got[12]["uid"] is None
    assert got[3]["mid"] is None and got[3]["ts"] is None


def test_date_and_hour_follow_the_zone(spark):
    df = _messages(spark, [(0, 1, T0, "t", '{"mid":"a","ts":1704124800000}')])
    utc = su.valid_startups(df).first()
    assert (utc["log_date"], utc["log_hour"]) == (dt.date(2024, 1, 1), "16")
    sh = su.valid_startups(df, "Asia/Shanghai").first()
    assert (sh["log_date"], sh["log_hour"]) == (dt.date(2024, 1, 2), "00")


def _ms(day: int, hh: int, mm: int) -> int:
    return int(dt.datetime(2024, 1, day, hh, mm, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _batches(spark):
    """Three arrival batches, five seconds apart; rows in arrival order."""
    batches = [
        [("a", _ms(1, 10, 0)), ("a", _ms(1, 9, 0)), ("b", _ms(1, 11, 0))],
        [("a", _ms(1, 8, 0)), ("c", _ms(1, 23, 0))],
        [("a", _ms(2, 0, 0)), ("b", _ms(1, 23, 30)), ("d", _ms(1, 23, 45)), ("d", _ms(2, 0, 15))],
    ]
    rows, offset = [], 0
    for i, batch in enumerate(batches):
        for mid, ts in batch:
            arrival = dt.datetime(2024, 1, 3, 0, 0, 5 * i)
            rows.append((0, offset, arrival, "t", f'{{"mid":"{mid}","ts":{ts}}}'))
            offset += 1
    return _messages(spark, rows)


def test_first_start_over_all_rows_is_the_earliest(spark):
    dau = su.dau_rows(su.valid_startups(_batches(spark)))
    per_day = {r["log_date"]: r["n"] for r in dau.groupBy("log_date").agg(F.count("*").alias("n")).collect()}
    assert per_day == {dt.date(2024, 1, 1): 4, dt.date(2024, 1, 2): 2}
    a = dau.where((F.col("mid") == "a") & (F.col("log_date") == dt.date(2024, 1, 1))).first()
    assert a["ts"] == _ms(1, 8, 0)


def test_first_batch_wins_in_incremental_load(spark):
    valid = su.with_micro_batch(su.valid_startups(_batches(spark)))
    first = su.first_start_per_key(valid, ["log_date", "mid"], [*su.DAU_COLUMNS, "batch_start"],
                                   order=("batch_start", "ts", "partition", "offset"))
    a = first.where((F.col("mid") == "a") & (F.col("log_date") == dt.date(2024, 1, 1))).first()
    assert a["ts"] == _ms(1, 9, 0)
    unseen = su.unseen_startups(valid)
    # Batch 1 brings a (seen in batch 0) and c (new); batch 2 brings a and d on day 2, d on day 1.
    keys = sorted((r["mid"], str(r["log_date"])) for r in unseen.collect())
    assert ("a", "2024-01-01") in keys and keys.count(("a", "2024-01-01")) == 2
    assert ("b", "2024-01-01") in keys and keys.count(("b", "2024-01-01")) == 1


def test_ties_go_to_the_lowest_position(spark):
    rows = [(1, 5, T0, "t", '{"mid":"a","ts":100,"uid":"late"}'),
            (0, 9, T0, "t", '{"mid":"a","ts":100,"uid":"early"}'),
            (0, 3, T0, "t", '{"mid":"a","ts":101,"uid":"later"}')]
    first = su.dau_rows(su.valid_startups(_messages(spark, rows))).first()
    assert first["uid"] == "early"


def test_reports_on_a_date_without_data(spark, small_dir):
    total = activity.dau_total(spark, small_dir, date="2001-01-01").first()
    assert total["dau"] == 0
    assert activity.dau_hourly(spark, small_dir, date="2001-01-01").count() == 0
    assert activity.new_devices(spark, small_dir, date="2001-01-01").first()["new_devices"] == 0


def test_hourly_adds_up_to_the_daily_total(spark, small_dir):
    day = activity.dau_total(spark, small_dir).first()
    hours = activity.dau_hourly(spark, small_dir, date=day["log_date"])
    assert hours.agg(F.sum("dau")).first()[0] == day["dau"]


def test_dau_equals_distinct_devices_per_day(spark, small_dir):
    series = {r["log_date"]: r["dau"] for r in activity.dau_daily_series(spark, small_dir).collect()}
    counted = {r["log_date"]: r["n"] for r in activity.dau_by_dimension(spark, small_dir)
               .groupBy("log_date").agg(F.sum("devices").alias("n")).collect()}
    assert series == counted


def test_approximate_counts_within_five_percent(spark, mid_dir):
    exact = {(r["log_date"], r["log_hour"]): r["active_devices"]
             for r in activity.hourly_active_devices(spark, mid_dir).collect()}
    approx = {(r["log_date"], r["log_hour"]): r["active_approx"]
              for r in activity.approx_hourly_active(spark, mid_dir).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_trailing_week_sketches_within_five_percent(spark, mid_dir):
    valid = activity.startups(spark, mid_dir).select("log_date", "mid").distinct()
    spread = valid.select(F.explode(F.sequence("log_date", F.date_add("log_date", 6))).alias("d"), "mid")
    exact = {r["d"]: r["n"] for r in spread.groupBy("d").agg(F.count_distinct("mid").alias("n")).collect()}
    approx = {r["log_date"]: r["active_approx"] for r in activity.approx_weekly_active(spark, mid_dir).collect()}
    days = {r["log_date"] for r in valid.select("log_date").distinct().collect()}
    assert set(approx) == days
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in days)


def test_only_one_complete_json_object_counts(spark):
    # made-up messages: text behind the object, a second object, stray brackets
    tails = ["", " \n", " xyz", " {}", ",{}", "]", "}", ',"x"']
    rows = [(0, i, None, "t", '{"mid":"a","ts":1}' + tail) for i, tail in enumerate(tails)]
    found = su.parse_startups(_messages(spark, rows)).orderBy("offset").collect()
    assert [r["reason"] for r in found] == [None, None] + ["bad_json"] * 6
