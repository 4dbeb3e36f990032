"""Stored helpers of the jobs: single-scan backfills, first-seen devices, device hours, name index, topic positions."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from storepulse.operators.device_hours import devices_between, load_device_hours
from storepulse.plans import activity, sales, streams
from storepulse.session import fresh_dir
from storepulse.sources.tables import SCHEMAS, STARTUP_MESSAGES
from storepulse.sources.topics import read_topic_stream, write_topic


def _startups(spark, folder, rows, offset=0):
    """``rows``: (device, day in January 2024, hour), made up for the test."""
    at = lambda day, hour: int(dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)
    records = [(0, offset + i, dt.datetime(2024, 1, 20), "t", json.dumps({"mid": mid, "ts": at(day, hour)}))
               for i, (mid, day, hour) in enumerate(rows)]
    spark.createDataFrame(records, STARTUP_MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/startup_messages.parquet")


@pytest.fixture
def empty_dir(spark):
    folder = fresh_dir(spark, "test-empty")
    for name in ("log_requests", "startup_messages", "change_entries"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [streams.dau_stream, streams.order_stream, streams.order_mirror,
                                 streams.cdc_order_extract, streams.log_collect, streams.live_dashboard,
                                 streams.account_switch_alerts])
def test_a_new_shop_has_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_counts_of_a_new_shop_are_zero(spark, empty_dir):
    assert sorted(map(tuple, streams.live_load_counts(spark, empty_dir).collect())) == [("dau", 0, 0, 0, 0), ("orders", 0, 0, 0, 0)]
    assert activity.active_devices_range(spark, empty_dir).first()["devices"] == 0


def test_device_hours_over_several_loads(spark, small_dir):
    path, valid = fresh_dir(spark, "test-hours"), activity.startups(spark, small_dir)
    for part in (0, 1, 1, 2):
        load_device_hours(valid.where(F.pmod("offset", F.lit(3)) == part), path)
    last = valid.agg(F.max("log_date")).first()[0]
    end = dt.datetime.combine(last, dt.time(13))
    for hours in (1, 24, 200):
        start = end - dt.timedelta(hours=hours)
        millis = [int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) for t in (start, end)]
        exact = valid.where((F.col("ts") >= millis[0]) & (F.col("ts") < millis[1])).select("mid").distinct().count()
        assert devices_between(spark, path, start, end).first()["devices"] == exact
    with pytest.raises(ValueError, match="full hour"):
        devices_between(spark, path, end, end)


def test_name_index_finds_what_a_search_of_all_names_finds(spark, small_dir):
    run = fresh_dir(spark, "test-names")
    rows = sales.sale_detail(spark, small_dir, f"{run}/sales")
    sales.write_sale_names(spark, f"{run}/sales", f"{run}/names")
    name = rows.where("length(trim(sku_name)) > 6").first()["sku_name"].split()
    for keyword in (name[0], name[-1][:2].upper(), " ".join(reversed(name)), "e", "a e", "no such thing", " ", None):
        scanned = sales.sale_search(spark, small_dir, keyword=keyword)
        indexed = sales.sale_search(spark, small_dir, keyword=keyword, sale_table=f"{run}/sales", name_index=f"{run}/names")
        assert sorted(r["order_detail_id"] for r in scanned.collect()) == sorted(r["order_detail_id"] for r in indexed.collect())


def test_new_consumer_of_a_folder_topic_skips_its_backlog(spark):
    run = fresh_dir(spark, "test-latest")
    taken = []

    def send(*values):
        write_topic(spark.createDataFrame([("t", v) for v in values], "topic string, value string"), f"{run}/topic")

    def consume(name):
        stream = read_topic_stream(spark, f"{run}/topic", "t", starting="latest", checkpoint=f"{run}/{name}")
        (stream.writeStream.option("checkpointLocation", f"{run}/{name}").trigger(availableNow=True)
         .foreachBatch(lambda df, n: taken.extend(r["value"] for r in df.collect())).start().awaitTermination())

    write_topic(spark.createDataFrame([], "topic string, value string"), f"{run}/topic")
    consume("early")  # nothing has landed yet: the saved position is the very beginning
    send("a", "b")
    consume("early")
    assert sorted(taken) == ["a", "b"]
    taken.clear()
    consume("late")
    assert taken == []
    send("c")
    consume("late")
    consume("late")
    assert taken == ["c"]


def test_objects_may_repeat_a_member(spark):
    # made-up logs: the last value of a repeated member counts, also inside another object
    values = ['{"mid":"a","mid":"b","ts":1}', '{"mid":"c","ts":2,"ext":{"x":1,"x":2}}']
    rows = [(0, i, dt.datetime(2024, 1, 1), "t", v) for i, v in enumerate(values)]
    parsed = activity.su.parse_startups(spark.createDataFrame(rows, STARTUP_MESSAGES)).orderBy("offset").collect()
    assert [(r["mid"], r["reason"]) for r in parsed] == [("b", None), ("c", None)]


def test_order_ids_match_lines_as_written(spark):
    from storepulse.operators.sales import numeric_id
    rows = spark.createDataFrame([("7",), ("007",), ("+7",), (" 7",), ("x",), (None,), ("9999999999999999999",)], "id string")
    assert [r[0] for r in rows.select(numeric_id(F.col("id"))).collect()] == [7, None, None, None, None, None, None]
