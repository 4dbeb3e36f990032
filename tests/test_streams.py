"""Streaming semantics on made-up landed files: order independence,
late rows, moved orders and replays."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from storepulse.operators.hourly import read_hourly
from storepulse.session import fresh_dir
from storepulse.plans import streams
from storepulse.sources.tables import CHANGE_ENTRIES, LOG_REQUESTS, STARTUP_MESSAGES, read_startup_messages
from storepulse.sources.topics import read_topic
from storepulse.streaming.cdc import start_cdc_extract
from storepulse.streaming.collector import start_collector
from storepulse.streaming.common import await_all
from storepulse.streaming.dau import start_dau_stream
from storepulse.streaming.mirror import read_order_mirror, start_order_mirror
from storepulse.streaming.orders import start_order_stream
from storepulse.streaming.service import hourly_figures, run_service


def _ms(day: int, hh: int) -> int:
    return int(dt.datetime(2024, 1, day, hh, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _land(spark, folder, rows, first_offset):
    records = [(0, first_offset + i, dt.datetime(2024, 1, 20), "t", json.dumps({"mid": mid, "ts": ts}))
               for i, (mid, ts) in enumerate(rows)]
    spark.createDataFrame(records, STARTUP_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def _order(order_id, day, amount="5.0", tel="13800001111"):
    image = {"id": order_id, "total_amount": amount, "create_time": f"2024-01-{day:02} 10:00:00", "consignee_tel": tel}
    return [{"before": [], "after": [{"name": k, "value": v} for k, v in image.items()]}]


def _land_changes(spark, folder, entries):
    """``entries``: (seq, hour of execution, operation, rows), made up for the test."""
    rows = [(seq, dt.datetime(2024, 1, 5, hour), "log.1", seq, "shopdb", "order_info", "ROWDATA", operation, images)
            for seq, hour, operation, images in entries]
    spark.createDataFrame(rows, CHANGE_ENTRIES).coalesce(1).write.mode("append").parquet(folder)


def test_late_change_entries_are_published_once(spark):
    run = fresh_dir(spark, "test-cdc")
    for entries in ([(1, 12, "INSERT", _order("1", 1))], [(2, 15, "INSERT", _order("2", 1))],
                    [(3, 1, "INSERT", _order("3", 1)), (1, 12, "INSERT", _order("1", 1))]):
        _land_changes(spark, f"{run}/in", entries)
        start_cdc_extract(spark, f"{run}/in", f"{run}/topics", f"{run}/cp", max_files=1).awaitTermination()
    assert sorted(r["key"] for r in read_topic(spark, f"{run}/topics", "order_info").collect()) == ["1:1", "2:1", "3:1"]


def test_late_log_requests_are_collected_once(spark):
    run = fresh_dir(spark, "test-collector")
    log = "logString=%7B%22type%22%3A%22startup%22%2C%22mid%22%3A%22m%22%7D"
    for batch in ([(1, 12)], [(2, 15)], [(3, 1), (1, 12)]):
        rows = [(seq, dt.datetime(2024, 1, 5, hour), "10.0.0.1", "agent", "form", log) for seq, hour in batch]
        spark.createDataFrame(rows, LOG_REQUESTS).coalesce(1).write.mode("append").parquet(f"{run}/in")
        await_all(start_collector(spark, f"{run}/in", f"{run}/archive", f"{run}/topics", f"{run}/bad", f"{run}/cp", max_files=1))
    assert sorted(r["key"] for r in read_topic(spark, f"{run}/topics", "startup").collect()) == ["1", "2", "3"]
    assert spark.read.text(f"{run}/archive").count() == 3


def test_order_stream_starts_empty_and_moves_orders_between_days(spark):
    run = fresh_dir(spark, "test-orders")
    bad = (2, 2, "INSERT", _order("8", 1, "much"))
    for entries in ([(1, 1, "DELETE", _order("7", 1))], [bad, (3, 3, "INSERT", _order("7", 1))],
                    [bad, (4, 4, "INSERT", _order("7", 3))]):
        _land_changes(spark, f"{run}/in", entries)
        start_order_stream(spark, f"{run}/in", f"{run}/orders", f"{run}/cp", f"{run}/bad", max_files=1,
                           hourly_target=f"{run}/hourly").awaitTermination()
    hourly = read_hourly(spark, f"{run}/hourly").collect()
    assert [(r["day"], r["rows"], r["amount"]) for r in hourly] == [(dt.date(2024, 1, 3), 1, 5)]
    assert [r["id"] for r in spark.read.parquet(f"{run}/bad").collect()] == ["8"]


def test_change_capture_stream_publishes_each_insert_once(spark, small_dir):
    from storepulse.plans import orders, streams
    published = streams.cdc_order_extract(spark, small_dir)
    folded = (orders.cdc_row_json(spark, small_dir)
              .where((F.col("table_name") == "order_info") & (F.col("operation") == "INSERT"))
              .select("seq", "row_pos", "json"))
    assert published.count() == published.select("seq", "row_pos").distinct().count()
    got = published.select("seq", "row_pos", "json")
    assert got.exceptAll(folded).count() == 0 and folded.exceptAll(got).count() == 0
    ids = published.where(F.col("order_id") != F.get_json_object("json", "$.id"))
    assert ids.count() == 0


def test_collector_stream_equals_batch_collector(spark, small_dir):
    from storepulse.plans import collector, streams
    streamed = streams.log_collect(spark, small_dir)
    batch = collector.log_collect(spark, small_dir)
    assert streamed.count() == batch.count() == batch.select("seq").distinct().count()
    key = ["seq", "outcome", "reason", "log_date"]
    assert streamed.select(*key).exceptAll(batch.select(*key)).count() == 0
    both = streamed.alias("s").join(batch.alias("b"), "seq")
    same = F.coalesce(F.parse_json("s.stamped").cast("string") == F.parse_json("b.stamped").cast("string"),
                      F.col("s.stamped").isNull() & F.col("b.stamped").isNull())
    assert both.where(~same).count() == 0


def test_archive_holds_every_stamped_log_once(spark, small_dir):
    from storepulse.plans import collector
    archived = collector.log_archive(spark, small_dir)
    stamped = collector.log_stamp(spark, small_dir)
    assert archived.count() == stamped.count()
    assert archived.select("ts").exceptAll(stamped.select("ts")).count() == 0


def _image(**values):
    return [{"name": k, "value": v} for k, v in values.items()]


def test_mirror_follows_updates_and_deletes_in_any_order(spark):
    run = fresh_dir(spark, "test-mirror")
    born = "2024-01-01 10:00:00"
    old = _image(id="1", order_status="unpaid", create_time=born, consignee_tel="13800001111")
    paid = _image(id="1", order_status="paid", create_time="2024-01-02 9:00:00", consignee_tel="13800001111")
    two, three = _image(id="2", create_time=born), _image(id="3", create_time=born)
    batches = [
        [(5, 5, "UPDATE", [{"before": old, "after": paid}]), (6, 6, "DELETE", [{"before": two, "after": []}])],
        # older changes that arrive late lose, also against a deletion
        [(1, 1, "INSERT", [{"before": [], "after": old}, {"before": [], "after": two}])],
        [(2, 2, "INSERT", [{"before": [], "after": three}]), (6, 6, "DELETE", [{"before": two, "after": []}])],
        # order 3 becomes order 4; changes without an id are left out
        [(7, 7, "UPDATE", [{"before": three, "after": _image(id="4", create_time="soon")}]),
         (8, 8, "INSERT", [{"before": [], "after": _image(id="", create_time=born)}])],
    ]
    for entries in batches:
        _land_changes(spark, f"{run}/in", entries)
        start_order_mirror(spark, f"{run}/in", f"{run}/orders", f"{run}/cp", max_files=1).awaitTermination()
    rows = {r["id"]: r for r in read_order_mirror(spark, f"{run}/orders").collect()}
    assert sorted(rows) == ["1", "4"]
    assert (rows["1"]["order_status"], rows["1"]["consignee_tel"]) == ("paid", "138****1111")
    assert rows["4"]["create_time"] == "soon" and rows["4"]["changed_at"] == dt.datetime(2024, 1, 5, 7)


def test_service_takes_up_what_is_new(spark):
    run = fresh_dir(spark, "test-service")
    for seq, hour, mid in [(1, 12, "a"), (2, 9, "a"), (3, 9, "b"), (1, 12, "a")]:
        log = f'logString={{"type":"startup","mid":"{mid}","ts":5}}'
        row = (seq, dt.datetime(2024, 1, 5, hour), "10.0.0.1", "agent", "form", log)
        spark.createDataFrame([row], LOG_REQUESTS).coalesce(1).write.mode("append").parquet(f"{run}/logs")
        # order 7 moves from the first to the second day once
        _land_changes(spark, f"{run}/changes", [(seq, 1, "INSERT", _order("7", min(seq, 2)))])
        run_service(spark, f"{run}/logs", f"{run}/changes", f"{run}/service")
    day = lambda n: dt.date(2024, 1, n)
    assert sorted(map(tuple, hourly_figures(spark, f"{run}/service").collect())) == [
        (day(2), "10", 0, 5.0), (day(5), "09", 2, 0.0)]
    assert [tuple(r) for r in hourly_figures(spark, f"{run}/service", [day(5)]).collect()] == [(day(5), "09", 2, 0.0)]


def test_streams_read_tables_of_several_files(spark, small_dir):
    """A table can be a folder of part files as well as one file."""
    folder = fresh_dir(spark, "several-files")
    messages = read_startup_messages(spark, small_dir)
    messages.repartition(3).write.parquet(f"{folder}/startup_messages.parquet")
    found = streams.dau_late_rows(spark, folder).collect()
    assert found and sorted(found) == sorted(streams.dau_late_rows(spark, small_dir).collect())
    assert streams.dau_stream(spark, folder).count() == streams.dau_stream(spark, small_dir).count()


def test_a_batch_of_one_file_is_parsed_by_all_cores(spark):
    run = fresh_dir(spark, "test-one-file")
    _land(spark, f"{run}/landing", [(f"m{i}", _ms(10, 10)) for i in range(800)], 0)
    shares = []

    def sink(batch, _):
        shares.extend(r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect())

    await_all(start_dau_stream(spark, f"{run}/landing", f"{run}/dau", f"{run}/cp", sink=sink))
    cores = spark.sparkContext.defaultParallelism
    assert sum(shares) == 800 and len(shares) == cores and max(shares) <= 800 // cores + 1


def test_no_late_report_without_messages(spark, small_dir):
    folder = fresh_dir(spark, "no-messages")
    read_startup_messages(spark, small_dir).limit(0).write.parquet(f"{folder}/startup_messages.parquet")
    assert streams.dau_late_rows(spark, folder).collect() == []
