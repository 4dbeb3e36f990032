"""Stored tables that take small loads: merging, compaction, moves between days, replays."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from storepulse.operators.hourly import hourly_table, read_hourly, update_hourly
from storepulse.operators.keyed import KeyedTable
from storepulse.session import fresh_dir, list_folder

SCHEMA = StructType([StructField("id", StringType()), StructField("hour", StringType()), StructField("version", LongType()),
                     StructField("day", DateType())])


def _table(spark, buckets: int) -> KeyedTable:
    return KeyedTable(f"{fresh_dir(spark, 'test-keyed')}/t", SCHEMA, ("id",), "day", ("version",), keep="max", held=("hour",),
                      buckets=buckets)


def _files(spark, path: str) -> list[str]:
    return sorted(f"{part}/{day}" for part in list_folder(spark, path) if part.startswith("stored_part=")
                  for day in list_folder(spark, f"{path}/{part}") if "=" in day)


@pytest.mark.parametrize("buckets", [0, 4])
def test_loads_in_any_order_keep_the_latest_version(spark, buckets):
    rng, table, best = random.Random(buckets), _table(spark, buckets), {}
    hourly = hourly_table(f"{table.path}-hours")
    for load in range(7):
        rows = [(f"k{rng.randrange(12)}", f"{rng.randrange(3):02}", rng.randrange(1000) * 10 + load, dt.date(2024, 1, 1 + rng.randrange(3)))
                for _ in range(8)]
        for row in rows:
            key = row[0] if buckets else (row[0], row[3])
            best[key] = max(best.get(key, row), row, key=lambda r: r[2])
        frame = spark.createDataFrame(rows, SCHEMA)
        for _ in range(2):
            table.load(frame, lambda changed, number: update_hourly(changed, number, hourly, "day", "hour"))
        if load % 3 == 2:
            table.compact(spark)
            hourly.compact(spark)
        assert sorted(map(tuple, table.read(spark).collect())) == sorted(best.values())
        counts = {}
        for _, hour, _, day in best.values():
            counts[day, hour] = counts.get((day, hour), 0) + 1
        assert {(r["day"], r["hour"]): r["rows"] for r in read_hourly(spark, hourly.path).collect()} == counts
        day = dt.date(2024, 1, 2)
        assert sorted(r["id"] for r in table.read(spark, ["id"], [day]).collect()) == sorted(r[0] for r in best.values() if r[3] == day)


def test_a_small_load_writes_only_its_own_rows(spark):
    table = _table(spark, 4)
    day = lambda n: dt.date(2024, 1, n)
    table.rebuild(spark.createDataFrame([(f"k{i}", "00", 1, day(1 + i % 5)) for i in range(50)], SCHEMA))
    before, index = _files(spark, table.path), _files(spark, table.index.path)
    table.load(spark.createDataFrame([("k0", "05", 2, day(9))], SCHEMA))
    # the new row, a mark on the day it left, and one bucket of the index
    assert [f for f in _files(spark, table.path) if f not in before] == [
        "stored_part=000000000002-load/day=2024-01-01", "stored_part=000000000002-load/day=2024-01-09"]
    assert len(_files(spark, table.index.path)) == len(index) + 1
    assert table.read(spark, days=[day(1)]).count() == 9 and table.read(spark).count() == 50


def test_a_load_that_stopped_half_way_is_taken_up_again(spark):
    table = _table(spark, 4)
    hourly = hourly_table(f"{table.path}-hours")
    keep = lambda changed, number: update_hourly(changed, number, hourly, "day", "hour")
    first = spark.createDataFrame([("a", "01", 1, dt.date(2024, 1, 1)), ("b", "01", 1, dt.date(2024, 1, 1))], SCHEMA)
    moved = spark.createDataFrame([("a", "02", 2, dt.date(2024, 1, 2))], SCHEMA)

    def stop(changed, number):
        keep(changed, number)
        raise RuntimeError("stopped")

    table.load(first, keep)
    with pytest.raises(RuntimeError, match="stopped"):
        table.load(moved, stop)
    table.load(moved, keep)
    table.load(moved, keep)
    assert sorted((r["hour"], r["rows"]) for r in read_hourly(spark, hourly.path).collect()) == [("01", 1), ("02", 1)]
    assert sorted((r["id"], r["day"].day) for r in table.read(spark).collect()) == [("a", 2), ("b", 1)]


def test_reading_before_the_first_load(spark):
    table = _table(spark, 4)
    assert table.read(spark).count() == 0
    table.load(spark.createDataFrame([], SCHEMA))
    table.compact(spark)
    assert table.read(spark).schema == SCHEMA and table.read(spark).count() == 0


def test_loads_never_broadcast_the_stored_rows(spark):
    """Stored rows grow with the table, so a load joins them by a shuffle."""
    table = KeyedTable(fresh_dir(spark, "test-no-broadcast"), StructType.fromDDL("k string, v long, day date"), ("k",), "day", ("v",))
    rows = spark.sql("select 'a' k, 1L v, date'2024-01-01' day")
    plans = []
    for _ in range(2):
        table.load(rows, lambda changed, number: plans.append(changed._jdf.queryExecution().executedPlan().toString()))
    assert len(plans) == 2 and all("SortMergeJoin" in p and "BroadcastHashJoin" not in p for p in plans)
