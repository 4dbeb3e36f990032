"""Exact numbers of active devices over any range of hours, from stored bitmaps.

Every device gets a number of its own when it is first loaded.  An hour is
stored as bitmaps over these numbers, 32,768 devices each, and a load adds its
devices to the bitmaps of its hours.  Bitmaps of different hours merge without
counting a device twice, so a range is answered without the startups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegerType, LongType, StringType, StructField, StructType

from .keyed import KeyedTable

BUCKETS = 16


def number_table(path: str) -> KeyedTable:
    """The number of each device, in buckets by a hash of the device."""
    return KeyedTable(f"{path}/numbers", StructType([
        StructField("mid", StringType()), StructField("number", LongType()), StructField("bucket", IntegerType())]),
        ("mid",), "bucket", ("number",))


def hour_table(path: str) -> KeyedTable:
    """The devices of each hour: one bitmap for each 32,768 numbers."""
    return KeyedTable(f"{path}/hours", StructType([
        StructField("log_hour", StringType()), StructField("part", LongType()), StructField("load", LongType()),
        StructField("devices", BinaryType()), StructField("log_date", DateType())]),
        ("log_hour", "part"), "log_date", ("load",), keep="max")


def load_device_hours(valid: DataFrame, path: str) -> None:
    """Add valid startups (mid, log_date, log_hour) to the stored hours.  Loading them again changes nothing."""
    spark = valid.sparkSession
    active = (valid.select("mid", "log_date", "log_hour").distinct()
              .withColumn("bucket", F.pmod(F.xxhash64("mid"), F.lit(BUCKETS)).cast("int")).persist())
    try:
        numbers, hours = number_table(path), hour_table(path)
        buckets = [r[0] for r in active.select("bucket").distinct().collect()]
        known = numbers.read(spark, days=buckets)
        new = active.select("mid", "bucket").distinct().join(known.select("mid"), "mid", "left_anti")
        # numbers grow without gaps inside a bucket, and no two buckets share one
        taken = known.groupBy("bucket").agg(F.count("*").alias("taken"))
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy("mid")) - 1
        numbers.load(new.join(taken, "bucket", "left").select(
            "mid", ((F.coalesce("taken", F.lit(0)) + rank) * BUCKETS + F.col("bucket")).alias("number"), "bucket"))
        place = ["log_date", "log_hour", "part"]
        fresh = (active.join(numbers.read(spark, ["mid", "number"], buckets), "mid")
                 .groupBy("log_date", "log_hour", F.shiftright("number", 15).alias("part"))
                 .agg(F.bitmap_construct_agg(F.col("number").bitwiseAND(F.lit(32_767))).alias("devices"))).persist()
        days = [r[0] for r in fresh.select("log_date").distinct().collect()]
        stored = hours.read(spark, [*place, "devices"], days).join(fresh.select(*place), place, "left_semi")
        number = hours.last_load(spark) + 1
        hours.write_part(fresh.unionByName(stored).groupBy(*place).agg(F.bitmap_or_agg("devices").alias("devices"))
                         .select("log_hour", "part", F.lit(number).cast("long").alias("load"), "devices", "log_date"), number)
        fresh.unpersist()
    finally:
        active.unpersist()


def devices_between(spark: SparkSession, path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row, ``devices``: how many were active at or after ``start`` and before
    ``end``, both full hours (UTC, or the zone of the stored hours)."""
    if start >= end or any(t.replace(minute=0, second=0, microsecond=0) != t for t in (start, end)):
        raise ValueError("a range starts before it ends, both on the full hour")
    days = [start.date() + dt.timedelta(days=d) for d in range((end.date() - start.date()).days + 1)]
    hour = F.concat_ws(" ", F.col("log_date").cast("string"), "log_hour")
    chosen = hour_table(path).read(spark, ["log_date", "log_hour", "part", "devices"], days).where(
        (hour >= f"{start:%Y-%m-%d %H}") & (hour < f"{end:%Y-%m-%d %H}"))
    merged = chosen.groupBy("part").agg(F.bitmap_or_agg("devices").alias("devices"))
    return merged.agg(F.coalesce(F.sum(F.bitmap_count("devices")), F.lit(0)).alias("devices"))
