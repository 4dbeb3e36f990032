"""Dashboard reports: daily totals and hourly today-against-yesterday series.

The date defaults to the latest day with data; pass ``date`` for any other.
With ``dau_table`` and ``order_table`` the figures come from the stored tables,
of which a report on one date reads that date's partitions only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as rp
from ..operators import startups as su
from .common import dau, orders, report_date, startups
from .loads import first_seen_table

# Dashboard tiles: (position, id, display name).
TILES = [(1, "dau", "Daily active devices"), (2, "new_mid", "New devices"), (3, "order_amount", "Order amount")]
METRICS = ("dau", "order_amount")


def daily_totals(spark: SparkSession, base_dir: str, date=None, dau_table: str | None = None,
                 order_table: str | None = None, first_seen: str | None = None) -> DataFrame:
    """Three ordered rows for a date: DAU, new devices and order amount
    (null when the date has no orders).  With ``first_seen``, the stored table
    of devices by their first day, new devices need no other day either."""
    active = (dau(spark, base_dir, table=dau_table) if dau_table else startups(spark, base_dir)).select("log_date", "mid")
    day = report_date(date, active, "log_date")
    if first_seen:
        found = (active.where(F.col("log_date") == F.lit(day)).select("mid", F.lit(False).alias("new"))
                 .unionByName(first_seen_table(first_seen).read(spark, ["mid"], [day]).select("mid", F.lit(True).alias("new"))))
        devices = found.agg(F.count_distinct(F.when(~F.col("new"), F.col("mid"))).cast("double").alias("dau"),
                            F.count_if("new").cast("double").alias("new_mid"))
    else:
        per_device = active.groupBy("mid").agg(
            F.min("log_date").alias("first_date"),
            F.max(F.col("log_date") == F.lit(day)).alias("active"))
        devices = per_device.agg(F.count_if("active").cast("double").alias("dau"),
                                 F.count_if(F.col("first_date") == F.lit(day)).cast("double").alias("new_mid"))
    amount = (orders(spark, base_dir, ["create_date", "total_amount"], order_table)
              .where(F.col("create_date") == F.lit(day))
              .agg(F.sum("total_amount").cast("double").alias("order_amount")))

    def tiles(totals: DataFrame) -> DataFrame:
        return totals.select(F.inline(F.array(*[
            F.struct(F.lit(position).alias("position"), F.lit(tile).alias("id"), F.lit(name).alias("name"),
                     F.col(tile).alias("value")) for position, tile, name in TILES if tile in totals.columns])))

    return tiles(devices).unionByName(tiles(amount))


def dau_vs_yesterday(spark: SparkSession, base_dir: str, date=None, dau_table: str | None = None) -> DataFrame:
    """DAU by hour of first start for a date and the day before, 24 rows."""
    if dau_table:
        rows = dau(spark, base_dir, table=dau_table)
        day = report_date(date, rows, "log_date")
    else:
        valid = startups(spark, base_dir)
        day = report_date(date, valid, "log_date")
        rows = su.dau_rows(valid.where(F.col("log_date").isin(day, day - dt.timedelta(days=1))))
    series = rp.two_day_series(rows, "log_date", "log_hour", F.lit(1), day, 0)
    return rp.on_axis(spark, series, "hour", {"today": "today", "yesterday": "yesterday"}).select(
        "hour", F.col("today").cast("bigint"), F.col("yesterday").cast("bigint"))


def order_amount_vs_yesterday(spark: SparkSession, base_dir: str, date=None,
                              order_table: str | None = None) -> DataFrame:
    """Order amount by create hour for a date and the day before, 24 rows."""
    table = orders(spark, base_dir, ["create_date", "create_hour", "total_amount"], order_table)
    day = report_date(date, table, "create_date")
    series = rp.two_day_series(table, "create_date", "create_hour", F.col("total_amount"), day, 0)
    return rp.on_axis(spark, series, "hour", {"today": "today", "yesterday": "yesterday"}).select(
        "hour", F.col("today").cast("double"), F.col("yesterday").cast("double"))


def _hourly(spark: SparkSession, base_dir: str, date, dau_table: str | None,
            order_table: str | None) -> tuple[DataFrame, DataFrame]:
    rows = dau(spark, base_dir, table=dau_table) if dau_table else startups(spark, base_dir)
    day = report_date(date, rows, "log_date")
    rows = rows.where(F.col("log_date") == F.lit(day))
    devices = ((rows if dau_table else su.dau_rows(rows))
               .groupBy(F.col("log_hour").alias("hour")).agg(F.count(F.lit(1)).alias("dau")))
    amount = (orders(spark, base_dir, ["create_date", "create_hour", "total_amount"], order_table)
              .where(F.col("create_date") == F.lit(day))
              .groupBy(F.col("create_hour").alias("hour"))
              .agg(F.sum("total_amount").alias("order_amount")))
    return devices, amount


def hourly_map(spark: SparkSession, base_dir: str, date=None, dau_table: str | None = None,
               order_table: str | None = None) -> DataFrame:
    """Two rows, 'dau' and 'order_amount', each with a map from hour to value."""
    devices, amount = _hourly(spark, base_dir, date, dau_table, order_table)
    empty = F.create_map().cast("map<string,double>")

    def as_map(df: DataFrame, metric: str) -> DataFrame:
        entries = df.select("hour", F.col(metric).cast("double").alias("v"))
        collected = entries.agg(rp.hours_map(entries, "hour", "v").alias("hours"))
        return collected.select(F.lit(metric).alias("metric"), F.coalesce("hours", empty).alias("hours"))

    return as_map(devices, "dau").unionByName(as_map(amount, "order_amount"))


def hourly_dense(spark: SparkSession, base_dir: str, date=None, dau_table: str | None = None,
                 order_table: str | None = None) -> DataFrame:
    """Both hourly series of a date on the 24-hour axis, zero-filled."""
    devices, amount = _hourly(spark, base_dir, date, dau_table, order_table)
    axis = rp.hour_axis(spark)
    joined = axis.join(devices, "hour", "left").join(amount, "hour", "left")
    return joined.select("hour", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
                         F.coalesce(F.col("order_amount").cast("double"), F.lit(0.0)).alias("order_amount")).orderBy("hour")
