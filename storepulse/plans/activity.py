"""Device activity reports from the startup topic.

Daily active devices (DAU), first starts, new devices and the micro-batch
view of the DAU load.  All read ``startup_messages`` from the input folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import startups as su
from ..operators.device_hours import devices_between, hour_table, load_device_hours
from ..session import fresh_dir
from ..sources.tables import read_startup_messages
from .common import dau, report_date, startups
from .loads import first_seen_table

BATCH_SECONDS = 5


def _batched(spark: SparkSession, base_dir: str, seconds: int) -> DataFrame:
    return su.with_micro_batch(startups(spark, base_dir), seconds)


def startup_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every startup message typed, with a reject reason for unusable ones."""
    parsed = su.parse_startups(read_startup_messages(spark, base_dir))
    return parsed.select("partition", "offset", *su.STARTUP_TEXT_FIELDS, "ts", "reason")


def startup_date_hour(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Log date and two-digit hour of each valid startup in a time zone."""
    return startups(spark, base_dir, zone).select("partition", "offset", "ts", "log_date", "log_hour")


def dau_first_start(spark: SparkSession, base_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per micro-batch, each device's earliest start of each day."""
    batched = _batched(spark, base_dir, seconds)
    first = su.first_start_per_key(batched, ["batch_start", "log_date", "mid"], ["ts", "partition", "offset"])
    return first.select("batch_start", "log_date", "mid", "ts", "partition", "offset")


def dau_unseen(spark: SparkSession, base_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Startups of devices not yet counted for their day in an earlier micro-batch."""
    unseen = su.unseen_startups(_batched(spark, base_dir, seconds))
    return unseen.select("partition", "offset", "batch_start", "log_date", "mid", "ts")


def dau_incremental(spark: SparkSession, base_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """DAU loaded batch by batch, where the first batch to see a device on a
    day decides its row (an earlier ts arriving later does not replace it).

    Over the whole history this is, per (log_date, mid), the least
    ``(batch_start, ts, partition, offset)``.  The streaming form, which adds
    each batch's new keys to the seen set after the batch, is
    ``storepulse.streaming.dau.start_first_batch_wins``; over the same batches
    both give the same table.
    """
    batched = _batched(spark, base_dir, seconds)
    first = su.first_start_per_key(batched, ["log_date", "mid"], [*su.DAU_COLUMNS, "batch_start"],
                                   order=("batch_start", "ts", "partition", "offset"))
    return first.select(*su.DAU_COLUMNS, "batch_start")


def dau_filter_counts(spark: SparkSession, base_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per micro-batch: valid startups in, those not seen before, and the
    distinct new (log_date, mid) keys kept.

    Startups are counted per batch and device first, so a device's first batch
    is found among its batches and not among all of its messages."""
    per_device = (_batched(spark, base_dir, seconds).groupBy("batch_start", "log_date", "mid")
                  .agg(F.count(F.lit(1)).alias("n")))
    first = F.min("batch_start").over(Window.partitionBy("log_date", "mid"))
    tagged = per_device.withColumn("unseen", F.col("batch_start") == first)
    return tagged.groupBy("batch_start").agg(
        F.sum("n").alias("rows_in"), F.coalesce(F.sum(F.when(F.col("unseen"), F.col("n"))), F.lit(0)).alias("rows_unseen"),
        F.count_if("unseen").alias("rows_kept"))


def dau_total(spark: SparkSession, base_dir: str, date=None, dau_table: str | None = None) -> DataFrame:
    """Daily active devices on one date (0 when there are none); with
    ``dau_table`` it counts that date's partition of the DAU table."""
    rows = dau(spark, base_dir, table=dau_table) if dau_table else startups(spark, base_dir)
    day = report_date(date, rows, "log_date")
    counted = (rows.where(F.col("log_date") == F.lit(day))
               .agg(F.count_distinct("mid").alias("dau")))
    return counted.select(F.lit(day).alias("log_date"), F.col("dau").cast("bigint"))


def dau_hourly(spark: SparkSession, base_dir: str, date=None, dau_table: str | None = None) -> DataFrame:
    """DAU of one date by the hour of each device's first start; sparse."""
    if dau_table:
        first = dau(spark, base_dir, table=dau_table)
        day = report_date(date, first, "log_date")
        first = first.where(F.col("log_date") == F.lit(day))
    else:
        valid = startups(spark, base_dir)
        day = report_date(date, valid, "log_date")
        first = su.dau_rows(valid.where(F.col("log_date") == F.lit(day)))
    return first.groupBy("log_hour").agg(F.count(F.lit(1)).alias("dau"))


def new_devices(spark: SparkSession, base_dir: str, date=None, first_seen: str | None = None) -> DataFrame:
    """Devices whose first start ever falls on the date (0 when none); with
    ``first_seen``, the stored table of devices by their first day, only that
    day of it is read."""
    if first_seen:
        devices = first_seen_table(first_seen)
        day = report_date(date, devices.read(spark, ["first_date"]), "first_date")
        return devices.read(spark, ["mid"], [day]).agg(F.count("*").alias("new_devices")).select(
            F.lit(day).alias("log_date"), "new_devices")
    valid = startups(spark, base_dir)
    day = report_date(date, valid, "log_date")
    firsts = valid.groupBy("mid").agg(F.min("log_date").alias("first_date"))
    counted = firsts.where(F.col("first_date") == F.lit(day)).agg(F.count(F.lit(1)).alias("new_devices"))
    return counted.select(F.lit(day).alias("log_date"), F.col("new_devices").cast("bigint"))


def active_devices_range(spark: SparkSession, base_dir: str, start: dt.datetime | None = None,
                         end: dt.datetime | None = None, store: str | None = None) -> DataFrame:
    """Exact number of devices active from ``start`` until ``end`` (full hours,
    UTC; by default the last seven days with data).

    The startups are first loaded into the hourly bitmaps at ``store``; more
    ranges can then be answered by ``devices_between`` alone."""
    store = store or fresh_dir(spark, "device-hours")
    load_device_hours(startups(spark, base_dir), store)
    if end is None:
        last = hour_table(store).read(spark, ["log_date"]).agg(F.max("log_date")).first()[0] or dt.date(1970, 1, 7)
        end = dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1)
    start = start or end - dt.timedelta(days=7)
    utc = lambda t: F.timestamp_seconds(F.lit(int(t.replace(tzinfo=dt.timezone.utc).timestamp())))
    return devices_between(spark, store, start, end).select(
        utc(start).alias("range_start"), utc(end).alias("range_end"), "devices")


def _daily_dau(valid: DataFrame) -> DataFrame:
    per_key = valid.select("log_date", "mid").distinct()
    return per_key.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def _daily_new(valid: DataFrame) -> DataFrame:
    firsts = valid.groupBy("mid").agg(F.min("log_date").alias("log_date"))
    return firsts.groupBy("log_date").agg(F.count(F.lit(1)).alias("new_devices"))


def dau_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """DAU and new devices for every day of the startup history."""
    valid = startups(spark, base_dir).select("log_date", "mid")
    return (_daily_dau(valid).join(_daily_new(valid), "log_date", "left")
            .select("log_date", "dau", F.coalesce("new_devices", F.lit(0)).cast("bigint").alias("new_devices")))


def dau_change_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """DAU per day with the previous calendar day's figure and the relative change."""
    daily = _daily_dau(startups(spark, base_dir).select("log_date", "mid"))
    prev = daily.select(F.date_add("log_date", 1).alias("log_date"), F.col("dau").alias("prev_dau"))
    joined = daily.join(prev, "log_date", "left").withColumn("prev_dau", F.coalesce("prev_dau", F.lit(0)).cast("bigint"))
    change = F.when(F.col("prev_dau") != 0, (F.col("dau") - F.col("prev_dau")) / F.col("prev_dau"))
    return joined.select("log_date", "dau", "prev_dau", change.cast("double").alias("change"))


def cumulative_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of distinct devices ever seen, per day of the history.

    The running sum runs over the per-day table, whose size is bounded by
    the number of days, not by the data.
    """
    valid = startups(spark, base_dir).select("log_date", "mid")
    days = valid.select("log_date").distinct()
    per_day = days.join(_daily_new(valid), "log_date", "left").fillna(0, ["new_devices"])
    running = F.sum("new_devices").over(Window.orderBy("log_date").rowsBetween(Window.unboundedPreceding, 0))
    return per_day.select("log_date", running.cast("bigint").alias("devices_to_date"))


def launch_count_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """App launches per day: distinct (mid, ts) pairs, and distinct devices."""
    launches = startups(spark, base_dir).select("log_date", "mid", "ts").distinct()
    per_device = launches.groupBy("log_date", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("log_date").agg(F.sum("n").cast("bigint").alias("launches"),
                                              F.count(F.lit(1)).alias("devices"))


def hourly_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices that started the app in each hour, not only first starts."""
    per_key = startups(spark, base_dir).select("log_date", "log_hour", "mid").distinct()
    return per_key.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("active_devices"))


def new_users_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged-in users (non-empty uid) whose first app start falls on each day."""
    users = startups(spark, base_dir).where(F.col("uid").isNotNull() & (F.col("uid") != ""))
    firsts = users.groupBy("uid").agg(F.min("log_date").alias("log_date"))
    return firsts.groupBy("log_date").agg(F.count(F.lit(1)).alias("new_users"))


def dau_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """DAU by os, area, channel and version of each device's first start."""
    first = dau(spark, base_dir)
    return first.groupBy("log_date", "os", "area", "ch", "vs").agg(F.count(F.lit(1)).alias("devices"))


def device_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: first ts, first and last active day, number of active days."""
    return su.device_summary(startups(spark, base_dir).select("mid", "log_date", "ts"))


def approx_dau_daily(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate DAU per day from a HyperLogLog++ sketch (relative standard
    deviation ``rsd``); no exact distinct set is ever built."""
    valid = startups(spark, base_dir)
    return valid.groupBy("log_date").agg(F.approx_count_distinct("mid", rsd).cast("double").alias("dau_approx"))


def approx_hourly_active(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate devices active per hour from a HyperLogLog++ sketch."""
    valid = startups(spark, base_dir)
    return (valid.groupBy("log_date", "log_hour")
            .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("active_approx")))


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per first-start date (cohort): new devices and how many of them start
    the app again one and seven days later, with the rates.

    Device-days are reduced to distinct (mid, log_date) first and joined to
    each device's first date on ``mid``; both sides are bounded by devices x
    active days, never by raw message counts.
    """
    days = startups(spark, base_dir).select("mid", "log_date").distinct()
    firsts = days.groupBy("mid").agg(F.min("log_date").alias("cohort_date"))
    offsets = days.join(firsts, "mid").select(
        "mid", "cohort_date", F.datediff("log_date", "cohort_date").alias("age"))
    cohorts = offsets.groupBy("cohort_date").agg(
        F.count(F.when(F.col("age") == 0, 1)).alias("new_devices"),
        F.count(F.when(F.col("age") == 1, 1)).alias("day1"),
        F.count(F.when(F.col("age") == 7, 1)).alias("day7"))
    return cohorts.select("cohort_date", "new_devices", "day1", "day7",
                          (F.col("day1") / F.col("new_devices")).alias("day1_rate"),
                          (F.col("day7") / F.col("new_devices")).alias("day7_rate"))


def approx_weekly_active(spark: SparkSession, base_dir: str, days: int = 7, lg_config_k: int = 12) -> DataFrame:
    """Approximate devices active in the trailing ``days`` days, per day.

    Each day's devices become one mergeable HyperLogLog sketch; each sketch
    is sent to the ``days`` report days it covers and the sketches of a
    report day are unioned, so no exact device set is ever built and the work
    per report day is bounded by ``days`` sketches.  One row per log_date
    with a valid startup.
    """
    valid = startups(spark, base_dir)
    daily = valid.groupBy("log_date").agg(F.hll_sketch_agg("mid", lg_config_k).alias("sketch"))
    spread = daily.select(F.explode(F.sequence(F.col("log_date"), F.date_add("log_date", days - 1)))
                          .alias("report_date"), "sketch")
    merged = spread.groupBy("report_date").agg(F.hll_union_agg("sketch").alias("sketch"))
    present = daily.select(F.col("log_date").alias("report_date"))
    return (merged.join(present, "report_date")
            .select(F.col("report_date").alias("log_date"),
                    F.hll_sketch_estimate("sketch").cast("double").alias("active_approx")))
