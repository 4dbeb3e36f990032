"""Streaming DAU job: first app start per device and day, upserted.

The startup topic is parsed with a declared schema; unusable messages go
to a quarantine sink with their reason.  Each micro-batch's valid startups are
reduced to the earliest per device and day and upserted into the DAU table on
``(log_date, mid)``.  The table itself is the per-day device state, so there
is no watermark: a startup counts on its own day however late it arrives, and
a device with a wrong clock harms nobody else.  Late startups are loaded like
any other and also counted in a report.

The least ``(ts, partition, offset)`` wins, so a replayed batch changes
nothing and the job resumes after any stop from its checkpoint without loss or
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import epoch_millis_date, epoch_millis_hour
from ..operators import startups as su
from ..operators.hourly import hourly_table, recount_hourly, update_hourly
from ..operators.keyed import KeyedTable
from ..operators.upsert import merge_upsert
from ..plans.loads import (DAU_STORED, DAU_VERSION, dau_load, dau_table, first_seen_load, first_seen_table,
                           stored_columns)
from ..sources.tables import STARTUP_MESSAGES
from .common import COMPACT_AFTER, file_stream, spread, trigger_of, write_report


def late_startups(valid: DataFrame, late_hours: int) -> DataFrame:
    """Per log_date the startups, those that reached the topic more than
    ``late_hours`` after their own time, and the longest delay."""
    delay = F.floor(F.unix_micros("timestamp") / 1000) - F.col("ts")
    return valid.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("startups"),
        F.count(F.when(delay > late_hours * 3_600_000, 1)).alias("late_rows"),
        F.max(delay).alias("max_delay_ms"))


class DauSink:
    """foreachBatch sink: upsert a batch of valid startups into the DAU table
    and, when asked, refresh the hourly first-start counts of the days it
    touched and report late startups (one folder per batch).

    A batch writes only its own rows to the table at ``target``; ``first_seen``
    names a table of all devices by their first day to keep up to date as well,
    and ``reports`` a folder for each batch's numbers of messages read, valid
    ones, and device days stored for the first time.
    With ``merge_table`` (a catalog table in a format with row-level MERGE) the
    rows are merged into that table instead.
    """

    def __init__(self, target: str, hourly_target: str | None = None, merge_table: str | None = None,
                 late_report: str | None = None, late_hours: int = 24, first_seen: str | None = None,
                 reports: str | None = None):
        self.reports = reports
        self.target, self.hourly_target, self.merge_table = target, hourly_target, merge_table
        self.first_seen = first_seen
        self.late_report, self.late_hours = late_report, late_hours

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hourly = hourly_table(self.hourly_target) if self.hourly_target else None
        parsed = batch.drop("value").persist()
        rows = parsed.where(F.col("reason").isNull())

        def follow(changed: DataFrame, number: int) -> None:
            if hourly:
                update_hourly(changed, number, hourly, "log_date", "log_hour")
            if self.reports:
                # keys are new to a load of the table, messages to a batch: a repeated batch brings no key again
                write_report(spark, f"{self.reports}/dau/load={number}", "dau", keys_new=changed.where("old is null").count())

        try:
            if self.reports:
                counts = parsed.agg(F.count("*"), F.count_if(F.col("reason").isNull())).first()
                write_report(spark, f"{self.reports}/dau/batch={batch_id}", "dau", *counts)
            if self.late_report:
                late_startups(rows, self.late_hours).write.mode("overwrite").parquet(f"{self.late_report}/batch={batch_id}")
            if self.first_seen:
                devices = first_seen_table(self.first_seen)
                devices.load(first_seen_load(rows))
                devices.compact(spark, COMPACT_AFTER)
            if self.merge_table:
                merge_upsert(dau_load(rows), self.merge_table, ["log_date", "mid"], DAU_VERSION, keep="min")
                if hourly:
                    days = [r[0] for r in rows.select("log_date").distinct().collect()]
                    recount_hourly(spark.table(self.merge_table), hourly, "log_date", "log_hour", days)
            else:
                table = dau_table(self.target)
                table.load(dau_load(rows), follow if hourly or self.reports else None)
                table.compact(spark, COMPACT_AFTER)
            if hourly:
                hourly.compact(spark, COMPACT_AFTER)
        finally:
            parsed.unpersist()


def dated_startups(messages: DataFrame, zone: str) -> DataFrame:
    """Startup messages parsed by all cores, with their log date and hour."""
    parsed = su.parse_startups(spread(messages))
    return (parsed.withColumn("log_date", epoch_millis_date(F.col("ts"), zone))
            .withColumn("log_hour", epoch_millis_hour(F.col("ts"), zone)))


def start_dau_stream(spark: SparkSession, source: str | None, target: str, checkpoint: str,
                     quarantine: str | None = None, zone: str = "UTC", trigger: dict | None = None,
                     glob: str | None = None, max_files: int | None = None, hourly_target: str | None = None,
                     sink=None, merge_table: str | None = None, late_report: str | None = None,
                     late_hours: int = 24, messages: DataFrame | None = None,
                     first_seen: str | None = None, reports: str | None = None) -> list[StreamingQuery]:
    """Start the DAU job; returns its queries (the upsert and the quarantine).

    It reads the startup messages landed as files in ``source``, or
    ``messages``, a stream from ``read_topic_stream``."""
    if messages is None:
        messages = file_stream(spark, source, STARTUP_MESSAGES, glob, max_files)
    parsed = dated_startups(messages, zone)
    sink = sink or DauSink(target, hourly_target, merge_table, late_report, late_hours, first_seen, reports)
    queries = [(parsed.writeStream.option("checkpointLocation", f"{checkpoint}/dau")
                .trigger(**trigger_of(trigger)).foreachBatch(sink).start())]
    if quarantine:
        rejects = parsed.where(F.col("reason").isNotNull()).select(
            "partition", "offset", "timestamp", "value", "reason")
        queries.append(rejects.writeStream.format("parquet")
                       .option("checkpointLocation", f"{checkpoint}/quarantine")
                       .trigger(**trigger_of(trigger)).start(quarantine))
    return queries


def first_batch_table(path: str) -> KeyedTable:
    """The DAU table of the batch-by-batch load: the first batch to see a device on a day wins."""
    return KeyedTable(path, stored_columns([*DAU_STORED, "load_batch"]), ("mid",), "log_date", ("load_batch", *DAU_VERSION))


class FirstBatchWinsSink:
    """foreachBatch sink for the batch-by-batch DAU load, where the first
    micro-batch that sees a device on a day decides its row.

    Per micro-batch: valid startups are reduced to the earliest per
    (log_date, mid) within the batch; keys already in the DAU table (the
    seen set, read only for the days the batch touches) are dropped with an
    anti-join; the remaining rows are added to the table, which adds their
    keys to the seen set.  Each stored row carries the micro-batch id that
    loaded it, and a key keeps the row of its lowest batch id, so a replayed
    batch changes nothing.  Per-batch counts (rows in, rows not seen before,
    keys added) are written to ``counts`` when given, one folder per batch.
    """

    def __init__(self, target: str, counts: str | None = None):
        self.target, self.counts = target, counts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = batch.where(F.col("reason").isNull()).persist()
        try:
            days = [r[0] for r in valid.select("log_date").distinct().collect()]
            if not days:
                return
            # Row counts before and after dropping seen keys ride along with the
            # load itself instead of costing separate count jobs.
            seen_in, seen_new = Observation(f"in_{batch_id}"), Observation(f"unseen_{batch_id}")
            counted = valid.observe(seen_in, F.count(F.lit(1)).alias("n"))
            table = first_batch_table(self.target)
            seen = table.read(spark, ["log_date", "mid", "load_batch"], days).where(F.col("load_batch") < batch_id)
            unseen = su.drop_seen(counted, seen)
            unseen = unseen.observe(seen_new, F.count(F.lit(1)).alias("n"))
            first = su.first_start_per_key(unseen, ["log_date", "mid"], su.DAU_COLUMNS + ["partition", "offset"])
            rows = first.select(*su.DAU_COLUMNS, F.col("partition").alias("src_partition"),
                                F.col("offset").alias("src_offset"), F.lit(batch_id).cast("bigint").alias("load_batch"))
            table.load(rows)
            table.compact(spark, COMPACT_AFTER)
            if self.counts:
                kept = table.read(spark, ["load_batch"], days).where(F.col("load_batch") == batch_id).count()
                row = (batch_id, seen_in.get["n"], seen_new.get["n"], kept)
                (spark.createDataFrame([row], "batch_id bigint, rows_in bigint, rows_unseen bigint, rows_kept bigint")
                 .write.mode("overwrite").parquet(f"{self.counts}/batch={batch_id}"))
        finally:
            valid.unpersist()


def start_first_batch_wins(spark: SparkSession, source: str, target: str, checkpoint: str,
                           counts: str | None = None, zone: str = "UTC", trigger: dict | None = None,
                           glob: str | None = None, max_files: int | None = None, sink=None) -> StreamingQuery:
    """Start the batch-by-batch DAU load (first batch wins) over landed startups."""
    messages = file_stream(spark, source, STARTUP_MESSAGES, glob, max_files)
    return (dated_startups(messages, zone).writeStream.option("checkpointLocation", f"{checkpoint}/first-batch")
            .trigger(**trigger_of(trigger)).foreachBatch(sink or FirstBatchWinsSink(target, counts)).start())
