"""Collector reports and the batch form of the collector job.

All read ``log_requests``; replayed captures (same ``seq``) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import parse_variant, string_member
from ..operators import collector as co
from ..session import fresh_dir
from ..sources.tables import read_log_requests
from ..sources.topics import read_topic, write_topic

ARCHIVE_SCHEMA = "value string, log_date date"


def _requests(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return co.distinct_requests(read_log_requests(spark, base_dir), "body", *columns)


def log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's decoded log text and whether it is a JSON object."""
    logs = co.extract_logs(_requests(spark, base_dir))
    reason = (F.when(F.col("log_text").isNull(), F.lit(co.NO_LOG_FIELD))
               .when(~F.col("is_json"), F.lit(co.BAD_JSON)))
    return logs.select("seq", "log_text", "is_json", reason.alias("reason"))


def log_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every JSON-object log stamped with the collector's receive time."""
    logs = co.stamp_logs(co.extract_logs(_requests(spark, base_dir, "received_at")))
    return logs.where("is_json").select("seq", "ts", "members", "stamped")


def collected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct request through the collector: outcome, reason, stamped log."""
    return co.collect(_requests(spark, base_dir, "received_at", "remote_addr"))


def publish_routed(routed: DataFrame, location: str, fmt: str = "files", options: dict | None = None) -> None:
    """Publish stamped logs to their topic, keyed by the request's seq."""
    out = routed.where(F.col("topic").isNotNull()).select(
        "topic", F.col("seq").cast("string").alias("key"), F.col("stamped").alias("value"))
    write_topic(out, location, fmt, options)


def log_route(spark: SparkSession, base_dir: str, topics_dir: str | None = None) -> DataFrame:
    """Route stamped logs to the startup or event topic; typeless logs get no
    topic.  The topics are written, then read back keyed by seq."""
    routed = collected(spark, base_dir).where("is_json")
    location = topics_dir or fresh_dir(spark, "topics")
    publish_routed(routed, location)
    published = (read_topic(spark, location, co.STARTUP).unionByName(read_topic(spark, location, co.EVENT))
                 .select(F.col("key").cast("bigint").alias("seq"), "topic"))
    typeless = routed.where(F.col("topic").isNull()).select("seq", "topic")
    return published.unionByName(typeless)


def write_archive(stamped: DataFrame, location: str) -> None:
    """Append stamped logs as JSON text lines, one folder per receive date."""
    (stamped.where(F.col("stamped").isNotNull()).select(F.col("stamped").alias("value"), "log_date")
     .write.mode("append").partitionBy("log_date").text(location))


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """The archive's lines with their log_date folder."""
    return spark.read.schema(ARCHIVE_SCHEMA).text(location)


def log_archive(spark: SparkSession, base_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive every stamped JSON log by receive date and read it back."""
    location = archive_dir or fresh_dir(spark, "archive")
    write_archive(collected(spark, base_dir), location)
    lines = read_archive(spark, location).withColumn("_v", parse_variant(F.col("value")))
    return lines.select("log_date",
                        F.variant_get(F.col("_v"), "$.ts", "bigint").alias("ts"),
                        string_member(F.col("_v"), "mid").alias("mid"),
                        string_member(F.col("_v"), "type").alias("type"))


def rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    return (collected(spark, base_dir).where(F.col("reason").isNotNull())
            .select("seq", "reason", "received_at", "remote_addr"))


def log_rejects(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Requests that cannot be routed, with the reason, written to a quarantine folder."""
    location = quarantine_dir or fresh_dir(spark, "log-quarantine")
    rejected(spark, base_dir).write.mode("append").parquet(location)
    return spark.read.parquet(location).select("seq", "reason", "received_at", "remote_addr")


def log_route_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receive date, requests routed to each topic or rejected."""
    return (collected(spark, base_dir).groupBy("log_date", "outcome")
            .agg(F.count(F.lit(1)).alias("requests")))


def log_collect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct request: outcome, reject reason, receive date and stamped log."""
    return collected(spark, base_dir).select("seq", "outcome", "reason", "log_date", "stamped")


def event_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed event logs per receive date and event kind (``evid``, null when
    missing or not a string): events and distinct devices.  The event topic's
    daily volume by kind, for monitoring what the apps send."""
    routed = co.collect(_requests(spark, base_dir, "received_at")).where(F.col("topic") == co.EVENT)
    kinds = routed.select("log_date", string_member(F.col("_log"), "evid").alias("evid"),
                          string_member(F.col("_log"), "mid").alias("mid"))
    return kinds.groupBy("log_date", "evid").agg(F.count(F.lit(1)).alias("events"),
                                                 F.count_distinct("mid").alias("devices"))
