"""Streaming jobs run over a folder of input tables, with results read back.

Each function starts a streaming job whose source is one table file in
``base_dir`` (selected by name), lets it process everything available, and
returns what the job's sink holds.  Outputs go to a fresh folder under the
session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import parse_variant
from ..operators.hourly import read_hourly
from ..session import fresh_dir, make_folder
from ..sources.topics import read_topic
from ..streaming.alerts import read_alerts, start_account_alerts
from ..streaming.cdc import ORDER_TOPIC, start_cdc_extract
from ..streaming.collector import start_collector
from ..streaming.common import await_all, read_reports, write_report
from ..streaming.dau import start_dau_stream
from ..streaming.mirror import read_order_mirror, start_order_mirror
from ..streaming.orders import start_order_stream
from ..streaming.service import hourly_figures, run_service
from .loads import read_dau_table, read_order_table


def _glob(name: str) -> str:
    return f"{name}.parquet"


def dau_stream(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Run the streaming DAU job over the startup topic; the DAU table read back."""
    run = fresh_dir(spark, "dau-stream")
    await_all(start_dau_stream(spark, base_dir, f"{run}/dau", f"{run}/checkpoint", f"{run}/quarantine",
                               zone=zone, glob=_glob("startup_messages")))
    return read_dau_table(spark, f"{run}/dau")


def dau_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the DAU job with its hourly first-start counts; the counts read back."""
    run = fresh_dir(spark, "dau-hourly-stream")
    await_all(start_dau_stream(spark, base_dir, f"{run}/dau", f"{run}/checkpoint",
                               glob=_glob("startup_messages"), hourly_target=f"{run}/hourly"))
    return read_hourly(spark, f"{run}/hourly").select(F.col("day").alias("log_date"), F.col("hour").alias("log_hour"),
                                                      F.col("rows").alias("dau"))


def order_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming order job over the change log; the order table read back."""
    run = fresh_dir(spark, "order-stream")
    start_order_stream(spark, base_dir, f"{run}/orders", f"{run}/checkpoint", f"{run}/quarantine",
                       glob=_glob("change_entries")).awaitTermination()
    return read_order_table(spark, f"{run}/orders")


def order_amount_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the order job with hourly amounts kept in place; the amounts read back."""
    run = fresh_dir(spark, "order-hourly-stream")
    start_order_stream(spark, base_dir, f"{run}/orders", f"{run}/checkpoint",
                       glob=_glob("change_entries"), hourly_target=f"{run}/hourly").awaitTermination()
    return read_hourly(spark, f"{run}/hourly").select(
        F.col("day").alias("create_date"), F.col("hour").alias("create_hour"), F.col("rows").alias("orders"),
        F.col("amount").cast("double").alias("amount"))


def cdc_order_extract(spark: SparkSession, base_dir: str, topic: str = ORDER_TOPIC) -> DataFrame:
    """Run change capture over the change log; the order topic read back."""
    run = fresh_dir(spark, "cdc")
    start_cdc_extract(spark, base_dir, f"{run}/topics", f"{run}/checkpoint", topic,
                      glob=_glob("change_entries")).awaitTermination()
    messages = read_topic(spark, f"{run}/topics", topic)
    parts = F.split(F.col("key"), ":")
    return messages.select(F.get(parts, 0).cast("bigint").alias("seq"),
                           F.get(parts, 1).cast("int").alias("row_pos"),
                           F.get_json_object(F.col("value"), "$.id").alias("order_id"),
                           F.col("value").alias("json"))


def log_collect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming collector over the captured requests; per distinct
    request the outcome, reason, receive date and stamped log, assembled from
    what the topic and quarantine sinks hold."""
    run = fresh_dir(spark, "collector")
    await_all(start_collector(spark, base_dir, f"{run}/archive", f"{run}/topics", f"{run}/quarantine",
                              f"{run}/checkpoint", glob=_glob("log_requests")))
    routed = (read_topic(spark, f"{run}/topics", "startup").unionByName(read_topic(spark, f"{run}/topics", "event"))
              .withColumn("_v", parse_variant(F.col("value"))))
    routed = routed.select(F.col("key").cast("bigint").alias("seq"), F.col("topic").alias("outcome"),
                           F.lit(None).cast("string").alias("reason"),
                           F.date_from_unix_date(F.floor(F.variant_get("_v", "$.ts", "bigint") / 86_400_000).cast("int"))
                           .alias("log_date"),
                           F.col("value").alias("stamped"))
    columns = "seq bigint, reason string, received_at timestamp, remote_addr string, log_date date, stamped string"
    rejected = spark.read.schema(columns).parquet(f"{run}/quarantine").select(
        "seq", F.lit("rejected").alias("outcome"), "reason", "log_date", "stamped")
    return routed.unionByName(rejected)


def dau_late_rows(spark: SparkSession, base_dir: str, late_hours: int = 24) -> DataFrame:
    """Run the DAU job and return its report of late startups: per log_date
    the startups loaded, those that arrived more than ``late_hours`` after
    their own time (loaded all the same), and the longest delay."""
    run = fresh_dir(spark, "dau-late")
    make_folder(spark, f"{run}/late")  # stays empty when there are no messages
    await_all(start_dau_stream(spark, base_dir, f"{run}/dau", f"{run}/checkpoint", glob=_glob("startup_messages"),
                               late_report=f"{run}/late", late_hours=late_hours))
    counts = "log_date date, startups long, late_rows long, max_delay_ms long"
    return spark.read.schema(counts).parquet(f"{run}/late").groupBy("log_date").agg(
        F.sum("startups").alias("startups"), F.sum("late_rows").alias("late_rows"),
        F.max("max_delay_ms").alias("max_delay_ms"))


def order_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the job that copies the shop's order table; the orders that exist now."""
    run = fresh_dir(spark, "order-mirror")
    start_order_mirror(spark, base_dir, f"{run}/orders", f"{run}/checkpoint",
                       glob=_glob("change_entries")).awaitTermination()
    return read_order_mirror(spark, f"{run}/orders")


def live_load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the device and order jobs; per job the sums of what they reported of
    each micro-batch: rows read, valid, rejected, and keys stored for the first time."""
    run = fresh_dir(spark, "load-counts")
    # a job without input reports nothing, but still has its row
    for job in ("dau", "orders"):
        write_report(spark, f"{run}/reports/{job}/start", job)
    await_all([*start_dau_stream(spark, base_dir, f"{run}/dau", f"{run}/checkpoint", glob=_glob("startup_messages"),
                                 reports=f"{run}/reports"),
               start_order_stream(spark, base_dir, f"{run}/orders", f"{run}/checkpoint", glob=_glob("change_entries"),
                                  reports=f"{run}/reports")])
    sums = read_reports(spark, f"{run}/reports").groupBy("job").agg(
        *[F.sum(c).alias(c) for c in ("rows_read", "rows_valid", "keys_new")])
    return sums.select("job", "rows_read", "rows_valid", (F.col("rows_read") - F.col("rows_valid")).alias("rows_rejected"), "keys_new")


def account_switch_alerts(spark: SparkSession, base_dir: str, accounts: int = 3, minutes: int = 5) -> DataFrame:
    """Run the fraud alerts over the captured requests: each app log at which
    its device had used at least ``accounts`` accounts within ``minutes``."""
    run = fresh_dir(spark, "account-alerts")
    start_account_alerts(spark, base_dir, run, f"{run}/checkpoint", accounts, minutes, glob=_glob("log_requests")).awaitTermination()
    return read_alerts(spark, run)


def live_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every job of the service, joined by its topics; the dashboard's
    devices and order amount per day and hour from the two stored tables."""
    run = fresh_dir(spark, "service")
    run_service(spark, base_dir, base_dir, run, _glob("log_requests"), _glob("change_entries"))
    return hourly_figures(spark, run)
