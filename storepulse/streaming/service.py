"""The whole service: from raw app logs and the change log to the dashboard's tables.

Two chains of jobs are joined by topics.  The collector publishes app logs,
and the DAU job loads its table from the startup topic; change capture
publishes inserted orders, and the order job loads its table from the order
topic.  Every job keeps its own checkpoint below the service's folder, so a
further run takes up what is new and nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.collector import STARTUP
from ..plans.loads import dau_table, order_table
from ..sources.topics import read_topic_stream
from .cdc import ORDER_TOPIC, start_cdc_extract
from .collector import start_collector
from .common import await_all
from .dau import start_dau_stream
from .orders import start_order_stream


def run_service(spark: SparkSession, logs: str, changes: str, folder: str, logs_glob: str | None = None,
                changes_glob: str | None = None, max_files: int | None = None) -> None:
    """Take in all that has landed in ``logs`` and ``changes`` since the last run.

    ``folder`` holds the topics, the archive, the tables ``dau`` and
    ``orders``, a quarantine for each job, and the checkpoints.  Each topic
    location has a single writer, as file sinks require.
    """
    checkpoints = f"{folder}/checkpoints"
    log_topics, order_topics = f"{folder}/topics/logs", f"{folder}/topics/orders"
    await_all([*start_collector(spark, logs, f"{folder}/archive", log_topics, f"{folder}/quarantine/logs",
                                f"{checkpoints}/collector", glob=logs_glob, max_files=max_files),
               start_cdc_extract(spark, changes, order_topics, f"{checkpoints}/cdc", glob=changes_glob,
                                 max_files=max_files)])
    await_all([*start_dau_stream(spark, None, f"{folder}/dau", f"{checkpoints}/dau", f"{folder}/quarantine/startups",
                                 messages=read_topic_stream(spark, log_topics, STARTUP)),
               start_order_stream(spark, None, f"{folder}/orders", f"{checkpoints}/orders", f"{folder}/quarantine/orders",
                                  messages=read_topic_stream(spark, order_topics, ORDER_TOPIC))])


def hourly_figures(spark: SparkSession, folder: str, days: list[dt.date] | None = None) -> DataFrame:
    """Devices by the hour of their first start, and order amount, per day and
    hour that has either.  With ``days`` only their partitions are read."""
    devices = (dau_table(f"{folder}/dau").read(spark, ["log_date", "log_hour"], days)
               .groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour")).agg(F.count(F.lit(1)).alias("dau")))
    amounts = (order_table(f"{folder}/orders").read(spark, ["create_date", "create_hour", "total_amount"], days)
               .groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
               .agg(F.sum("total_amount").cast("double").alias("order_amount")))
    return devices.join(amounts, ["day", "hour"], "full").select(
        "day", "hour", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce("order_amount", F.lit(0.0)).alias("order_amount"))
