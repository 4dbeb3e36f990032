"""Streaming fraud alerts: devices on which several accounts are used within minutes.

Each micro-batch stores the account uses it brings and looks at their devices
again, in the stretches of time that the new uses can reach.  A log that comes
late can only add accounts to the logs after it, so an alert is stored again
with the higher number and the highest counts.  The order in which logs arrive
therefore does not matter, nor does a batch that is done twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..operators.accounts import account_uses, accounts_seen, stretch_of
from ..operators.keyed import KeyedTable
from ..sources.tables import LOG_REQUESTS
from .common import COMPACT_AFTER, file_stream, trigger_of


def uses_table(target: str) -> KeyedTable:
    """Account uses by the sequence number of their log."""
    return KeyedTable(f"{target}/uses", StructType([
        StructField("seq", LongType()), StructField("mid", StringType()), StructField("uid", StringType()),
        StructField("used_at", TimestampType()), StructField("stretch", LongType())]), ("seq",), "stretch", ("used_at",))


def alerts_table(target: str) -> KeyedTable:
    """Alerts by the sequence number of the log that shows them; the most accounts win."""
    return KeyedTable(f"{target}/alerts", StructType([
        StructField("seq", LongType()), StructField("mid", StringType()), StructField("alerted_at", TimestampType()),
        StructField("accounts_seen", LongType()), StructField("stretch", LongType())]),
        ("seq",), "stretch", ("accounts_seen",), keep="max")


class AlertSink:
    """foreachBatch sink: take in a batch of collector requests and store the alerts that it brings or raises."""

    def __init__(self, target: str, accounts: int = 3, minutes: int = 5):
        self.uses, self.alerts = uses_table(target), alerts_table(target)
        self.accounts, self.minutes = accounts, minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def look_again(changed: DataFrame, number: int) -> None:
            new = changed.select(*self.uses.schema.names)
            later = stretch_of(F.unix_micros("used_at") + 60_000_000 * self.minutes, self.minutes)
            reached = new.select(F.explode(F.array("stretch", later)).alias("s")).agg(F.collect_set("s")).first()[0]
            if not reached:
                return
            stored = self.uses.read(spark, days=sorted({s - back for s in reached for back in (0, 1)}), before=number)
            known = stored.join(new.select("mid").distinct(), "mid", "left_semi").unionByName(new)
            self.alerts.load(accounts_seen(known, self.accounts, self.minutes).where(F.col("stretch").isin(reached)))

        # the uses count as stored only after their alerts are
        self.uses.load(account_uses(batch, self.minutes), look_again)
        self.uses.compact(spark, COMPACT_AFTER)
        self.alerts.compact(spark, COMPACT_AFTER)


def start_account_alerts(spark: SparkSession, source: str, target: str, checkpoint: str, accounts: int = 3,
                         minutes: int = 5, trigger: dict | None = None, glob: str | None = None,
                         max_files: int | None = None, sink=None) -> StreamingQuery:
    """Start the alerts over a folder of landed collector requests.

    ``target`` keeps the account uses and the alerts; begin a new folder to
    change ``accounts`` or ``minutes``."""
    return (file_stream(spark, source, LOG_REQUESTS, glob, max_files).writeStream
            .option("checkpointLocation", f"{checkpoint}/alerts").trigger(**trigger_of(trigger))
            .foreachBatch(sink or AlertSink(target, accounts, minutes)).start())


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """One row per log that shows an alert: seq, mid, alerted_at and accounts_seen."""
    return alerts_table(target).read(spark, ["seq", "mid", "alerted_at", "accounts_seen"])
