"""Streaming order job: inserted orders from the change log, upserted by id.

Each micro-batch flattens the inserts into ``order_info``, validates them,
masks the phone, derives date and hour, quarantines invalid rows and
upserts the rest into the order table (partitioned by ``create_date``).
The latest ``(seq, row_pos)`` wins, so redelivered entries change nothing
and need no de-duplication state; an order re-inserted with a new date
leaves its old day.  Optionally the hourly order amounts are kept up to date
by what each batch changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators import changes as ch
from ..operators import orders as od
from ..operators.hourly import hourly_table, recount_hourly, update_hourly
from ..operators.seen import seen_load, seen_table
from ..operators.upsert import merge_upsert
from ..plans.loads import ORDER_STORED, ORDER_VERSION, order_table
from ..session import list_folder
from ..sources.tables import CHANGE_ENTRIES, ORDER_COLUMNS
from .common import COMPACT_AFTER, file_stream, trigger_of, write_report


def checked_inserts(entries: DataFrame) -> DataFrame:
    """Inserted order rows with their checks (stream or batch)."""
    return od.check_orders(od.order_fields(ch.order_insert_rows(entries, dedup=False)))


def checked_messages(messages: DataFrame) -> DataFrame:
    """Orders from the order topic with their checks.  The key ``seq:row_pos``
    says which version of an order is the latest."""
    fields = F.from_json("value", StructType([StructField(c, StringType()) for c in ORDER_COLUMNS]))
    version = F.split("key", ":")
    return od.check_orders(messages.select(version[0].cast("bigint").alias("seq"), version[1].cast("int").alias("row_pos"),
                                           fields.alias("order")).select("seq", "row_pos", "order.*"))


class OrderSink:
    """foreachBatch sink: quarantine invalid rows, upsert valid ones, and
    write each batch's numbers of rows and new orders to ``reports`` if given.

    With ``merge_table`` (a catalog table in a format with row-level MERGE)
    the orders are merged into that table instead of the one at ``target``.
    """

    def __init__(self, target: str, quarantine: str | None = None, hourly_target: str | None = None,
                 merge_table: str | None = None, reports: str | None = None):
        self.reports = reports
        self.target, self.quarantine, self.hourly_target = target, quarantine, hourly_target
        self.merge_table = merge_table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if self.quarantine:
                # One folder per batch, overwritten when a batch is replayed.
                (self._new_rejects(spark, batch, batch_id).write.mode("overwrite")
                 .parquet(f"{self.quarantine}/batch={batch_id}"))
            if self.reports:
                self._report_rows(spark, batch)
            ready = od.load_ready(batch).select(*ORDER_STORED)
            hourly = hourly_table(self.hourly_target) if self.hourly_target else None
            figures = ("create_date", "create_hour")
            if self.merge_table:
                days = self._touched_by_merge(spark, ready) if hourly else []
                merge_upsert(ready, self.merge_table, ["id"], ORDER_VERSION, keep="max")
                if hourly:
                    recount_hourly(spark.table(self.merge_table), hourly, *figures, days, "total_amount")
            else:
                def follow(changed: DataFrame, number: int) -> None:
                    if hourly:
                        update_hourly(changed, number, hourly, *figures, "total_amount")
                    if self.reports:
                        write_report(spark, f"{self.reports}/orders/load={number}", "orders",
                                     keys_new=changed.where("old is null").count())

                table = order_table(self.target)
                table.load(ready, follow)
                table.compact(spark, COMPACT_AFTER)
            if hourly:
                hourly.compact(spark, COMPACT_AFTER)
        finally:
            batch.unpersist()

    def _report_rows(self, spark: SparkSession, batch: DataFrame) -> None:
        """Count the rows of entries that no earlier batch has brought."""
        def report(new: DataFrame, number: int) -> None:
            counts = new.where("old is null").agg(F.sum("rows_read"), F.sum("rows_valid")).first()
            write_report(spark, f"{self.reports}/orders/entries={number}", "orders", *counts)

        rows = batch.select("seq", "row_pos", "reason").dropDuplicates(["seq", "row_pos"])
        seen = seen_table(f"{self.reports}/_entries")
        seen.load(seen_load(rows, F.count("*"), F.count_if(F.col("reason").isNull())), report)
        seen.compact(spark, COMPACT_AFTER)

    def _touched_by_merge(self, spark: SparkSession, ready: DataFrame) -> list:
        """Dates of the batch's orders, and those under which they are stored so far."""
        before = spark.table(self.merge_table).join(ready.select("id"), "id", "left_semi").select("create_date")
        return sorted({r[0] for r in before.union(ready.select("create_date")).distinct().collect()})

    def _new_rejects(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's invalid rows, each once, without those quarantined by earlier batches."""
        found = od.rejects(batch).dropDuplicates(["seq", "row_pos"])
        if batch_id == 0 or not list_folder(spark, self.quarantine):
            return found
        held = spark.read.schema(StructType([*found.schema.fields, StructField("batch", LongType())])).parquet(self.quarantine)
        return found.join(held.where(F.col("batch") < batch_id).select("seq", "row_pos"), ["seq", "row_pos"], "left_anti")


def start_order_stream(spark: SparkSession, source: str | None, target: str, checkpoint: str,
                       quarantine: str | None = None, trigger: dict | None = None,
                       glob: str | None = None, max_files: int | None = None,
                       hourly_target: str | None = None, sink=None,
                       merge_table: str | None = None, messages: DataFrame | None = None,
                       reports: str | None = None) -> StreamingQuery:
    """Start the order job over the change entries landed in ``source``, or
    over ``messages``, a stream of the order topic from ``read_topic_stream``."""
    if messages is None:
        checked = checked_inserts(file_stream(spark, source, CHANGE_ENTRIES, glob, max_files))
    else:
        checked = checked_messages(messages)
    sink = sink or OrderSink(target, quarantine, hourly_target, merge_table, reports)
    return (checked.writeStream
            .option("checkpointLocation", f"{checkpoint}/orders")
            .trigger(**trigger_of(trigger)).foreachBatch(sink).start())
