"""Streaming copy of the shop's order table as it stands now.

Inserts, updates and deletes from the change log are applied by order id.
The change with the highest ``(seq, row_pos)`` decides, whatever order they
arrive in, so redelivered entries and replayed batches change nothing.  A
deleted order leaves a marker behind, which keeps an older change that
arrives later from bringing it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..functions.text import mask_phone
from ..operators import changes as ch
from ..operators.keyed import KeyedTable
from ..sources.tables import CHANGE_ENTRIES
from .common import COMPACT_AFTER, file_stream, trigger_of

#: Columns of an order in the shop's own order, all text.
MIRROR_COLUMNS = [
    "id", "consignee", "consignee_tel", "total_amount", "order_status", "user_id", "payment_way",
    "delivery_address", "order_comment", "out_trade_no", "trade_body", "create_time", "operate_time",
    "expire_time", "tracking_no", "parent_order_id", "img_url", "province_id",
]
VERSION = ["seq", "row_pos"]
#: Orders are stored by the day in their create time, as later changes mostly hit recent orders.
STORED_BY = "created_day"


def order_changes(entries: DataFrame) -> DataFrame:
    """One row per order that a change touches: its new values, phone masked,
    or ``deleted``.  An update that gives an order another id also deletes the
    old one; changes without an id are left out."""
    kinds = F.col("operation").isin("INSERT", "UPDATE", "DELETE")
    rows = ch.changed_images(ch.row_data(entries).where((F.col("table_name") == ch.ORDER_TABLE) & kinds),
                             "operation", "executed_at")
    old, new = ch.image_value(F.col("before"), "id"), ch.image_value(F.col("after"), "id")
    gone = F.struct(old.alias("id"), F.lit(True).alias("deleted"), F.col("before").alias("image"))
    stored = F.struct(new.alias("id"), F.lit(False).alias("deleted"), F.col("after").alias("image"))
    renamed = (F.col("operation") == "UPDATE") & (new != "") & (old != new)
    touched = (F.when(F.col("operation") == "DELETE", F.array(gone)).when(renamed, F.array(stored, gone))
               .otherwise(F.array(stored)))
    changes = rows.select(*VERSION, "executed_at", F.inline(touched)).where("id <> ''")
    value = lambda name: ch.image_value(F.col("image"), name)
    kept = {name: F.when(~F.col("deleted"), value(name)) for name in MIRROR_COLUMNS[1:]}
    kept["consignee_tel"] = mask_phone(kept["consignee_tel"])
    day = F.regexp_extract(value("create_time"), r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return changes.select("id", *[c.alias(n) for n, c in kept.items()], F.col("executed_at").alias("changed_at"),
                          "deleted", *VERSION, F.when(day != "", day).otherwise("none").alias(STORED_BY))


def mirror_table(path: str) -> KeyedTable:
    """The stored copy; the latest change of an order decides, a deletion included."""
    kinds = {"changed_at": TimestampType(), "seq": LongType(), "row_pos": IntegerType()}
    columns = [*MIRROR_COLUMNS, "changed_at", *VERSION, STORED_BY]
    return KeyedTable(path, StructType([StructField(c, kinds.get(c, StringType())) for c in columns]), ("id",), STORED_BY,
                      tuple(VERSION), keep="max", buckets=16)


def start_order_mirror(spark: SparkSession, source: str, target: str, checkpoint: str, trigger: dict | None = None,
                       glob: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Start keeping the order table at ``target`` from a folder of landed change entries."""
    table = mirror_table(target)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.load(batch.withColumnRenamed("deleted", "gone"))
        table.compact(batch.sparkSession, COMPACT_AFTER)

    return (order_changes(file_stream(spark, source, CHANGE_ENTRIES, glob, max_files)).writeStream
            .option("checkpointLocation", f"{checkpoint}/order-mirror")
            .trigger(**trigger_of(trigger)).foreachBatch(apply).start())


def read_order_mirror(spark: SparkSession, target: str) -> DataFrame:
    """The orders that exist now."""
    return mirror_table(target).read(spark, [*MIRROR_COLUMNS, "changed_at"])
