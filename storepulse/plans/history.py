"""Full history of the shop's orders, to see the order table at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import timestamp_date_utc
from ..session import fresh_dir
from ..sources.tables import read_change_entries
from ..streaming.mirror import MIRROR_COLUMNS, VERSION, order_changes

HISTORY_COLUMNS = ["id", "version", "valid_from", "valid_to", *MIRROR_COLUMNS[1:]]


def order_history(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Every version of every order with the time span in which it held.

    Versions are numbered from 1 per id; the last one has no ``valid_to``
    unless the order was deleted.  The history is written to ``target`` by the
    day a version began, with masked phones only, and read back."""
    target = target or fresh_dir(spark, "order-history")
    changes = order_changes(read_change_entries(spark, base_dir)).dropDuplicates(["id", *VERSION])
    in_order = Window.partitionBy("id").orderBy(*VERSION)
    versions = changes.withColumns({
        "version": F.count_if(~F.col("deleted")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
        "valid_from": F.col("changed_at"), "valid_to": F.lead("changed_at").over(in_order)}).where(~F.col("deleted"))
    (versions.select(*HISTORY_COLUMNS, timestamp_date_utc(F.col("valid_from")).alias("from_date"))
     .hint("rebalance", "from_date").write.partitionBy("from_date").parquet(target))
    return spark.read.schema(versions.select(*HISTORY_COLUMNS).schema).parquet(target).select(*HISTORY_COLUMNS)


def orders_at(history: DataFrame, moment) -> DataFrame:
    """The orders as they stood at ``moment``, a timestamp."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
