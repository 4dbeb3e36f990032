"""Order reports from the database change log.

New orders are the after-images of row-data entries inserting into
``order_info``.  Per order id the valid version with the highest
``(seq, row_pos)`` counts, so redeliveries and re-inserts count once and
updates or deletes change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import mask_phone
from ..operators import changes as ch
from ..operators import orders as od
from ..session import fresh_dir
from ..sources.tables import read_change_entries, read_table
from .common import orders, report_date


def _insert_rows(spark: SparkSession, base_dir: str, *keep: str) -> DataFrame:
    return ch.order_insert_rows(read_change_entries(spark, base_dir), *keep)


def cdc_order_inserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted order rows, one per changed row, with key columns as text."""
    rows = _insert_rows(spark, base_dir, "executed_at")
    image = F.col("after")
    return rows.select("seq", "row_pos", "executed_at",
                       *[ch.image_value(image, c).alias(c) for c in ("id", "total_amount", "create_time", "province_id")],
                       F.size(image).cast("int").alias("n_columns"))


def cdc_row_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every changed row of any table and operation as one JSON object of strings."""
    entries = ch.distinct_entries(ch.row_data(read_change_entries(spark, base_dir)))
    rows = ch.flatten_rows(entries, "table_name", "operation")
    json, members = ch.image_json(F.col("after"))
    return rows.select("seq", "row_pos", "table_name", "operation", members.alias("members"), json.alias("json"))


def _order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return od.order_fields(_insert_rows(spark, base_dir))


def order_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each inserted order's amount as a decimal, flagged when it does not parse."""
    checked = od.check_orders(_order_rows(spark, base_dir))
    return checked.select("seq", "row_pos", "id", F.col("amount").alias("total_amount"),
                          F.col("amount").isNotNull().alias("amount_ok"))


def order_mask_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each inserted order's consignee phone under the positional mask."""
    rows = _order_rows(spark, base_dir)
    return rows.select("seq", "row_pos", mask_phone(F.col("consignee_tel")).alias("consignee_tel"))


def order_date_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each inserted order's create date and two-digit hour, read as written."""
    checked = od.check_orders(_order_rows(spark, base_dir))
    return checked.select("seq", "row_pos", "create_date", "create_hour",
                          F.col("create_date").isNotNull().alias("time_ok"))


def order_rejects(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Inserted orders that cannot be loaded, with the first failing check,
    written to a quarantine folder and read back."""
    location = quarantine or fresh_dir(spark, "order-rejects")
    od.rejects(od.check_orders(_order_rows(spark, base_dir))).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def order_amount_total(spark: SparkSession, base_dir: str, date=None, order_table: str | None = None) -> DataFrame:
    """Total order amount of one create date; null when there are no orders."""
    table = orders(spark, base_dir, ["create_date", "total_amount"], order_table)
    day = report_date(date, table, "create_date")
    total = table.where(F.col("create_date") == F.lit(day)).agg(F.sum("total_amount").alias("amount"))
    return total.select(F.lit(day).alias("create_date"), F.col("amount").cast("double"))


def order_amount_hourly(spark: SparkSession, base_dir: str, date=None, order_table: str | None = None) -> DataFrame:
    """Order amount of one date by two-digit create hour; sparse."""
    table = orders(spark, base_dir, ["create_date", "create_hour", "total_amount"], order_table)
    day = report_date(date, table, "create_date")
    return (table.where(F.col("create_date") == F.lit(day)).groupBy("create_hour")
            .agg(F.sum("total_amount").cast("double").alias("amount")))


def order_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, amount and distinct buyers per create date."""
    table = orders(spark, base_dir, ["create_date", "total_amount", "user_id"])
    buyer = F.when(F.col("user_id") != "", F.col("user_id"))
    return (table.groupBy("create_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast("double").alias("amount"),
                 F.count_distinct(buyer).alias("buyers")))


def first_order_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each order is its buyer's first, by create time then id.

    Each buyer's first order is found with a grouped ``min`` (partial
    aggregation keeps a heavy buyer cheap) and joined back on the order id,
    which is unique, so neither a heavy buyer nor the orders without a buyer
    meet in one task.
    """
    table = orders(spark, base_dir, ["user_id", "create_date", "create_hour", "create_time"])
    # Create times compare as written, with the hour padded to two digits.
    clock = F.regexp_extract(F.col("create_time"), r":([0-9]{2}:[0-9]{2})$", 1)
    when_key = F.struct(F.col("create_date"), F.col("create_hour"), clock.alias("clock"), F.col("id"))
    keyed = table.withColumn("_k", when_key)
    known = F.col("user_id").isNotNull() & (F.col("user_id") != "")
    firsts = (keyed.where(known).groupBy("user_id").agg(F.min("_k").alias("_first"))
              .select("_first.id", F.lit(True).alias("_is_first")))
    flagged = table.select("id", "user_id").join(firsts, "id", "left")
    is_first = F.when(known, F.coalesce("_is_first", F.lit(False)))
    return flagged.select("id", "user_id", is_first.alias("is_first"))


def _province_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders(spark, base_dir, ["province_id", "create_date", "total_amount"])


def province_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and amount for every province, zero where none."""
    provinces = read_table(spark, base_dir, "provinces").select("id", "name")
    per = (_province_orders(spark, base_dir).groupBy("province_id")
           .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("amount")))
    joined = provinces.join(per, provinces["id"].cast("string") == per["province_id"], "left")
    return joined.select(provinces["id"].alias("province_id"), "name",
                         F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                         F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("amount"))


def province_sales_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and amount per known province and create date."""
    provinces = read_table(spark, base_dir, "provinces").select(F.col("id").alias("pid"))
    per = (_province_orders(spark, base_dir).groupBy("create_date", "province_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("double").alias("amount")))
    joined = per.join(provinces, per["province_id"] == provinces["pid"].cast("string"))
    return joined.select("create_date", F.col("pid").alias("province_id"), "orders", "amount")


