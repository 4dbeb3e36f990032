"""Reports that bring orders together with app use, brands, payments and later changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decimal_amount
from ..functions.time import timestamp_date_utc
from ..operators import changes as ch
from ..operators.upsert import winner
from ..sources.tables import read_change_entries, read_table
from .common import orders, startups

PAYMENT_TABLE = "payment_info"
NO_ORDER, UNPAID, PAID, MISMATCH = "no_order", "unpaid", "paid", "mismatch"


def brand_repeat_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand its buyers, and how many of them bought it in a further order."""
    brands = read_table(spark, base_dir, "skus").select(F.col("id").alias("sku_id"), "tm_id")
    bought = (read_table(spark, base_dir, "order_details").select("order_id", "sku_id").join(brands, "sku_id")
              .select(F.col("order_id").cast("string").alias("id"), "tm_id").distinct())
    buyers = orders(spark, base_dir, ["user_id"]).where("user_id <> ''")
    # an order appears once per brand here, so counting rows counts orders
    per_user = bought.join(buyers, "id").groupBy("tm_id", "user_id").agg(F.count(F.lit(1)).alias("orders"))
    per_brand = per_user.groupBy("tm_id").agg(F.count(F.lit(1)).alias("buyers"),
                                              F.count_if(F.col("orders") > 1).alias("repeat_buyers"))
    return per_brand.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def buyer_conversion_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day the logged-in users who started the app, the users who ordered,
    and the share of the active users who ordered (null without any)."""
    active = (startups(spark, base_dir).where("uid <> ''")
              .select(F.col("log_date").alias("day"), F.col("uid").alias("user"), F.lit(1).alias("active"), F.lit(0).alias("bought")))
    buyers = (orders(spark, base_dir, ["create_date", "user_id"]).where("user_id <> ''")
              .select(F.col("create_date").alias("day"), F.col("user_id").alias("user"), F.lit(0).alias("active"), F.lit(1).alias("bought")))
    users = active.union(buyers).groupBy("day", "user").agg(F.max("active").alias("active"), F.max("bought").alias("bought"))
    daily = users.groupBy("day").agg(F.sum("active").alias("active_users"), F.sum("bought").alias("buyers"),
                                     F.sum(F.col("active") * F.col("bought")).alias("active_buyers"))
    return daily.withColumn("conversion", F.try_divide("active_buyers", "active_users"))


def order_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day the orders whose status changed, beside the amount of the orders
    created that day.  Updates are counted but never alter the amount."""
    updates = ch.changed_images(ch.table_changes(read_change_entries(spark, base_dir), operation="UPDATE"), "executed_at")
    before, after = (ch.image_value(F.col(image), "order_status") for image in ("before", "after"))
    changed = (updates.where(~before.eqNullSafe(after))
               .select(timestamp_date_utc(F.col("executed_at")).alias("day"), ch.image_value(F.col("after"), "id").alias("id"))
               .where("id <> ''").groupBy("day").agg(F.count_distinct("id").alias("changed_orders")))
    amounts = (orders(spark, base_dir, ["create_date", "total_amount"]).groupBy(F.col("create_date").alias("day"))
               .agg(F.sum("total_amount").cast("double").alias("order_amount")))
    return changed.join(amounts, "day", "full").select(
        "day", F.coalesce("changed_orders", F.lit(0)).cast("bigint").alias("changed_orders"), "order_amount")


def payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest valid version of each payment: id, order_id and amount."""
    rows = ch.flatten_rows(ch.table_changes(read_change_entries(spark, base_dir), PAYMENT_TABLE))
    value = lambda name: ch.image_value(F.col("after"), name)
    valid = (rows.select("seq", "row_pos", value("id").alias("id"), value("order_id").alias("order_id"),
                         decimal_amount(value("total_amount")).alias("amount"))
             .where("id <> '' and order_id <> '' and amount is not null"))
    return winner(valid, ["id"], ["seq", "row_pos"], keep="max").select("id", "order_id", "amount")


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order that was placed or paid for, with its amount, its payments
    and whether they agree to the cent."""
    none = F.lit(None).cast("decimal(18,2)")
    placed = orders(spark, base_dir, ["total_amount"]).select(
        F.col("id").alias("order_id"), F.col("total_amount").alias("due"), none.alias("paid"))
    paid = payments(spark, base_dir).select("order_id", none.alias("due"), F.col("amount").alias("paid"))
    both = placed.union(paid).groupBy("order_id").agg(
        F.max("due").alias("order_amount"), F.count("paid").alias("payments"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("paid_amount"))
    outcome = (F.when(F.col("order_amount").isNull(), NO_ORDER).when(F.col("payments") == 0, UNPAID)
               .when(F.col("order_amount") == F.col("paid_amount"), PAID).otherwise(MISMATCH))
    return both.withColumn("outcome", outcome)
