"""What leads users to products: recommendations from shared purchases, and events followed by orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import integer_member, string_member
from ..operators import collector as co
from ..operators.recommend import recommend
from ..sources.tables import read_table
from .common import orders
from .journeys import typed_logs
from .loads import staged

MOST_RECOMMENDED = 10


def _purchases(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Products (``sku_id``) that logged-in users ordered: one row per order line and its order."""
    lines = read_table(spark, base_dir, "order_details").select(F.col("order_id").cast("string").alias("id"), "sku_id")
    # orders grow with the shop: they compress well enough to be broadcast long after they no longer should
    placed = orders(spark, base_dir, ["user_id", *columns]).where("user_id <> ''").hint("merge")
    return lines.join(placed, "id").drop("id")


def product_recommendations(spark: SparkSession, base_dir: str, most: int = MOST_RECOMMENDED) -> DataFrame:
    """For every buyer the ``most`` products that buyers of the same products
    bought, best first, without those the user already has.

    Every other user who bought both a product of the user and the new one adds
    one to its score.  So it is enough to count, for each pair of products, the
    users who bought both; no two users are ever compared.
    """
    catalog = read_table(spark, base_dir, "skus").select(F.col("id").alias("sku_id"))
    bought = _purchases(spark, base_dir).join(catalog, "sku_id", "left_semi").select("user_id", "sku_id").distinct()
    # stored, as the change log would be parsed again for each use
    return recommend(staged(bought, "purchases")[0], most)


def interest_to_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and kind of app event: the users who did it, and those of
    them who ordered the product after their first such event."""
    log = F.col("_log")
    events = (typed_logs(spark, base_dir, "received_at").where(F.col("topic") == co.EVENT)
              .select("received_at", integer_member(log, "itemid").alias("itemid"), string_member(log, "evid").alias("evid"),
                      string_member(log, "uid").alias("uid")).where("itemid is not null and evid <> '' and uid <> ''"))
    # replayed requests are equal in time, so the first event needs no other care
    firsts = events.groupBy("itemid", "evid", "uid").agg(F.unix_micros(F.min("received_at")).alias("first_at"))
    clock = F.split(F.substring_index("create_time", " ", -1), ":")
    created = (F.unix_date("create_date").cast("long") * 86_400 + clock[0].cast("long") * 3_600 + clock[1].cast("long") * 60
               + clock[2].cast("long")) * 1_000_000
    ordered = (_purchases(spark, base_dir, "create_date", "create_time")
               .groupBy(F.col("user_id").alias("uid"), F.col("sku_id").alias("itemid")).agg(F.max(created).alias("last_order")))
    found = firsts.join(ordered, ["uid", "itemid"], "left").groupBy("itemid", "evid").agg(
        F.count("*").alias("users"), F.count_if(F.col("last_order") > F.col("first_at")).alias("buyers"))
    return found.withColumn("rate", F.col("buyers") / F.col("users"))
