"""Schemas and readers of the raw input tables.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame; callers select the columns they need so that Parquet column
pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

from ..session import table_path

NAME_VALUE = StructType([StructField("name", StringType()), StructField("value", StringType())])

LOG_REQUESTS = StructType([
    StructField("seq", LongType()),
    StructField("received_at", TimestampType()),
    StructField("remote_addr", StringType()),
    StructField("user_agent", StringType()),
    StructField("content_type", StringType()),
    StructField("body", StringType()),
])

STARTUP_MESSAGES = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("topic", StringType()),
    StructField("value", StringType()),
])

CHANGE_ENTRIES = StructType([
    StructField("seq", LongType()),
    StructField("executed_at", TimestampType()),
    StructField("log_file", StringType()),
    StructField("log_pos", LongType()),
    StructField("database_name", StringType()),
    StructField("table_name", StringType()),
    StructField("entry_type", StringType()),
    StructField("operation", StringType()),
    StructField("rows", ArrayType(StructType([
        StructField("before", ArrayType(NAME_VALUE)),
        StructField("after", ArrayType(NAME_VALUE)),
    ]))),
])

ORDER_DETAILS = StructType([
    StructField("id", LongType()),
    StructField("order_id", LongType()),
    StructField("sku_id", LongType()),
    StructField("sku_name", StringType()),
    StructField("img_url", StringType()),
    StructField("order_price", DecimalType(10, 2)),
    StructField("sku_num", IntegerType()),
    StructField("create_time", TimestampType()),
])

USER_PROFILES = StructType([
    StructField("id", LongType()),
    StructField("login_name", StringType()),
    StructField("nick_name", StringType()),
    StructField("name", StringType()),
    StructField("phone_num", StringType()),
    StructField("email", StringType()),
    StructField("user_level", StringType()),
    StructField("birthday", DateType()),
    StructField("gender", StringType()),
    StructField("create_time", TimestampType()),
    StructField("operate_time", TimestampType()),
])

SKUS = StructType([
    StructField("id", LongType()),
    StructField("spu_id", LongType()),
    StructField("price", DecimalType(10, 2)),
    StructField("sku_name", StringType()),
    StructField("sku_desc", StringType()),
    StructField("weight", DoubleType()),
    StructField("tm_id", LongType()),
    StructField("category3_id", LongType()),
    StructField("create_time", TimestampType()),
])

PROVINCES = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("region_id", StringType()),
    StructField("area_code", StringType()),
    StructField("iso_code", StringType()),
    StructField("short_name", StringType()),
])

SCHEMAS = {
    "log_requests": LOG_REQUESTS,
    "startup_messages": STARTUP_MESSAGES,
    "change_entries": CHANGE_ENTRIES,
    "order_details": ORDER_DETAILS,
    "user_profiles": USER_PROFILES,
    "skus": SKUS,
    "provinces": PROVINCES,
}

# The columns of an order_info after-image, in the order the order table stores them.
ORDER_COLUMNS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]

# Startup log members kept as text in the DAU table.
STARTUP_TEXT_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]



def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw input table, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_startup_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "startup_messages")


def read_change_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "change_entries")


def read_log_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_requests")
