"""Inverted index of product names for keyword searches.

Every distinct name is stored once for each run of one to three characters that
its lower-cased form holds, in buckets by that run.  A keyword reads the buckets
of its own runs only, and the few names left are checked word by word.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import contains_all_tokens

BUCKETS = 64


def write_name_index(names: DataFrame, column: str, path: str) -> None:
    """Index the distinct values of ``column``; null names match no keyword and are left out."""
    name = F.lower("name")
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(3)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1))), lambda k: F.substr(name, k, n))))
    rows = (names.select(F.col(column).alias("name")).where("name is not null").distinct()
            .select("name", F.explode(F.array_distinct(grams)).alias("gram")))
    bucket = F.pmod(F.crc32(F.col("gram").cast("binary")), F.lit(BUCKETS)).cast("int")
    (rows.withColumn("bucket", bucket).hint("rebalance", "bucket").sortWithinPartitions("bucket", "gram")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


def matching_names(spark: SparkSession, path: str, keyword: str) -> DataFrame:
    """The indexed names that contain every word of ``keyword``, in a column ``name``."""
    runs = sorted({word[k:k + 3] for word in keyword.lower().split() for k in range(max(len(word) - 2, 1))})
    stored = spark.read.schema("name string, gram string, bucket int").parquet(path)
    if not runs:
        return stored.select("name").distinct()
    chosen = stored.where(F.col("bucket").isin(sorted({crc32(r.encode()) % BUCKETS for r in runs})) & F.col("gram").isin(runs))
    held = chosen.groupBy("name").agg(F.count_distinct("gram").alias("n")).where(F.col("n") == len(runs))
    return held.where(contains_all_tokens(F.col("name"), keyword)).select("name")
