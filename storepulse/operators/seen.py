"""Log entries already taken in, told by their sequence number.

Entries are delivered again as exact copies, at any time.  The numbers seen are
stored by range, so a load looks only into the ranges that it brings itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .keyed import KeyedTable

RANGE = 1_000_000


def seen_table(path: str) -> KeyedTable:
    """Stored sequence numbers, each with up to two counts of what its entry held."""
    columns = ["seq", "rows_read", "rows_valid", "seq_range"]
    return KeyedTable(path, StructType([StructField(c, LongType()) for c in columns]), ("seq",), "seq_range", ("seq",))


def seen_load(entries: DataFrame, rows_read: Column | None = None, rows_valid: Column | None = None) -> DataFrame:
    """Entries (or their rows) shaped for the table, one row per ``seq``."""
    counts = [(c if c is not None else F.max(F.lit(None).cast("long"))).alias(n)
              for n, c in (("rows_read", rows_read), ("rows_valid", rows_valid))]
    return entries.groupBy("seq").agg(*counts).withColumn("seq_range", F.floor(F.col("seq") / RANGE).cast("long"))
