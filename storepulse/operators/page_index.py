"""Sale rows stored by their position in the day, so that any page is found at once.

The rows of each day are numbered in line-id order and stored in shelves of
equal length.  A page is then read from the one or two shelves that hold it,
however deep it lies, instead of sorting all rows before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir, remove_folder

SHELF_ROWS = 100_000


def write_page_index(rows: DataFrame, path: str, order: str = "order_detail_id", day: str = "dt") -> None:
    """Number ``rows`` and store them in the new folder ``path``; rows without a day are on no page.

    One sort spreads the rows over tasks by day and id.  Only the number of rows
    that each task has of a day is added up to tell where the next task begins.
    """
    spark, sorted_rows = rows.sparkSession, fresh_dir(rows.sparkSession, "sorted-sales")
    (rows.where(F.col(day).isNotNull()).orderBy(day, order).withColumn("_row", F.monotonically_increasing_id())
     .write.parquet(sorted_rows))
    # the id holds the task above bit 33 and the place within it below
    placed = spark.read.parquet(sorted_rows).withColumn("_task", F.shiftright("_row", 33))
    earlier = Window.partitionBy(day).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(day, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        day, "_task", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = placed.join(starts, [day, "_task"]).withColumn("position", F.col("_before") + F.col("_row") - F.col("_first") + 1)
    (numbered.withColumn("shelf", F.floor((F.col("position") - 1) / SHELF_ROWS)).drop("_row", "_task", "_first", "_before")
     .hint("rebalance", day, "shelf").write.partitionBy(day, "shelf").parquet(path))
    remove_folder(spark, sorted_rows)


def indexed_page(spark: SparkSession, path: str, date: dt.date, page: int, size: int, day: str = "dt") -> DataFrame:
    """Rows ``(page-1)*size+1`` to ``page*size`` of ``date``, with their ``position``."""
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    first, last = (page - 1) * size + 1, page * size
    return spark.read.parquet(path).where(
        (F.col(day) == F.lit(date)) & F.col("shelf").between((first - 1) // SHELF_ROWS, (last - 1) // SHELF_ROWS)
        & F.col("position").between(first, last)).drop("shelf")
