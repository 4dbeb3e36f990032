"""Database change log: select, flatten and fold changed rows.

Change entries carry a list of changed rows, each with before- and
after-images as ``(name, value)`` lists.  New orders are the after-images
of row-data entries that insert into ``order_info``.  Redelivered entries
repeat their ``seq`` and are exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWDATA = "ROWDATA"
ORDER_TABLE = "order_info"
INSERT = "INSERT"


def distinct_entries(changes: DataFrame) -> DataFrame:
    """One entry per ``seq``; redelivered copies are dropped."""
    return changes.dropDuplicates(["seq"])


def row_data(changes: DataFrame) -> DataFrame:
    """Row-data entries only: transaction markers are dropped."""
    return changes.where(F.col("entry_type") == ROWDATA)


def table_changes(changes: DataFrame, table: str = ORDER_TABLE, operation: str = INSERT) -> DataFrame:
    """Row-data entries of one table and operation, matched exactly; the
    database name is not checked."""
    return row_data(changes).where((F.col("table_name") == table) & (F.col("operation") == operation))


def flatten_rows(entries: DataFrame, *keep: str) -> DataFrame:
    """One row per changed row: ``seq``, 1-based ``row_pos`` and the ``after`` image."""
    cols = ["seq", *keep]
    # Exploding only the after-images lets the scan skip the before-images.
    return (entries.select(*cols, F.posexplode(F.col("rows")["after"]).alias("_pos", "after"))
            .select(*cols, (F.col("_pos") + 1).cast("int").alias("row_pos"), "after"))


def changed_images(entries: DataFrame, *keep: str) -> DataFrame:
    """One row per changed row with both images: ``seq``, 1-based ``row_pos``,
    ``before`` and ``after``."""
    cols = ["seq", *keep]
    return (entries.select(*cols, F.posexplode("rows").alias("_pos", "_row"))
            .select(*cols, (F.col("_pos") + 1).cast("int").alias("row_pos"), "_row.before", "_row.after"))


def last_values(image: Column) -> Column:
    """The image without entries whose name repeats later: a repeated name
    keeps its last value."""
    return F.filter(image, lambda x, i: ~F.exists(
        F.slice(image, i + 2, F.greatest(F.size(image) - i - 1, F.lit(1))),
        lambda y: y["name"] == x["name"]) | (i + 1 == F.size(image)))


def image_value(image: Column, name: str) -> Column:
    """The value of column ``name`` in an image (its last occurrence); null
    when the column is absent or its value is SQL NULL."""
    return F.try_element_at(F.filter(image, lambda x: x["name"] == F.lit(name)), F.lit(-1))["value"]


def image_json(image: Column) -> tuple[Column, Column]:
    """(json, members): the image's non-null columns as one JSON object of
    string members, and their number.  An empty image gives '{}' and 0."""
    present = last_values(F.filter(image, lambda x: x["value"].isNotNull()))
    as_map = F.map_from_entries(F.coalesce(present, F.array().cast("array<struct<name:string,value:string>>")))
    return F.to_json(as_map), F.size(as_map).cast("int")


def order_insert_rows(changes: DataFrame, *keep: str, dedup: bool = True) -> DataFrame:
    """After-images of rows inserted into ``order_info``, one row per
    inserted row.  With ``dedup`` redelivered entries count once; callers
    that reduce to one row per key with an idempotent ``max`` can skip it
    and save a shuffle."""
    inserts = table_changes(changes)
    if dedup:
        inserts = distinct_entries(inserts)
    return flatten_rows(inserts, *keep)
