"""Hourly figures of a stored table, kept up to date by what each load changes.

A load takes the old version of each changed row off its hour and adds the new
one to its own, so no day is counted again.  Every stored figure also tells what
it was before its load, which is what a live dashboard has to send.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from .keyed import KeyedTable

_AMOUNT = DecimalType(28, 2)
_SCHEMA = StructType([
    StructField("day", DateType()), StructField("hour", StringType()), StructField("load", LongType()),
    StructField("rows", LongType()), StructField("amount", _AMOUNT),
    StructField("old_rows", LongType()), StructField("old_amount", _AMOUNT)])


def hourly_table(path: str) -> KeyedTable:
    """Stored figures: rows and amount per day and hour, under the last load that changed them."""
    return KeyedTable(path, _SCHEMA, ("hour",), "day", ("load",), keep="max")


def read_hourly(spark, path: str) -> DataFrame:
    """day, hour, rows and amount of all hours that have rows."""
    return hourly_table(path).read(spark, ["day", "hour", "rows", "amount"]).where("rows > 0")


def hourly_changes(spark, path: str) -> DataFrame:
    """What each load changed: load, day, hour, and rows and amount before and
    after.  Loads are kept here until the table is compacted."""
    return hourly_table(path).read_loads(spark)


def _store(sums: DataFrame, table: KeyedTable, number: int) -> None:
    """Add the differences ``sums`` (day, hour, rows, amount) to the stored figures as load ``number``."""
    spark = sums.sparkSession
    sums = sums.where("rows <> 0 or amount <> 0").persist()
    try:
        days = sums.agg(F.collect_set("day")).first()[0]
        before = table.read(spark, ["day", "hour", "rows", "amount"], days, before=number)
        stored = before.select("day", "hour", F.col("rows").alias("old_rows"), F.col("amount").alias("old_amount"))
        zero = F.lit(0).cast(_AMOUNT)
        rows = sums.join(stored, ["day", "hour"], "left").withColumns({
            "old_rows": F.coalesce("old_rows", F.lit(0)), "old_amount": F.coalesce("old_amount", zero)})
        table.write_part(rows.select("day", "hour", F.lit(number).cast("long").alias("load"),
                                 (F.col("old_rows") + F.col("rows")).alias("rows"),
                                 (F.col("old_amount") + F.col("amount")).cast(_AMOUNT).alias("amount"), "old_rows", "old_amount"), number)
    finally:
        sums.unpersist()


def update_hourly(changed: DataFrame, number: int, table: KeyedTable, day: str, hour: str, amount: str | None = None) -> None:
    """Bring the figures up to date with the rows that load ``number`` changed
    (see ``KeyedTable.load``, with ``hour`` and ``amount`` among the held columns)."""
    def part(row: Column | None, sign: int) -> DataFrame:
        value = lambda c: F.col(c) if row is None else row[c]
        worth = F.coalesce(value(amount), F.lit(0)) if amount else F.lit(0)
        return changed.where(~F.coalesce(value("gone"), F.lit(False)) & value(day).isNotNull()).select(
            value(day).alias("day"), value(hour).alias("hour"), F.lit(sign).alias("rows"), (worth * sign).cast(_AMOUNT).alias("amount"))

    both = part(None, 1).unionByName(part(F.col("old"), -1))
    _store(both.groupBy("day", "hour").agg(F.sum("rows").alias("rows"), F.sum("amount").cast(_AMOUNT).alias("amount")), table, number)


def recount_hourly(rows: DataFrame, table: KeyedTable, day: str, hour: str, days: list, amount: str | None = None) -> None:
    """Bring the figures of ``days`` up to date by counting all their ``rows``,
    for tables that do not tell what a load changed."""
    number = table.last_load(rows.sparkSession) + 1
    worth = F.coalesce(amount, F.lit(0)) if amount else F.lit(0)
    now = rows.where(F.col(day).isin(days)).select(F.col(day).alias("day"), F.col(hour).alias("hour"), F.lit(1).alias("rows"),
                                                   worth.cast(_AMOUNT).alias("amount"))
    before = table.read(rows.sparkSession, ["day", "hour", "rows", "amount"], days)
    both = now.unionByName(before.withColumns({"rows": -F.col("rows"), "amount": -F.col("amount")}))
    _store(both.groupBy("day", "hour").agg(F.sum("rows").alias("rows"), F.sum("amount").cast(_AMOUNT).alias("amount")), table, number)
