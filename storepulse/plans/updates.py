"""Live dashboard feed: the hourly figures that each load of the stored tables changes."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes as ch
from ..operators import orders as od
from ..operators.hourly import hourly_changes, hourly_table, update_hourly
from ..operators.keyed import KeyedTable
from ..session import fresh_dir, remove_folder
from ..sources.tables import read_change_entries
from .common import startups
from .loads import ORDER_STORED, dau_load, dau_table, order_table, staged_by_day

#: Loads after which the parts of the device and order tables are merged.
MERGE_AFTER = 8


def load_by_day(rows: DataFrame, arrival: str, table: KeyedTable, shape: Callable[[DataFrame], DataFrame], figures: str,
                *columns: str) -> DataFrame:
    """Load ``rows`` into ``table`` one arrival day after the other.

    The hourly figures at ``figures`` follow (``columns``: day, hour and, if
    summed, amount).  Returns what each of these loads changed, with its
    ``load_date``."""
    spark, hourly, dates = rows.sparkSession, hourly_table(figures), []
    rows, stage = staged_by_day(rows, arrival, "dated-rows")
    for day in sorted(r[0] for r in rows.select("arrived").distinct().collect()):
        def follow(changed: DataFrame, number: int) -> None:
            update_hourly(changed, number, hourly, *columns)
            dates.append((number, day))

        table.load(shape(rows.where(F.col("arrived") == F.lit(day))), follow)
        table.compact(spark, MERGE_AFTER)
    remove_folder(spark, stage)
    loads = spark.createDataFrame(dates, "load long, load_date date")
    return hourly_changes(spark, figures).join(F.broadcast(loads), "load")


def dashboard_updates(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Load devices and orders day by day of arrival into the tables in
    ``folder``; per load the hourly figures that changed, from what to what."""
    folder = folder or fresh_dir(spark, "dashboard")
    rows = ch.order_insert_rows(read_change_entries(spark, base_dir), "executed_at", dedup=False)
    ready = od.load_ready(od.check_orders(od.order_fields(rows)), "executed_at")
    # the two tables do not depend on each other
    with ThreadPoolExecutor(2) as pool:
        devices = pool.submit(load_by_day, startups(spark, base_dir).drop("topic", "value"), "timestamp",
                              dau_table(f"{folder}/dau"), dau_load, f"{folder}/dau-hours", "log_date", "log_hour")
        orders = pool.submit(load_by_day, ready, "executed_at", order_table(f"{folder}/orders"),
                             lambda df: df.select(*ORDER_STORED), f"{folder}/order-hours", "create_date", "create_hour", "total_amount")

    def changes(found: DataFrame, metric: str, old: str, new: str) -> DataFrame:
        value = lambda c: F.col(c).cast("decimal(28,2)")
        return found.where(F.col(old) != F.col(new)).select(
            "load_date", F.lit(metric).alias("metric"), "day", "hour", value(old).alias("old_value"), value(new).alias("new_value"))

    return changes(devices.result(), "dau", "old_rows", "rows").unionByName(
        changes(orders.result(), "order_amount", "old_amount", "amount"))
