"""Shared inputs of the query plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import startups as su
from ..operators.orders import ORDER_TABLE_COLUMNS, orders_from_changes
from ..sources.tables import read_change_entries, read_startup_messages
from .loads import order_table, read_dau_table


def startups(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Valid startups of the startup topic, with log_date and log_hour."""
    return su.valid_startups(read_startup_messages(spark, base_dir), zone)


def dau(spark: SparkSession, base_dir: str, zone: str = "UTC", table: str | None = None) -> DataFrame:
    """The DAU table: read from ``table`` (a folder partitioned by log_date)
    when given, else computed from the whole startup history."""
    if table is not None:
        return read_dau_table(spark, table)
    return su.dau_rows(startups(spark, base_dir, zone))


def orders(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
           table: str | None = None) -> DataFrame:
    """The order table (``id`` always included): read from ``table`` (a
    folder partitioned by create_date) when given, else computed from the
    whole change log."""
    if columns is not None and "id" not in columns:
        columns = ["id", *columns]
    if table is not None:
        return order_table(table).read(spark, columns or ORDER_TABLE_COLUMNS)
    return orders_from_changes(read_change_entries(spark, base_dir), columns)


def as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def latest(df: DataFrame, column: str) -> dt.date:
    """The latest value of a date column: the default report date.

    The dashboards report on the most recent day that has data; a caller
    passes an explicit date to report on any other day.
    """
    value = df.agg(F.max(column)).first()[0]
    if value is None:
        raise ValueError(f"no data to pick a default {column} from")
    return value


def report_date(date: str | dt.date | None, df: DataFrame, column: str) -> dt.date:
    """The requested date: an ISO date, 'today' (the current UTC date, as a
    live dashboard asks), or the latest date in ``df`` when none is given."""
    if date == "today":
        return dt.datetime.now(dt.timezone.utc).date()
    return as_date(date) if date is not None else latest(df, column)
