"""Dashboard shapes: the 24-hour axis, hourly maps and day-over-day series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def hour_axis(spark: SparkSession) -> DataFrame:
    """The 24 hour labels '00' to '23'."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def on_axis(spark: SparkSession, series: DataFrame, hour_col: str, values: dict[str, str]) -> DataFrame:
    """Place a sparse hourly series on the full 24-hour axis, zero-filling
    missing hours; ``values`` maps output names to the series' columns."""
    axis = hour_axis(spark)
    joined = axis.join(series.withColumnRenamed(hour_col, "hour"), "hour", "left")
    return joined.select("hour", *[F.coalesce(F.col(src), F.lit(0)).alias(out) for out, src in values.items()])


def two_day_series(rows: DataFrame, day_col: str, hour_col: str, value: Column, date: dt.date,
                   zero) -> DataFrame:
    """Sum ``value`` per hour for ``date`` (today) and the calendar day before
    (yesterday) in one scan of both days."""
    yesterday = date - dt.timedelta(days=1)
    both = rows.where(F.col(day_col).isin(date, yesterday))
    today_v = F.sum(F.when(F.col(day_col) == F.lit(date), value))
    yday_v = F.sum(F.when(F.col(day_col) == F.lit(yesterday), value))
    return both.groupBy(F.col(hour_col).alias("hour")).agg(
        F.coalesce(today_v, F.lit(zero)).alias("today"), F.coalesce(yday_v, F.lit(zero)).alias("yesterday"))


def hours_map(series: DataFrame, hour_col: str, value_col: str) -> Column:
    """Aggregate: a map from hour to value over the series' rows."""
    return F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(hour_col), F.col(value_col)))))
