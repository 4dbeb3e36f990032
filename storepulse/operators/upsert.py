"""Which version of a key wins, writes by date partition, and row-level MERGE."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def winner(df: DataFrame, key: list[str], order: list[str], keep: str) -> DataFrame:
    """One row per key: the least (``keep='min'``) or greatest (``'max'``) ``order`` tuple."""
    order = [c for c in order if c not in key]
    payload = [c for c in df.columns if c not in key and c not in order]
    pick = F.min if keep == "min" else F.max
    best = pick(F.struct(*[F.col(c) for c in [*order, *payload]])).alias("_w")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_w.{c}").alias(c) for c in [*order, *payload]])


def write_partitions(df: DataFrame, partition: str, target: str) -> None:
    """Replace the partitions of ``target`` that ``df`` holds rows for.

    The rebalance hint lets adaptive execution group each partition's rows
    into few files while splitting a partition too large for one task, so
    file sizes stay bounded whatever a day's volume.
    """
    (df.hint("rebalance", partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(target))


def merge_upsert(load: DataFrame, table: str, key: list[str], order: list[str], keep: str = "min") -> None:
    """The same keyed upsert as a MERGE into a catalog table whose format
    supports row-level changes (Delta Lake, Apache Iceberg and the like).

    The load is first reduced to one row per key; a stored row is replaced
    only by a version that wins on ``order``, and new keys are inserted.  A
    key that changes partition is handled by the table format itself.
    """
    fresh = winner(load, key, order, keep).alias("s")
    t = table.split(".")[-1]
    on = None
    for k in key:
        cond = F.col(f"s.{k}") == F.col(f"{t}.{k}")
        on = cond if on is None else on & cond
    source = F.struct(*[F.col(f"s.{c}") for c in order])
    target = F.struct(*[F.col(f"{t}.{c}") for c in order])
    wins = source < target if keep == "min" else source > target
    (fresh.mergeInto(table, on)
     .whenMatched(wins).updateAll()
     .whenNotMatched().insertAll()
     .merge())
