"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir, table_path

#: Upper-case and lower-case ASCII letters, for case folding that leaves other letters alone.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(sf_dir, name))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage: later steps that use the rows more than once
    neither recompute them nor depend on the executors that made them.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def number_rows(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``df``, staged, with a new column that numbers its rows, and the name of
    that column.  It tells rows apart whose ids are null or repeated."""
    name = free_name(df, "_row")
    return stage(df.withColumn(name, F.monotonically_increasing_id()), label), name


def dense_index(df: DataFrame, name: str, label: str) -> DataFrame:
    """``df``, staged, with a column ``name`` that numbers its rows from 0
    without gaps, in the order of its partitions.

    Only the row counts of the partitions meet in one place, never the rows.
    """
    rows = stage(df.withColumn("_row", F.monotonically_increasing_id()), label)
    # a monotonic id holds the partition above bit 33 and the row within it below
    part, within = F.shiftright("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(part.alias("_part")).count()
               .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    # one small row for each partition: broadcast, so that the rows themselves stay where they are
    return (rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + within).drop("_part", "_offset", "_row"))


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a split of the
    rows that does not change when rows are added.  Null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def ascii_lower(text: Column) -> Column:
    """A-Z to lower case; every other character stays."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of the column
    ``text`` (at least one row): bounds what a task works on at a time."""
    start, held = 0, 0
    for i, length in enumerate(pc.binary_length(batch.column(text)).to_pylist()):
        if i > start and held + (length or 0) > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += length or 0
    if start < batch.num_rows:
        yield batch.slice(start)
