"""Stored tables with one row per key that take small loads at the cost of the load.

A load writes only its own rows, as a new part beside the earlier ones.
Readers merge the parts: of the rows with one key, the version that wins
counts.  So a load can be applied again without harm.  From time to time
``compact`` merges the parts of each day that got loads into one; such days are
then read without any merging.

    <table>/stored_part=000000000007-load/<day column>=2026-03-01/...     one load
    <table>/stored_part=000000000007-merged/<day column>=...              days merged up to load 7
    <table>/stored_part=000000000003-whole/<day column>=...               a rebuilt table

A part counts once Spark has marked it as complete.  A table has one writer at
a time.  A folder that holds days but no parts, such as a single part, reads as a
whole table.

Where a key can change its day (an order that gets a new date), the table keeps
an index from key to day, dealt into buckets by the key's hash.  A load reads
the buckets of its own keys, drops what is older than the stored version, and
marks the key as gone on the day it leaves.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from ..session import list_folder, remove_folder
from .upsert import winner

_PART = re.compile(r"stored_part=(\d+)-(load|merged|whole)$")
#: Parts that this process wrote, and by table those of them that no new reader needs.
_own_parts: set[str] = set()
_replaced_parts: dict[str, list[str]] = {}


@dataclass(frozen=True)
class KeyedTable:
    """A stored table: where it lies, its columns (without ``gone``), the key,
    the column it is partitioned by, and which version of a key wins.

    ``held`` names the columns that a load needs to know of the stored row to
    keep figures up to date.  ``buckets`` above 0 says that keys can change
    their day; their index has so many buckets.
    """
    path: str
    schema: StructType
    key: tuple[str, ...]
    day: str
    version: tuple[str, ...]
    keep: str = "min"
    held: tuple[str, ...] = ()
    buckets: int = 0

    @property
    def index(self) -> KeyedTable:
        fields = [*self.key, *self.version, self.day, *self.held]
        kept = StructType([*[self.schema[f] for f in dict.fromkeys(fields)], StructField("gone", BooleanType()),
                           StructField("bucket", IntegerType())])
        return KeyedTable(f"{self.path}/_index", kept, self.key, "bucket", self.version, self.keep)

    def _live(self, spark: SparkSession, before: int | None = None) -> tuple[int, list[tuple[str, str, str, int]]]:
        """The last complete number, and (day folder, kind, part, day folders in
        that part) of all that a reader needs."""
        found = list_folder(spark, self.path)
        plain = [d for d in found if d.startswith(f"{self.day}=")]
        last, live = 0, [(d, "whole", ".", len(plain)) for d in plain]
        for part in sorted(filter(_PART.match, found)):
            number, kind = int(_PART.match(part)[1]), _PART.match(part)[2]
            inside = list_folder(spark, f"{self.path}/{part}")
            if "_SUCCESS" not in inside or (before is not None and number >= before):
                continue
            last, days = number, [d for d in inside if "=" in d]
            if kind == "whole":
                live = []
            elif kind == "merged":
                live = [x for x in live if x[0] not in days]
            live += [(d, kind, part, len(days)) for d in days]
        return last, live

    def last_load(self, spark: SparkSession) -> int:
        """The number of the last load; 0 before the first."""
        return self._live(spark)[0]

    def read(self, spark: SparkSession, columns: list[str] | None = None, days: list | None = None,
             before: int | None = None, gone: bool = False) -> DataFrame:
        """One row per key, of ``days`` only when given; before the first load there are none.

        ``before`` leaves out the loads from that number on; with ``gone`` the
        marks of keys that left a day are returned too, in a column of that name."""
        columns = list(columns or self.schema.names)
        live = self._live(spark, before)[1]
        if days is not None:
            wanted = {f"{self.day}={d}" for d in days}
            live = [x for x in live if x[0] in wanted]
        count = {}
        for day, *_ in live:
            count[day] = count.get(day, 0) + 1
        settled = [x for x in live if count[x[0]] == 1 and x[1] != "load"]
        needed = list(dict.fromkeys([self.day, *self.key, *self.version, *columns, "gone"]))
        schema = self.schema if "gone" in self.schema.names else StructType([*self.schema.fields, StructField("gone", BooleanType())])

        def rows(chosen: list[tuple[str, str, str, int]]) -> DataFrame:
            return self._files(spark, chosen, schema).select(*needed)

        merged = winner(rows([x for x in live if x not in settled]), [self.day, *self.key], list(self.version), self.keep)
        found = rows(settled).unionByName(merged) if settled else merged
        return found.select(*columns, *(["gone"] if gone and "gone" not in columns else [])) if gone \
            else found.where("not coalesce(gone, false)").select(*columns)

    def read_loads(self, spark: SparkSession) -> DataFrame:
        """The rows of all loads that are not merged yet, as they were written."""
        return self._files(spark, [x for x in self._live(spark)[1] if x[1] == "load"], self.schema).select(*self.schema.names)

    def _files(self, spark: SparkSession, chosen: list[tuple[str, str, str, int]], schema: StructType) -> DataFrame:
        """The rows stored in the chosen day folders; a part that is wanted whole is named as one path."""
        days = {}
        for day, _, part, total in chosen:
            days.setdefault((part, total), []).append(day)
        paths = [path for (part, total), found in days.items() for path in (
            [f"{self.path}/{part}"] if len(found) == total else [f"{self.path}/{part}/{day}" for day in found])]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths)

    def write_part(self, rows: DataFrame, number: int, kind: str = "load") -> None:
        """Write ``rows`` (columns as stored) as one part: a ``load``, or rows that replace whole days or the whole table."""
        part = f"{self.path}/stored_part={number:012d}-{kind}"
        # few files for a small load, bounded ones for a large day; an unfinished attempt at this load is replaced
        rows.hint("rebalance", self.day).write.mode("overwrite").partitionBy(self.day).parquet(part)
        _own_parts.add(part)

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int"))

    def load(self, rows: DataFrame, on_change: Callable[[DataFrame, int], None] | None = None) -> None:
        """Add ``rows`` to the table.

        ``on_change`` gets the rows that are new or replace an older version,
        with the stored row's version, day and ``held`` columns in the struct
        ``old`` (null for a new key), and the number of the load.  It is called
        before the load counts as done: after a stop in between, the same call
        comes again with the same number.  A table whose keys keep their day
        looks at no stored rows unless there is an ``on_change``.
        """
        spark = rows.sparkSession
        marks = F.coalesce("gone", F.lit(False)) if "gone" in rows.columns else F.lit(False)
        fresh = winner(rows.select(*self.schema.names, marks.alias("gone")), list(self._unique), list(self.version), self.keep)
        if not self.buckets and not on_change:
            self.write_part(fresh, self._live(spark)[0] + 1)
            return
        keeper = self.index if self.buckets else self
        number = keeper._live(spark)[0] + 1
        fresh = (self._bucketed(fresh) if self.buckets else fresh).persist()
        changed = None
        try:
            touched = fresh.agg(F.collect_set(keeper.day)).first()[0]
            known = list(dict.fromkeys([*self.version, self.day, *self.held, "gone"]))
            stored = keeper.read(spark, [*self._unique, *[c for c in known if c not in self._unique]], touched, gone=True)
            # stored rows grow with the table, so they are never gathered for a broadcast
            stored = stored.select(*self._unique, F.struct(*known).alias("old")).hint("merge")
            newer = F.struct(*self.version) < F.struct(*[F.col(f"old.{c}") for c in self.version]) if self.keep == "min" \
                else F.struct(*self.version) > F.struct(*[F.col(f"old.{c}") for c in self.version])
            changed = fresh.join(stored, list(self._unique), "left").where(F.col("old").isNull() | newer).persist()
            written = changed.select(*self.schema.names, "gone")
            if self.buckets:
                left = changed.where(F.col(f"old.{self.day}") != F.col(self.day)).select(
                    *[F.col(c) if c in (*self.key, *self.version) else F.col("old")[c].alias(c) if c == self.day
                      else F.lit(None).cast(self.schema[c].dataType).alias(c) for c in self.schema.names], F.lit(True).alias("gone"))
                self.write_part(written.unionByName(left), number)
            if on_change:
                on_change(changed, number)
            # the part that tells which versions are stored comes last: it completes the load
            keeper.write_part(changed.select(*keeper.schema.names) if self.buckets else written, number)
        finally:
            for held in filter(None, (changed, fresh)):
                held.unpersist()

    @property
    def _unique(self) -> tuple[str, ...]:
        """What tells rows apart: the key, within its day unless it can change it."""
        return self.key if self.buckets else tuple(dict.fromkeys((self.day, *self.key)))

    def rebuild(self, rows: DataFrame) -> None:
        """Replace the whole table with ``rows``, one for each key."""
        number = (self.index if self.buckets else self)._live(rows.sparkSession)[0] + 1
        self.write_part(rows.select(*self.schema.names, F.lit(False).alias("gone")), number, "whole")
        if self.buckets:
            stored = self.read(rows.sparkSession, gone=True)
            self.index.write_part(self._bucketed(stored).select(*self.index.schema.names), number, "whole")

    def compact(self, spark: SparkSession, after: int = 1) -> None:
        """Merge the parts of each day that got loads, once there are ``after`` loads to merge.

        Parts that this process wrote and that were replaced before the
        previous call are removed; readers that are at work still have theirs.
        """
        last, live = self._live(spark)
        open_days = {day for day, kind, *_ in live if kind == "load"}
        if len({part for _, kind, part, _ in live if kind == "load"}) >= after and open_days:
            merged = self.read(spark, days=[d.split("=", 1)[1] for d in open_days], gone=True)
            self.write_part(merged, last, "merged")
            needed = {part for _, _, part, _ in self._live(spark)[1]}
            for part in _replaced_parts.pop(self.path, []):
                remove_folder(spark, part)
            mine = [p for p in _own_parts if p.startswith(f"{self.path}/stored_part=") and p.rsplit("/", 1)[1] not in needed]
            _own_parts.difference_update(mine)
            _replaced_parts[self.path] = mine
        if self.buckets:
            self.index.compact(spark, after)
