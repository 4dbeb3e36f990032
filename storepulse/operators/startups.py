"""Startup logs: parse, validate, and reduce to daily active devices.

A *valid startup* is a startup-topic message whose value is a JSON object
with a non-empty string ``mid`` and an integral ``ts`` (a JSON number or a
string of digits, epoch milliseconds).  The DAU table holds, per
``(log_date, mid)``, the valid startup with the least ``ts``; ties go to
the least ``(partition, offset)``, the message's position in the topic.

Picking the earliest row is a grouped ``min`` over a struct whose leading
fields are the ordering keys.  Spark plans it as a partial aggregate before
the shuffle and a final one after it, so a device that sends a large share
of all messages is reduced on the map side instead of landing whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import epoch_millis_value, is_json_object, members, string_value, with_once, with_parsed
from ..functions.time import FIRST_MILLIS, LAST_MILLIS, epoch_millis_date, epoch_millis_hour, interval_start
from ..sources.tables import STARTUP_TEXT_FIELDS

# Columns of the DAU table, in stored order.
DAU_COLUMNS = [*STARTUP_TEXT_FIELDS, "log_date", "log_hour", "ts"]

# Reasons a startup message is rejected.
BAD_JSON, NO_MID, BAD_TS = "bad_json", "no_mid", "bad_ts"


def parse_startups(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the typed startup members and a reject ``reason`` to each message.

    ``reason`` is 'bad_json' (not a JSON object), 'no_mid' (mid missing,
    null, not a string or empty), 'bad_ts' (ts not an integral number or a
    digit string, or outside the years 1 to 9999) or null.  Text members keep their JSON string value
    verbatim and are null when missing; for rejected rows all are null.
    """
    df = with_parsed(messages, value_col, "_v")
    df = with_once(df, _m=members(F.col("_v"), [*STARTUP_TEXT_FIELDS, "ts"]))
    # what decides about the whole message is used by every column
    df = with_once(df, _obj=is_json_object(F.col(value_col), F.col("_v")), _mid=string_value(F.col("_m.mid")),
                   _ts=epoch_millis_value(F.col("_m.ts")))
    mid, given = F.col("_mid"), F.col("_ts")
    ts = F.when(given.between(FIRST_MILLIS, LAST_MILLIS), given)
    reason = (F.when(~F.col("_obj"), F.lit(BAD_JSON))
               .when(mid.isNull() | (mid == ""), F.lit(NO_MID))
               .when(ts.isNull(), F.lit(BAD_TS)))
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    for name in STARTUP_TEXT_FIELDS:
        df = df.withColumn(name, F.when(ok, mid if name == "mid" else string_value(F.col(f"_m.{name}"))))
    df = df.withColumn("ts", F.when(ok, ts))
    return df.drop("_v", "_m", "_obj", "_mid", "_ts")


def valid_startups(messages: DataFrame, zone: str = "UTC", value_col: str = "value") -> DataFrame:
    """Valid startups only, with ``log_date`` and two-digit ``log_hour`` of ``ts`` in ``zone``."""
    parsed = parse_startups(messages, value_col).where(F.col("reason").isNull()).drop("reason")
    return (parsed.withColumn("log_date", epoch_millis_date(F.col("ts"), zone))
                  .withColumn("log_hour", epoch_millis_hour(F.col("ts"), zone)))


def with_micro_batch(df: DataFrame, seconds: int = 5, time_col: str = "timestamp") -> DataFrame:
    """Tag each message with the start of its epoch-aligned arrival interval."""
    return df.withColumn("batch_start", interval_start(F.col(time_col), seconds))


def earliest(keys: list[str], order: list[str], payload: list[str]) -> tuple[Column, list[Column]]:
    """A ``min(struct(order..., payload...))`` aggregate and the columns that
    unpack it; the leading ``order`` fields decide which row wins."""
    fields = [f for f in dict.fromkeys([*order, *payload]) if f not in keys]
    agg = F.min(F.struct(*[F.col(f) for f in fields])).alias("_first")
    unpack = [F.col(f"_first.{f}").alias(f) for f in fields]
    return agg, unpack


def first_start_per_key(valid: DataFrame, keys: list[str], payload: list[str],
                        order: tuple[str, ...] = ("ts", "partition", "offset")) -> DataFrame:
    """One row per ``keys``: the startup with the least ``order`` tuple."""
    agg, unpack = earliest(keys, list(order), payload)
    return valid.groupBy(*keys).agg(agg).select(*[F.col(k) for k in keys], *unpack)


def dau_rows(valid: DataFrame) -> DataFrame:
    """The DAU table: per (log_date, mid) the earliest valid startup."""
    first = first_start_per_key(valid, ["log_date", "mid"], DAU_COLUMNS)
    return first.select(*DAU_COLUMNS)


def first_batch_per_key(valid_batched: DataFrame) -> DataFrame:
    """(log_date, mid, first_batch): the earliest micro-batch holding each key.

    This is the seen set as it stands after every batch: a key is seen
    before a batch exactly when its first batch is earlier.
    """
    return (valid_batched.groupBy("log_date", "mid")
            .agg(F.min("batch_start").alias("first_batch")))


def unseen_startups(valid_batched: DataFrame) -> DataFrame:
    """Startups whose (log_date, mid) was not seen in an earlier micro-batch.

    Equivalent to anti-joining each batch against the seen set built from
    all earlier batches; expressed as a join with each key's first batch
    so the whole history is one shuffle, with adaptive skew-join splitting
    for hot devices.
    """
    firsts = first_batch_per_key(valid_batched)
    return (valid_batched.join(firsts, ["log_date", "mid"])
            .where(F.col("batch_start") == F.col("first_batch"))
            .drop("first_batch"))


def seen_keys(dau: DataFrame, days: list | None = None) -> DataFrame:
    """The seen set of the DAU table: (log_date, mid), optionally for some days."""
    keys = dau.select("log_date", "mid")
    if days is not None:
        keys = keys.where(F.col("log_date").isin(days))
    return keys


def drop_seen(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Startups whose (log_date, mid) is not in ``seen`` (an anti equi-join).

    The seen set grows with the number of active devices, so the join
    strategy is left to the optimizer: broadcast while small, shuffled
    otherwise.
    """
    return startups.join(seen, ["log_date", "mid"], "left_anti")


def device_summary(valid: DataFrame) -> DataFrame:
    """Per device: first ts, first and last active day and active-day count."""
    per_day = valid.groupBy("mid", "log_date").agg(F.min("ts").alias("day_ts"))
    return (per_day.groupBy("mid")
            .agg(F.min("day_ts").alias("first_ts"),
                 F.min("log_date").alias("first_date"),
                 F.max("log_date").alias("last_date"),
                 F.count(F.lit(1)).cast("int").alias("active_days")))
