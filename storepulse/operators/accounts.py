"""How many accounts a device used within the minutes before each of its logs.

An account counts at a device from each use until the given minutes later.
Uses that follow each other within that time join to one span, so the accounts
seen at a moment are the spans opened by then less those closed: two running
steps over sorted rows, however many logs a device sends at once.

Time is cut into stretches, at least as long as the minutes looked back.  A log
then needs only its own stretch and the one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import string_member
from .collector import extract_logs

#: Seconds.  Each stretch is a folder of the stored uses: few for a long history, and little to read for a new log.
SHORTEST_STRETCH = 6 * 3600


def stretch_of(micros: Column, minutes: int) -> Column:
    """The number of the stretch that holds a moment, given in microseconds since 1970."""
    return F.floor(micros / F.lit(max(SHORTEST_STRETCH, 60 * minutes) * 1_000_000)).cast("long")


def account_uses(requests: DataFrame, minutes: int) -> DataFrame:
    """seq, mid, uid, used_at (the receive time) and stretch of every app log that names a device and an account."""
    logs = extract_logs(requests.select("seq", "received_at", "body"))
    named = logs.where("is_json").select("seq", string_member(F.col("_log"), "mid").alias("mid"),
                                         string_member(F.col("_log"), "uid").alias("uid"), F.col("received_at").alias("used_at"))
    return named.where("mid != '' AND uid != ''").withColumn("stretch", stretch_of(F.unix_micros("used_at"), minutes))


def accounts_seen(uses: DataFrame, accounts: int, minutes: int) -> DataFrame:
    """seq, mid, alerted_at, accounts_seen and stretch of each log at which its
    device had used at least ``accounts`` accounts in the ``minutes`` up to it.

    ``uses`` holds one row per seq.  Both ends of the time count, and so do
    other logs of the same instant.
    """
    back = 60_000_000 * minutes
    at = F.unix_micros("used_at")
    reached = F.array_distinct(F.array(F.col("stretch"), stretch_of(at + back, minutes)))
    marks = uses.select("mid", "uid", at.alias("at"), F.explode(reached).alias("stretch")).distinct()
    of_account = Window.partitionBy("mid", "stretch", "uid").orderBy("at")
    opens = F.coalesce(F.lag("at").over(of_account) < F.col("at") - back, F.lit(True)).cast("int")
    closes = F.coalesce(F.lead("at").over(of_account) > F.col("at") + back, F.lit(True)).cast("int")
    steps = (marks.select("mid", "stretch", "at", opens.alias("opens"), closes.alias("closes"))
             .select("mid", "stretch", F.inline(F.array(
                 F.struct(F.col("at"), F.col("opens").alias("step")),
                 F.struct((F.col("at") + back + 1).alias("at"), (-F.col("closes")).alias("step")))))
             .groupBy("mid", "stretch", "at").agg(F.sum("step").alias("step")))
    seen = steps.select("mid", "stretch", "at", F.sum("step").over(
        Window.partitionBy("mid", "stretch").orderBy("at")).alias("accounts_seen")).where(F.col("accounts_seen") >= accounts)
    return uses.withColumn("at", at).join(seen, ["mid", "stretch", "at"]).select(
        "seq", "mid", F.col("used_at").alias("alerted_at"), "accounts_seen", "stretch")
