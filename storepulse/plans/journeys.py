"""What devices do in the app: moves between pages, and visits that follow an app start.

Both read the collector's raw requests.  Each log is parsed where it is read
and only the few fields a report needs are shuffled; replayed captures (same
``seq``) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import integer_member, string_member
from ..functions.time import interval_start
from ..operators import collector as co
from ..sources.tables import read_log_requests

#: Length of the stretches in which a device's logs are put in order.
STRETCH_SECONDS = 3600


def typed_logs(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Logs that have a type, with their ``topic`` (startup or event)."""
    requests = read_log_requests(spark, base_dir).select("seq", "body", *columns)
    return co.route_logs(co.extract_logs(requests)).where(F.col("topic").isNotNull())


def page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves from each app page to the next, with the devices that made them
    and their share of all moves that leave the page."""
    log = F.col("_log")
    mid = string_member(log, "mid")
    moves = (typed_logs(spark, base_dir).where(F.col("topic") == co.EVENT)
             .select("seq", integer_member(log, "pgid").alias("pgid"), integer_member(log, "npgid").alias("npgid"),
                     F.when(mid != "", mid).alias("mid"))
             .where("pgid is not null and npgid is not null").dropDuplicates(["seq"]))
    # Counting per device first keeps a much-used pair of pages out of a single task.
    flow = (moves.groupBy("pgid", "npgid", "mid").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("pgid", "npgid").agg(F.sum("n").alias("moves"), F.count("mid").alias("devices")))
    leaving = F.sum("moves").over(Window.partitionBy("pgid"))
    return flow.select("pgid", "npgid", "moves", "devices", (F.col("moves") / leaving).alias("share"))


def launch_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per app start what its device did until the next start: events, distinct
    items touched, and the time of the last event.

    An event belongs to the latest start before it, by receive time and then
    ``seq``, however long ago.  A device that sends much of the traffic would
    make one huge window, so logs are ordered within an hour only; the last
    start of earlier hours is carried over from one small row per device and hour.
    """
    log = F.col("_log")
    fields = F.struct("received_at", string_member(log, "mid").alias("mid"), (F.col("topic") == co.STARTUP).alias("is_start"),
                      integer_member(log, "itemid").alias("item"))
    # The fields travel as one value, so both uses of the logs share a single parse and shuffle.
    logs = (typed_logs(spark, base_dir, "received_at").select("seq", fields.alias("log")).where("log.mid <> ''")
            .groupBy("seq").agg(F.first("log").alias("log")).select("seq", "log.*")
            .withColumn("stretch", interval_start(F.col("received_at"), STRETCH_SECONDS)))
    start = F.when(F.col("is_start"), F.struct("received_at", "seq"))
    so_far = Window.partitionBy("mid", "stretch").orderBy("received_at", "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    item = F.when(~F.col("is_start"), F.col("item"))
    activity = (logs.withColumn("start", F.max(start).over(so_far))
                .groupBy("mid", "stretch", "start", item.alias("item"))
                .agg(F.count_if(~F.col("is_start")).alias("events"), F.max("received_at").alias("last_at")))
    earlier = Window.partitionBy("mid").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (logs.groupBy("mid", "stretch").agg(F.max(start).alias("last_start"))
               .select("mid", "stretch", F.max("last_start").over(earlier).alias("carried")))
    # one row per device and hour is still too much to broadcast, however well it compresses
    placed = (activity.join(carried.hint("merge"), ["mid", "stretch"])
              .withColumn("start", F.coalesce("start", "carried")).where("start is not null"))
    return (placed.groupBy("mid", "start", "item").agg(F.sum("events").alias("events"), F.max("last_at").alias("last_at"))
            .groupBy("mid", "start").agg(F.sum("events").alias("events"), F.count("item").alias("items"),
                                         F.max("last_at").alias("last_at"))
            .select("start.seq", "mid", F.col("start.received_at").alias("started_at"), "events", "items", "last_at"))
