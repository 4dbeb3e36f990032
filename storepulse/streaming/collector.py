"""Streaming collector job: stamp, archive and route app logs.

Each micro-batch of requests is read and parsed once.  Requests that an earlier
batch, or this one, already brought (replayed captures are exact copies) are
dropped by their ``seq``, however late they arrive.  Three outputs take the
rest: the archive (JSON text lines, one folder per receive date), the topics
(startup and event, keyed by seq) and the quarantine of requests that cannot
be routed.

Every batch writes folders of its own.  The sequence numbers are stored last:
a batch that was stopped before that is done again into the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import collector as co
from ..operators.seen import seen_load, seen_table
from ..session import make_folder
from ..sources.tables import LOG_REQUESTS
from ..sources.topics import write_topic
from .common import COMPACT_AFTER, file_stream, trigger_of


def start_collector(spark: SparkSession, source: str, archive: str, topics: str, quarantine: str,
                    checkpoint: str, trigger: dict | None = None, glob: str | None = None,
                    max_files: int | None = None, topic_format: str = "files",
                    topic_options: dict | None = None) -> list[StreamingQuery]:
    """Start the collector; returns its one query, as a list like other jobs."""
    for folder in (archive, quarantine, *([topics] if topic_format == "files" else [])):
        make_folder(spark, folder)
    seen = seen_table(f"{archive}/_seen")

    def take(batch: DataFrame, batch_id: int) -> None:
        requests = batch.select("seq", "received_at", "remote_addr", "body").persist()

        def publish(new: DataFrame, number: int) -> None:
            logs = co.collect(requests.join(new.select("seq"), "seq", "left_semi").dropDuplicates(["seq"])).select(
                "seq", "received_at", "remote_addr", "stamped", "topic", "reason", "log_date").persist()
            try:
                (logs.where(F.col("stamped").isNotNull()).select(F.col("stamped").alias("value"), "log_date")
                 .write.mode("overwrite").partitionBy("log_date").text(f"{archive}/load={number}"))
                write_topic(logs.where(F.col("topic").isNotNull()).select(
                    "topic", F.col("seq").alias("key"), F.col("stamped").alias("value")), topics, topic_format, topic_options, number)
                (logs.where(F.col("reason").isNotNull())
                 .select("seq", "reason", "received_at", "remote_addr", "log_date", "stamped")
                 .write.mode("overwrite").parquet(f"{quarantine}/load={number}"))
            finally:
                logs.unpersist()

        try:
            seen.load(seen_load(requests), publish)
            seen.compact(batch.sparkSession, COMPACT_AFTER)
        finally:
            requests.unpersist()

    return [file_stream(spark, source, LOG_REQUESTS, glob, max_files).writeStream
            .option("checkpointLocation", f"{checkpoint}/collector").trigger(**trigger_of(trigger)).foreachBatch(take).start()]
