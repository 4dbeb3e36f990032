"""Streaming change capture: publish new-order inserts as JSON messages.

Change entries are read with their declared nested schema, redelivered
entries are dropped by ``seq``, however late either copy arrives, and each row inserted into ``order_info`` becomes one JSON object of
string members (the non-null after-image columns), published to the order
topic keyed ``seq:row_pos``.  Each batch has a folder of its own in the topic and
stores the numbers of its entries last, so a restart publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import changes as ch
from ..operators.seen import seen_load, seen_table
from ..session import make_folder
from ..sources.tables import CHANGE_ENTRIES
from ..sources.topics import write_topic
from .common import COMPACT_AFTER, file_stream, trigger_of

ORDER_TOPIC = "order_info"


def order_messages(entries: DataFrame, topic: str = ORDER_TOPIC) -> DataFrame:
    """(topic, key, value, seq, row_pos, order_id) for each row of order inserts."""
    rows = ch.flatten_rows(entries)
    json, _ = ch.image_json(F.col("after"))
    return rows.select(F.lit(topic).alias("topic"),
                       F.concat_ws(":", F.col("seq").cast("string"), F.col("row_pos").cast("string")).alias("key"),
                       json.alias("value"), "seq", "row_pos",
                       ch.image_value(F.col("after"), "id").alias("order_id"))


def start_cdc_extract(spark: SparkSession, source: str, topics: str, checkpoint: str,
                      topic: str = ORDER_TOPIC, trigger: dict | None = None, glob: str | None = None,
                      max_files: int | None = None, topic_format: str = "files",
                      topic_options: dict | None = None) -> StreamingQuery:
    """Start publishing order inserts from a folder of landed change entries."""
    files = topic_format == "files"
    if files:
        make_folder(spark, topics)
    seen = seen_table(f"{topics}/_seen" if files else f"{checkpoint}/seen")

    def publish(batch: DataFrame, batch_id: int) -> None:
        entries = ch.table_changes(batch).select("seq", F.transform("rows", lambda r: F.struct(r["after"].alias("after"))).alias("rows"))
        entries = entries.persist()
        try:
            seen.load(seen_load(entries), lambda new, number: write_topic(
                order_messages(entries.join(new.select("seq"), "seq", "left_semi").dropDuplicates(["seq"]), topic)
                .select("topic", "key", "value"), topics, topic_format, topic_options, number))
            seen.compact(batch.sparkSession, COMPACT_AFTER)
        finally:
            entries.unpersist()

    return (file_stream(spark, source, CHANGE_ENTRIES, glob, max_files).writeStream
            .option("checkpointLocation", f"{checkpoint}/topic").trigger(**trigger_of(trigger)).foreachBatch(publish).start())
