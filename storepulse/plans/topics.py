"""Topic round trip: publish the startup topic's messages and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import read_startup_messages
from ..sources.topics import read_topic, write_topic

DEFAULT_TOPIC = "app_startup"


def topic_roundtrip(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC,
                    location: str | None = None, fmt: str = "files", options: dict | None = None) -> DataFrame:
    """Write every non-null message value, unkeyed, to ``topic`` and read the
    topic back from its earliest position; values are never parsed."""
    location = location or fresh_dir(spark, "topic")
    values = (read_startup_messages(spark, base_dir).where(F.col("value").isNotNull())
              .select(F.lit(topic).alias("topic"), "value"))
    write_topic(values, location, fmt, options)
    return read_topic(spark, location, topic, fmt, options).select("topic", "value")
