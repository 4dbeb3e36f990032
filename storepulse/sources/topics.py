"""Message topics: publish and read ``(topic, key, value)`` records.

With ``fmt='kafka'`` the records go to a Kafka cluster through Spark's
Kafka connector (``options`` carry ``kafka.bootstrap.servers`` and the
like).  With ``fmt='files'`` a topic is a folder of Parquet files, one
sub-folder per topic, on shared storage: the same records, readable as a
batch or as a stream, for deployments without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..session import list_folder

RECORD = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("topic", StringType()),
])


def _records(df: DataFrame) -> DataFrame:
    key = F.col("key").cast("string") if "key" in df.columns else F.lit(None).cast("string")
    return df.select(key.alias("key"), F.col("value").cast("string"), F.col("topic").cast("string"))


def write_topic(df: DataFrame, location: str, fmt: str = "files", options: dict | None = None,
                load: int | None = None) -> None:
    """Publish records with columns ``topic``, ``value`` and optional ``key``.

    With ``load`` the records get a folder of that number in a folder topic,
    and take its place when the load is done again.  All writers of one folder
    topic number their loads, or none does."""
    records = _records(df)
    if fmt == "kafka":
        records.write.format("kafka").options(**(options or {})).save()
    elif load is None:
        records.write.mode("append").partitionBy("topic").parquet(location)
    else:
        records.write.mode("overwrite").partitionBy("topic").parquet(f"{location}/load={load}")


def read_topic(spark: SparkSession, location: str, topic: str, fmt: str = "files",
               options: dict | None = None) -> DataFrame:
    """Every record of one topic from its earliest position."""
    if fmt == "kafka":
        raw = (spark.read.format("kafka").options(**(options or {}))
               .option("subscribe", topic).option("startingOffsets", "earliest").load())
        return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic")
    return (spark.read.schema(RECORD).parquet(location)
            .where(F.col("topic") == topic).select("key", "value", "topic"))


def _start_at_end(spark: SparkSession, topic: DataFrame, checkpoint: str | None) -> None:
    """Give a new consumer the end of a folder topic as its saved position.

    A query that drops everything without reading it marks the files already
    there as done in the consumer's checkpoint.  A marker beside it tells that
    the position is saved, also when the topic was still empty."""
    if checkpoint is None:
        raise ValueError("name the consumer's checkpoint location to start a folder topic at its end")
    if "_SUCCESS" in list_folder(spark, f"{checkpoint}/started"):
        return
    (topic.where(F.lit(False)).writeStream.format("noop").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    spark.range(0).write.mode("overwrite").parquet(f"{checkpoint}/started")


def read_topic_stream(spark: SparkSession, location: str, topic: str, fmt: str = "files",
                      options: dict | None = None, max_files: int | None = None,
                      starting: str = "earliest", checkpoint: str | None = None) -> DataFrame:
    """One topic as a stream of key, value, topic and each record's position
    (``partition``, ``offset``) and append time (``timestamp``).

    In a folder topic the file stands for the partition, the row in it for the
    offset, and the file's time for the append time.  A new consumer starts at
    ``starting`` ('earliest' or 'latest'); afterwards its checkpoint decides.
    To start a folder topic at 'latest', ``checkpoint`` must name the checkpoint
    location of the query that will read the stream."""
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").options(**(options or {}))
               .option("subscribe", topic).option("startingOffsets", starting).load())
        return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                          "partition", "offset", "timestamp")
    reader = spark.readStream.schema(RECORD)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if starting == "latest":
        _start_at_end(spark, spark.readStream.schema(RECORD).parquet(location), checkpoint)
    return reader.parquet(location).where(F.col("topic") == topic).select(
        "key", "value", "topic", F.hash("_metadata.file_name").alias("partition"),
        F.col("_metadata.row_index").alias("offset"), F.col("_metadata.file_modification_time").alias("timestamp"))
