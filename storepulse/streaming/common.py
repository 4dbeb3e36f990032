"""Stream sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..session import list_folder

#: Loads after which a job merges the parts of its stored tables.
COMPACT_AFTER = 50
#: What a job reports of a load.
REPORT = "job string, rows_read long, rows_valid long, keys_new long"


def file_stream(spark: SparkSession, source: str, schema: StructType, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A folder of landed Parquet files as a stream; new files are new input.

    ``glob`` limits the files read (for a folder shared by several
    tables) and ``max_files`` caps the files taken per micro-batch.  If
    ``glob`` is the name of a folder, as of a table written in several files,
    the files in it are read.
    """
    inside = list_folder(spark, f"{source}/{glob}") if glob else []
    if inside and inside != [glob]:
        source, glob = f"{source}/{glob}", None
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt evenly over all cores.

    A batch is otherwise read by as few tasks as it has files, and costly
    work on its rows, such as parsing, takes as long as the largest file.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def write_report(spark: SparkSession, path: str, job: str, rows_read: int = 0, rows_valid: int = 0, keys_new: int = 0) -> None:
    """Store counts of one load; done again, a load replaces its own report."""
    (spark.createDataFrame([(job, rows_read or 0, rows_valid or 0, keys_new or 0)], REPORT).coalesce(1)
     .write.mode("overwrite").parquet(path))


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """job, rows_read, rows_valid and keys_new of every report below ``path``."""
    return spark.read.schema(REPORT).option("recursiveFileLookup", "true").parquet(path)


def trigger_of(trigger: dict | None) -> dict:
    """The trigger to use: by default process what is available, then stop."""
    return trigger or {"availableNow": True}


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` or once trigger."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
