"""Session helpers: shared work folder and table paths."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged writes, tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``; nothing machine-local is
    ever used, so a lost executor cannot take staged data with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` unless it exists."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def table_path(base_dir: str, name: str) -> str:
    """Path of one input table inside a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python functions import it.

    Not needed where every machine has it installed.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    name = os.path.basename(os.path.dirname(os.path.abspath(__file__)))
    context = spark.sparkContext
    if not any(f.endswith(f"/{name}.zip") for f in context.listFiles):
        folder = os.path.realpath(tempfile.mkdtemp(prefix="package-"))
        context.addPyFile(shutil.make_archive(os.path.join(folder, name), "zip", root, name))
