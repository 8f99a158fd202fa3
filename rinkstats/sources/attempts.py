"""Folders that are written whole or count as not written.

A job that stops while it writes leaves a folder without Spark's ``_SUCCESS`` mark.
Each try therefore gets a folder of its own, and readers take a finished one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


MARK = "_SUCCESS"


def _located(spark: SparkSession, path: str):
    """A path and the file system that it belongs to."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """The paths matching ``pattern``, in order of their names."""
    path, files = _located(spark, pattern)
    return sorted(f.getPath().toString() for f in files.globStatus(path) or [])


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` that were written completely, in order of their names."""
    return [mark.removesuffix(f"/{MARK}") for mark in folders(spark, f"{pattern}/{MARK}")]


def new_attempt(folder: str) -> str:
    """A folder of its own for one try at writing ``folder``."""
    return f"{folder}/attempt-{uuid.uuid4().hex}"


def mark_finished(spark: SparkSession, attempt: str) -> None:
    """Mark an attempt that holds several tables as written completely."""
    path, files = _located(spark, f"{attempt}/{MARK}")
    files.create(path).close()


def committed(spark: SparkSession, folder: str) -> str | None:
    """The attempt under ``folder`` that was written completely, if any."""
    return next(iter(finished_folders(spark, f"{folder}/attempt-*")), None)


def write_once(rows: DataFrame, folder: str, partition: str | None = None) -> None:
    """Write ``rows`` unless an earlier run did. An attempt that was broken off stays unread."""
    if committed(rows.sparkSession, folder) is None:
        writer = rows.write.partitionBy(partition) if partition else rows.write
        writer.parquet(new_attempt(folder))
