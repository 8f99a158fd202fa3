"""Loading the published career table for serving."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkstats.schemas import CAREER
from rinkstats.sources.csv_dialect import read_career_csv

SNAPSHOT = T.StructType([*CAREER.fields, T.StructField("loaded_at", T.TimestampType())])


def snapshot_load(spark: SparkSession, path: str) -> DataFrame:
    """The published career table with ``loaded_at``, the time it was loaded.

    The snapshot is kept cached (memory, spilling to disk) for the explorer's
    repeated queries; load again after a publication and unpersist the old one.
    A publication that cannot be read, or has other columns, gives an empty table
    with the same columns and types, so the explorer still starts.
    """
    loaded_at = datetime.now(timezone.utc)
    try:
        career = read_career_csv(spark, path, required=True)
    except (AnalysisException, ValueError):
        return spark.createDataFrame([], SNAPSHOT)
    return career.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")).persist(StorageLevel.MEMORY_AND_DISK)
