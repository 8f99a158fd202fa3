"""Orderings over whole tables: global positions, top-k and top-k per group.

A ``row_number()`` window without a partition moves every row into one task.
:func:`global_position` avoids that: the table is range-partitioned and sorted
by the full ordering, each sorted partition is counted, and a row's position
is the count of all earlier partitions plus its index inside its own. The
sorted data is checkpointed to the shared checkpoint folder first, so the
counts and the numbering see exactly the same partitions even if a task is
retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkstats.session import checkpoint_root

_PART = "_rk_part"
_MONO = "_rk_mono"


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based place of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for positions
    to be reproducible. The number of sorted partitions, not the data, goes
    through the driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (df.orderBy(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_MONO, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = sorted((r[0], r[1]) for r in tagged.groupBy(_PART).count().collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{_PART} int, _rk_offset long")
    numbered = tagged.join(F.broadcast(offset_df), _PART, "left")
    index = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (numbered.withColumn(name, (F.col("_rk_offset") + index).cast("bigint"))
            .drop(_PART, _MONO, "_rk_offset"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    Spark plans the sort-and-limit as a per-task top-k followed by a merge of
    at most ``k`` rows per task; only those ``k`` rows are then numbered.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ``rank`` 1..k.

    The row-number filter is planned with a group limit applied before the
    shuffle, so a group holding a large share of the rows still sends at most
    ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .where(F.col(rank) <= k))


def ties_at_top(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals the largest of its group, ties kept."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn("_rk_rank", F.rank().over(w)).where(F.col("_rk_rank") == 1).drop("_rk_rank")
