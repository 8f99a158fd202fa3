"""Joining linked rows inside one task, and dealing large groups out to many."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the linked rows ``a`` and ``b``, and all that hang on them, one root each."""
    while len(a):
        left, right = root[a], root[b]
        lower = np.minimum(left, right)
        np.minimum.at(root, left, lower)
        np.minimum.at(root, right, lower)
        while (root != root[root]).any():
            root[:] = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


def deal_out(rows: DataFrame, keys: list[str], row_id: str, size: int) -> DataFrame:
    """``rows`` repeated so that grouping by ``keys``, ``low`` and ``high`` brings every two
    rows of a key together in groups of about ``2 * size`` at most.

    A key's rows are cut into blocks, and each pair of blocks is a group. Keys with
    a single row are left out; a row's ``block`` tells the two blocks apart.
    """
    blocks = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
              .select(*keys, F.ceil(F.col("_n") / size).cast("int").alias("_blocks")))
    return (rows.join(blocks, keys)
            .withColumn("block", F.pmod(F.xxhash64(row_id, *keys), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))
