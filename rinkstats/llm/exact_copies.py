"""Exact duplicates: group by a 128-bit content hash and compare bytes inside groups.

Everything runs as built-in Spark expressions. Grouping collapses the copies of
a text inside each task before anything is shuffled, so one text that fills a
third of the table costs one row per task.

Defined results: a NULL text counts as empty; a NULL id never wins over a known
one; rows that repeat an id are separate rows of their group, and each row
holding the kept id is marked kept (``drop_copies`` keeps one row all the same).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def _best(id_col: Column, keep: str) -> Column:
    """Ordering under which the row to keep is the greatest (or least)."""
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    known = id_col.isNotNull() if keep == "largest" else id_col.isNull()
    return F.struct(known, id_col)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Rows are grouped by the 128-bit hash and by the text itself, so two texts
    with one hash stay apart.
    """
    pick = {"largest": F.max, "smallest": F.min}[keep]
    body = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), content_hash(body).alias("hash"),
                       F.sha2(body, 256).alias("text_sha256"), body.alias("body"))
    groups = (rows.groupBy("hash", "text_sha256", "body")
              .agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).drop("body"))
    return (rows.drop("body").join(groups, ["hash", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """``docs`` with one whole row per distinct text, columns unchanged."""
    pick = {"largest": F.max_by, "smallest": F.min_by}[keep]
    body = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    others = [c for c in docs.columns if c != text_col]
    row = F.struct(docs[text_col].isNull().alias("_1"),
                   *(docs[c].alias(f"_{i}") for i, c in enumerate(others, 2)))
    kept = (docs.select(content_hash(body).alias("hash"), body.alias("body"),
                        _best(docs[id_col], keep).alias("rank"), row.alias("row"))
            .groupBy("hash", "body").agg(pick("row", "rank").alias("row")))
    restored = {text_col: F.when(~F.col("row._1"), F.col("body")).cast(docs.schema[text_col].dataType)}
    restored |= {c: F.col(f"row._{i}") for i, c in enumerate(others, 2)}
    return kept.select(*(restored[c].alias(c) for c in docs.columns))
