"""Prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns (role and text). Conversations with the
same turns collapse into one weighted sequence first, so a conversation that was
copied a million times is worked on once. Sequences that no other one continues are
found by an anti-join. Every number of a node is then a sum or minimum over the
sequences through it, and no node gathers its members.

A turn is known by the SHA-256 of its role and text, and a node by the SHA-256 of the
turns up to it.

Defined results: turns are ordered by ``turn``, NULL first, then by role and text; a
NULL role or text counts as empty; repeated rows are turns of their own; rows without
a conversation id are left out; an empty table has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkstats.session import checkpoint_root

# Ids joined into one text before they are hashed in order.
IDS_TOGETHER = 10_000
NO_IDS = hashlib.sha256().hexdigest()


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Rows (``conv_id``, ``place`` from 1, ``turn`` digest, ``words``)."""
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    # The length of the role tells where the text begins.
    whole = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    words = F.size(F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != ""))
    return rows.select("conv_id", F.row_number().over(order).alias("place"),
                       F.unhex(F.sha2(whole, 256)).alias("turn"), words.cast("long").alias("words"))


def with_shared_openings(turns: DataFrame, family: int = 20, longest: int = 3) -> DataFrame:
    """Give every conversation the first turns of its family's first conversation.

    A family is ``family`` ids in a row. How many turns are taken, up to ``longest``,
    follows from the id's CRC-32; as many of the conversation's own are dropped.
    """
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)
    own = turns.where(F.col("place") > taken)
    opening = turns.where((F.col("conv_id") % family == 0) & (F.col("place") <= longest)).select(
        F.col("conv_id").alias("_first"), "place", "turn", "words")
    heads = (turns.where(F.col("place") == 1).select("conv_id", taken.alias("_taken"))
             .join(opening, (F.col("_first") == F.col("conv_id") - F.col("conv_id") % family)
                   & (F.col("place") <= F.col("_taken"))))
    root = turns.where(F.col("place") == 1).select("conv_id", F.lit(0).alias("place"),
                                                   F.lit(None).cast("binary").alias("turn"), F.lit(0).cast("long").alias("words"))
    return own.unionByName(heads.select("conv_id", "place", "turn", "words")).unionByName(root)


def prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its ``node``, ``parent`` and ``depth``, the conversation's
    ``length``, and the words from this turn on (``rest``).

    ``turns`` holds a row with place 0 for the root of each conversation.
    """
    whole = Window.partitionBy("conv_id")
    onward = whole.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (turns.withColumn("rest", F.sum("words").over(onward))
            .withColumn("length", F.count(F.lit(1)).over(whole) - 1)
            .select("conv_id", "place", "turn", "words", "rest", "length")
            .repartition("conv_id").sortWithinPartitions("conv_id", "place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        depth, path = 0, hashlib.sha256()
        for batch in batches:
            nodes, parents, depths = [], [], []
            for place, turn in zip(batch.column("place").to_pylist(), batch.column("turn").to_pylist()):
                if place == 0:
                    depth, path = 0, hashlib.sha256()
                    parents.append(None)
                else:
                    depth += 1
                    parents.append(path.digest())
                    path.update(turn)
                nodes.append(path.digest())
                depths.append(depth)
            yield pa.record_batch(
                [*(batch.column(c) for c in ("conv_id", "words", "rest", "length")),
                 pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), pa.array(depths, pa.int64())],
                ["conv_id", "words", "rest", "length", "node", "parent", "depth"])

    return rows.mapInArrow(run, "conv_id long, words long, rest long, length long, node binary, parent binary, depth long")


def end_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids (``conv_id``) of each ``node``.

    Ids are joined in stretches first. A node's stretches then pass one after the other
    through a running hash, so even the longest list is never held whole.
    """
    stretch = F.floor(F.col("conv_id") / IDS_TOGETHER)
    joined = (ends.groupBy("node", stretch.alias("stretch")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
              .select("node", "stretch", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
              .repartition("node").sortWithinPartitions("node", "stretch"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, path = None, None
        for batch in batches:
            done = []
            for found, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if found == node:
                    path.update(b"," + ids.encode())
                else:
                    if node is not None:
                        done.append((node, path.hexdigest()))
                    node, path = found, hashlib.sha256(ids.encode())
            yield _hashed(done)
        if node is not None:
            yield _hashed([(node, path.hexdigest())])

    return joined.mapInArrow(run, "node binary, ends_sha256 string")


def _hashed(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                           ["node", "ends_sha256"])


def _or_zero(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast("long").alias(column)


def build_trie(turns: DataFrame) -> DataFrame:
    """One row for each node of the trie over ``turns`` (see :func:`prefixes`).

    ``conv_id`` is the smallest member and ``n_convs`` their number; ``n_leaves`` counts the
    childless nodes below, the node itself included; ``saved_tokens`` the words that needn't
    be worked on again below it if each node is worked on once.
    """
    checkpoint_root(turns.sparkSession)
    paths = prefixes(turns).checkpoint()
    ends = paths.where(F.col("depth") == F.col("length"))
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("times")).checkpoint()
    distinct = paths.join(sequences.select("conv_id", "times"), "conv_id").checkpoint()

    continued = distinct.where(F.col("parent").isNotNull()).select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # A node belongs to its smallest conversation. The nodes of a conversation are the last ones on
    # its path, so of the words from a place on, those in its own nodes are the lesser of two sums.
    own = (distinct.groupBy("node", "words").agg(F.min("conv_id").alias("conv_id"))
           .groupBy("conv_id").agg(F.sum("words").alias("own")))
    through = distinct.join(leaves, "conv_id", "left").join(own, "conv_id", "left")
    saved = F.col("times") * F.col("rest") - F.least("rest", F.coalesce("own", F.lit(0)))
    nodes = through.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("times").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.sum(saved).alias("saved_tokens")).checkpoint()

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(above, "parent", "left").join(children, "node", "left")
            .join(end_lists(ends.select("node", "conv_id")), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", _or_zero("n_children"), _or_zero("n_leaves"),
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))
