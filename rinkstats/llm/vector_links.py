"""Near-duplicate vectors by counting collisions in one-dimensional projections.

Vectors are projected onto many random directions. On each direction only the
far ends are kept, where few vectors lie, and sorted; a vector collides with
those in the window around its own value. Two vectors that collide on enough
directions are verified by their cosine in double precision. The number of
directions is worked out so that a pair exactly at the threshold collides often
enough with the probability ``RECALL``.

The ends get narrower as the table grows, so the vectors compared on one
direction grow with the square root of the table. A pair is verified on the first direction
it collides on only, and what leaves a task are each vector's number of links
and one link to the smallest vector of its group, never the pairs. An end that
holds very many vectors is dealt out to many tasks by pairs of blocks.

Defined results: vectors that are NULL, empty, zero or hold a NULL or non-finite
component link with nothing, nor do vectors of different lengths; equal vectors
link with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, erf, exp, pi, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkstats.llm.local_groups import deal_out, unite
from rinkstats.operators.components import linked_components
from rinkstats.session import checkpoint_root

SIMILARITY = 0.95
RECALL = 0.9999
LEAST_COLLISIONS = 2
# Vectors of one end that a task compares with each other or with as many others.
BLOCK = 1_500


def _both_ends(edge: float, width: float, cosine: float) -> float:
    """Probability that two unit vectors lie beyond ``edge`` and within ``width`` of each other."""
    spread, step, total = sqrt(1 - cosine * cosine), 0.002, 0.0
    cdf = lambda x: 0.5 * (1 + erf(x / sqrt(2)))
    for i in range(int(4 / step)):
        x = edge + (i + 0.5) * step
        low, high = max(edge, x - width), x + width
        total += exp(-x * x / 2) / sqrt(2 * pi) * step * (
            cdf((high - cosine * x) / spread) - cdf((low - cosine * x) / spread))
    return total


def calibrate(vectors: int, cosine: float = SIMILARITY, recall: float = RECALL) -> tuple[int, float, float]:
    """Directions, edge of their ends and window half-width for a table of this size."""
    share = min(0.02, 0.4 / sqrt(max(vectors, 1)))
    edge = NormalDist().inv_cdf(1 - share)
    width = 3 * sqrt(2 - 2 * cosine)
    hit = 2 * _both_ends(edge, width, cosine)
    directions = ceil(LEAST_COLLISIONS / hit)
    while sum(comb(directions, k) * hit ** k * (1 - hit) ** (directions - k)
              for k in range(LEAST_COLLISIONS)) > 1 - recall:
        directions = ceil(directions * 1.05)
    return directions, edge, width


def _windows(end: np.ndarray, value: np.ndarray, row: np.ndarray, queries: np.ndarray,
             width: float, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Collisions of the query rows: how many for each pair, and the first end of each pair."""
    at = np.full(size, -1)
    at[queries] = np.arange(len(queries))
    count = np.zeros((len(queries), size), np.int16)
    first = np.full((len(queries), size), np.iinfo(np.int32).max, np.int32)
    order = np.lexsort((value, end))
    end, value, row = end[order], value[order], row[order]
    bounds = np.flatnonzero(np.r_[True, end[1:] != end[:-1], True])
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low < 2:
            continue
        here, values = row[low:high], value[low:high]
        asked = np.flatnonzero(at[here] >= 0)
        left = np.searchsorted(values, values[asked] - width)
        right = np.searchsorted(values, values[asked] + width, side="right")
        for query, a, b in zip(at[here[asked]], left, right):
            count[query, here[a:b]] += 1
            first[query, here[a:b]] = np.minimum(first[query, here[a:b]], end[low])
    return count, first


def link_table(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
               cosine: float = SIMILARITY) -> DataFrame:
    """Per row: its id, ``n_links`` (other rows linked directly), ``component_id``, ``kept``.

    ``component_id`` is the smallest id reachable by links. Ids should be unique.
    """
    checkpoint_root(vectors.sparkSession)
    whole = F.transform(vectors[vector_col], lambda x: x.cast("double"))
    rows = vectors.select(vectors[id_col].alias("id"), whole.alias("v"))
    sound = (F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("v", lambda x: x != 0))
    usable = rows.where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False)))
    # Equal vectors are compared once, with their number.
    same = usable.groupBy("v").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")).checkpoint()
    directions, edge, width = calibrate(same.count(), cosine)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, group in batch.groupby(batch["v"].map(len)):
                if size not in planes:
                    planes[size] = np.random.default_rng(11).standard_normal((size, directions))
                for at in range(0, len(group), 512):
                    part = group.iloc[at:at + 512]
                    v = np.stack(part["v"].to_numpy())
                    v = v / np.abs(v).max(1, keepdims=True)
                    v /= np.linalg.norm(v, axis=1, keepdims=True)
                    found = v @ planes[size]
                    ends = [np.flatnonzero(np.abs(f) >= edge) for f in found]
                    yield pd.DataFrame({
                        "rep": part["rep"].to_numpy(), "copies": part["copies"].to_numpy(), "v": list(v), "size": size,
                        "ends": [(e * 2 + (f[e] < 0)).astype(np.int32) for e, f in zip(ends, found)],
                        "values": [np.abs(f[e]).astype(np.float32) for e, f in zip(ends, found)]})

    kind = rows.schema["id"].dataType.simpleString()
    placed = same.mapInPandas(project, f"rep {kind}, copies long, v array<double>, size int, "
                                       "ends array<int>, values array<float>").checkpoint()
    # Large ends are dealt out by pairs of blocks; most ends are one block.
    entries = deal_out(placed.select("*", F.explode("ends").alias("end")), ["size", "end"], "rep", BLOCK)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        here, size = int(group["end"].iloc[0]), len(group)
        block, reps, copies = (group[c].to_numpy() for c in ("block", "rep", "copies"))
        inside = group["low"].iloc[0] == group["high"].iloc[0]
        v = np.stack(group["v"].to_numpy())
        row = np.repeat(np.arange(size), group["ends"].map(len))
        end, value = np.concatenate(group["ends"].to_numpy()), np.concatenate(group["values"].to_numpy())
        shared = np.isin(end, np.flatnonzero(np.bincount(end) > 1))
        row, end, value = row[shared], end[shared], value[shared]
        links, root = np.zeros(size, np.int64), np.arange(size)
        for at in range(0, size, 500):
            queries = np.arange(at, min(at + 500, size))
            count, first = _windows(end, value, row, queries, width, size)
            wanted = (count >= LEAST_COLLISIONS) & (first == here) & (queries[:, None] != np.arange(size))
            if not inside:
                wanted &= block[queries][:, None] != block
            q, other = np.nonzero(wanted)
            for start in range(0, len(q), 100_000):
                a, b = q[start:start + 100_000], other[start:start + 100_000]
                near = np.einsum("ij,ij->i", v[queries[a]], v[b]) >= cosine
                a, b = queries[a[near]], b[near]
                links += np.bincount(a, copies[b], size).astype(np.int64)
                unite(root, a, b)
        some = links > 0
        return pd.DataFrame({"rep": reps[some], "links": links[some], "linked": reps[root[some]]})

    found = (entries.groupBy("size", "end", "low", "high")
             .applyInPandas(compare, f"rep {kind}, links long, linked {kind}").checkpoint())
    groups = linked_components(found.select(F.col("rep").alias("a"), F.col("linked").alias("b")))
    counted = (same.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
               .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
               .select("v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    linked = usable.join(counted, "v").select("id", "n_links", "component_id")
    alone = (rows.where(F.col("id").isNull() | ~F.coalesce(sound, F.lit(False)))
             .select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
