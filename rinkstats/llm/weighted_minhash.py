"""Near duplicates by ProbMinHash over weighted word shingles.

Each distinct shingle of a document sends arrivals of a Poisson process whose
rate is its weight; every arrival picks a register at random, and a register
keeps the shingle that came first. An arrival later than all registers' first
ones ends a shingle's process. Two documents agree in a register with the
probability Jaccard similarity of their weighted shingles. Bands of registers
give candidate pairs, and the pairs are verified by the Jaccard similarity of
their distinct shingles.

Documents with the same words in the same order are handled as one. The
documents of a band are first compared with one of them, another in each band,
which keeps the pairs in proportion to the documents; a band that this leaves
apart is then compared whole, in blocks, inside its tasks.

Defined results: words are runs of letters and digits without regard to case; a
text of one to four words is one shingle; a text without words (NULL, empty)
belongs to no group but its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkstats.llm.local_groups import deal_out, unite
from rinkstats.operators.components import linked_components
from rinkstats.session import checkpoint_root

WORD = re.compile(r"\w+")
SHINGLE_WORDS, SIMILARITY = 5, 0.8
REGISTERS, BANDS, BAND_REGISTERS = 128, 32, 7
ROWS_PER_BATCH, REMEMBERED = 256, 500_000
# Documents of one band that a task compares with each other or with as many others.
BLOCK = 400
# Of the registers' lowest bits, those that may differ in a compared pair. At a
# similarity of 0.8 about 13 of 128 do; more than 30 come once in a million pairs.
MOST_DIFFERENT_BITS = 30
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit permutation (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=8).digest())
        return value


_hashes = _WordHashes()


def _forget() -> None:
    """Give memory back: Spark keeps a task's Python process, with all it holds, for later tasks."""
    _hashes.clear()
    pa.default_memory_pool().release_unused()


def shingles(words: list[str], size: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of the runs of ``size`` words; a shorter text is one run."""
    ids = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    if 0 < len(ids) < size:
        ids = np.append(ids, np.zeros(size - len(ids), np.uint64))
    total = np.zeros(max(0, len(ids) - size + 1), np.uint64)
    for i in range(size):
        total = (total + ids[i:i + len(total)]) * MIX
    return _mix(total)


def signatures(documents: list[np.ndarray]) -> np.ndarray:
    """ProbMinHash registers (documents x REGISTERS) of lists of shingle hashes.

    A shingle's weight is one plus the logarithm of its occurrences.
    """
    unique = [np.unique(d, return_counts=True) for d in documents]
    owner = np.repeat(np.arange(len(documents)), [len(u) for u, _ in unique])
    item = np.concatenate([u for u, _ in unique] or [np.empty(0, np.uint64)])
    weight = 1 + np.log(np.concatenate([c for _, c in unique] or [np.empty(0)]))
    first = np.full(len(documents) * REGISTERS, np.inf)
    kept = np.zeros(len(documents) * REGISTERS, np.uint64)
    state, time = item.copy(), np.zeros(len(item))
    while len(item):
        state = state + MIX
        drawn = _mix(state)
        time = time - np.log(((drawn >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53) / weight
        at = owner * REGISTERS + (_mix(drawn) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        kept[at[won]] = item[won]
        on = time < first.reshape(-1, REGISTERS).max(1)[owner]
        state, time, item, owner, weight = state[on], time[on], item[on], owner[on], weight[on]
    return kept.reshape(-1, REGISTERS)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key for each band: a hash of its registers, drawn anew for every band."""
    chosen = np.random.default_rng(7)
    keys = np.empty((len(found), BANDS), np.int64)
    for band in range(BANDS):
        columns = chosen.choice(REGISTERS, BAND_REGISTERS, replace=False)
        key = np.full(len(found), band + 1, np.uint64)
        for column in columns:
            key = _mix(key * MIX + found[:, column])
        keys[:, band] = key.view(np.int64)
    return keys


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_PER_BATCH):
            rows = batch.iloc[at:at + ROWS_PER_BATCH]
            words = [WORD.findall((t or "").lower()) for t in rows["text"]]
            some = [bool(w) for w in words]
            rows, words = rows[some], [w for w in words if w]
            content = [hashlib.blake2b(" ".join(w).encode("utf-8", "replace"), digest_size=16).digest() for w in words]
            if words:
                found = signatures([shingles(w) for w in words])
                bits = np.packbits((_mix(found) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
                yield pd.DataFrame({"id": rows["id"].to_numpy(), "content": content, "bits": list(bits),
                                    "bands": list(band_keys(found))})
    _forget()


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found, last, left = [], None, None
        for a, b in zip(batch["text_a"], batch["text_b"]):
            if a != last:
                last, left = a, np.unique(shingles(WORD.findall((a or "").lower())))
            right = np.unique(shingles(WORD.findall((b or "").lower())))
            both = len(np.intersect1d(left, right, assume_unique=True))
            found.append(both >= SIMILARITY * (len(left) + len(right) - both))
        yield batch.loc[found, ["a", "b"]]
    _forget()


def _alike(a: str, b: str) -> Column:
    """Whether two documents' registers agree as often as near duplicates' do."""
    different = (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(REGISTERS // 64))
    return sum(different, F.lit(0)) <= MOST_DIFFERENT_BITS


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts have a similarity of at least 0.8."""
    kind = pairs.schema["a"].dataType.simpleString()
    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInPandas(_verify, f"a {kind}, b {kind}").checkpoint()


def _link_band(group: pd.DataFrame) -> pd.DataFrame:
    """A link from each document with near duplicates here to one of its group."""
    ids = group["id"].to_numpy()
    sets = [np.unique(shingles(WORD.findall((t or "").lower()))) for t in group["text"]]
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    shingle, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shared shingles, counted by matrix products over some thousand shingles at a time.
    shared = times > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[low:high], column[low:high] - first] = 1
        both += holds @ holds.T
    a, b = np.nonzero(np.triu(both >= SIMILARITY * (sizes[:, None] + sizes - both), 1))
    root = np.arange(len(sets))
    unite(root, a, b)
    linked = root != np.arange(len(sets))
    _forget()
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``group_id`` (the group's smallest id), ``group_size``, ``kept``.

    Groups are the connected components of the pairs with a similarity of at
    least 0.8; ``kept`` marks the document with the group's id. Ids should be
    unique; rows without an id form groups of their own.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    known = rows.where(F.col("id").isNotNull())
    kind = rows.schema["id"].dataType.simpleString()
    sketches = known.mapInPandas(_sketch, f"id {kind}, content binary, bits array<long>, bands array<long>").checkpoint()
    classes = sketches.groupBy("content").agg(F.min("id").alias("rep"))
    members = sketches.select("id", "content").join(classes, "content").select("id", "rep")
    entries = (sketches.join(classes.select(F.col("rep").alias("id")), "id")
               .select("id", F.explode("bands").alias("band")).distinct())
    shared = (entries.groupBy("band").agg(F.min_by("id", F.xxhash64("id", "band")).alias("centre"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select("band", "centre"))
    bits = sketches.select("id", "bits")
    banded = entries.join(shared, "band").join(bits, "id").checkpoint()
    centres = bits.select(F.col("id").alias("centre"), F.col("bits").alias("centre_bits"))
    tried = (banded.where(F.col("id") != F.col("centre")).join(centres, "centre").where(_alike("bits", "centre_bits"))
             .select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")).distinct())
    links = _similar(tried, known)
    # What one comparison with a centre left apart is compared in pairs, inside the tasks.
    found = linked_components(links)
    placed = (banded.join(found, F.col("id") == F.col("node"), "left")
              .select("band", "id", F.coalesce("component", "id").alias("component")))
    open_bands = (placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                  .where(F.col("x") != F.col("y")).select("band"))
    apart = deal_out(placed.join(open_bands, "band"), ["band"], "id", BLOCK).join(known, "id")
    more = apart.groupBy("band", "low", "high").applyInPandas(_link_band, f"a {kind}, b {kind}")
    links = links.unionByName(more.distinct())
    groups = linked_components(links)
    placed = (rows.select("id").join(members.distinct(), "id", "left")
              .withColumn("rep", F.coalesce("rep", "id"))
              .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
              .select("id", F.coalesce("component", "rep").alias("group_id")))
    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (placed.join(sizes, "group_id", "left")
            .select(F.col("id").alias(id_col), "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("id").eqNullSafe(F.col("group_id")).alias("kept")))
