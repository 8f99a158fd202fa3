"""Packing documents into token sequences of one size, with little left empty.

Documents become token ids, the longer ones in pieces of a full sequence. Only
the number of pieces of each length matters to the packing, so the plan is made
from those counts (at most one for each token of a sequence), however many
documents there are:

1. Dominance reduction after Martello and Toth. For a length, a small set that
   provably serves as well as every other set holding it is fixed at once: the
   length alone where nothing else fits, with a partner that fills the sequence,
   or with the largest partner where only one more piece fits.
2. Best fit, longest first, for what remains.

The plan says how often each pattern of lengths is used. Pieces are numbered
within their length, and the number gives a piece its place.

Defined results: a NULL text counts as empty; every document ends with the
separator, so an empty one has one token.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rinkstats.session import checkpoint_root

SEQUENCE = 2048
# Parts remembered by a worker before it starts anew.
REMEMBERED = 1_000_000
ROWS_PER_BATCH = 256
# Pieces numbered together within one length.
NUMBERED_TOGETHER = 200_000

# Byte-level vocabularies write a byte as its Latin-1 character where that is
# visible, and the others, in order, as the characters from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


def _lower_case(text: str) -> str:
    """``text`` in lower case, letter by letter as the tokenizer does it, where that can be done before composing characters."""
    lower = text.replace("Σ", "σ").lower()
    return lower if text.isascii() or is_normalized("NFC", text) and is_normalized("NFC", lower) else text


class WordIds:
    """Token ids of texts as little-endian 32-bit integers.

    The tokenizer drops white space and no token spans it, so texts are cut at
    spaces and line ends, and the ids of each part are remembered. Case doesn't
    matter to it, so a text is put in lower case at once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {"": b""}

    def _encode_new(self, parts: set[str]) -> None:
        """Remember the ids of new parts.

        Punctuation after a letter or digit is a token of its own, so "rink..." has the
        ids of "rink" and of "...".
        """
        ended, plain, others = [], set(), []
        for part in parts:
            stem = part.rstrip(punctuation)
            if stem != part and stem[-1:].isalnum():
                ended.append((part, stem, part[len(stem):]))
                plain.update(ended[-1][1:])
            else:
                plain.add(part)
        tokenize = self.tokenizer.model.tokenize
        for word in plain.difference(self.known):
            # Lower-case letters need no more normalising and no splitting.
            if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                signs = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SIGNS)
                self.known[word] = array("I", [t.id for t in tokenize(signs)]).tobytes()
            else:
                others.append(word)
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((part, np.array(ids.ids, "<u4").tobytes()) for part, ids in zip(others, found))
        self.known.update((part, self.known[stem] + self.known[mark]) for part, stem, mark in ended)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        parts = [_lower_case(text).replace("\n", " ").split(" ") for text in texts]
        self._encode_new(set().union(*parts).difference(self.known))
        return [b"".join(map(self.known.__getitem__, text)) for text in parts]


@lru_cache(maxsize=2)
def load(path: str) -> WordIds:
    # Spark runs a task for each core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE,
                 separator: int = 0, tokenizer_file: str | None = None) -> DataFrame:
    """Rows (id, ``piece``, ``start``, ``length``, ``ids``) for every document.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers.
    """
    path = tokenizer_file or default_tokenizer()
    end = np.array([separator], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = load(path)
        for batch in batches:
            for at in range(0, len(batch), ROWS_PER_BATCH):
                rows = batch.iloc[at:at + ROWS_PER_BATCH]
                cut = [(i, n, found[n * size * 4:(n + 1) * size * 4])
                       for i, ids in zip(rows["id"], words.encode([t or "" for t in rows["text"]]))
                       for found in (ids + end,) for n in range(-(-len(found) // (size * 4)))]
                ids, piece, content = zip(*cut)
                yield pd.DataFrame({"id": pd.Series(ids, dtype=rows["id"].dtype), "piece": piece,
                                    "start": np.array(piece, np.int64) * size,
                                    "length": [len(c) // 4 for c in content], "ids": content})
        # Spark keeps the Python process, with all it holds, for later tasks.
        pa.default_memory_pool().release_unused()

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInPandas(run, f"id {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", id_col))


def reduce_dominated(counts: Counter, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Take the sequences that dominance settles out of ``counts``; return them with their number."""
    fixed = []
    for length in sorted(counts, reverse=True):
        while counts[length] > 0:
            room = size - length
            counts[length] -= 1
            partner = next((n for n in range(room, 0, -1) if counts[n] > 0), None)
            small = (n for n in range(1, room + 1) for _ in range(min(2, counts[n])))
            two = [n for n, _ in zip(small, range(2))] if partner not in (None, room) else []
            counts[length] += 1
            if partner is None:
                fixed.append(((length,), counts[length]))
                counts[length] = 0
            elif partner == room or len(two) < 2 or sum(two) > room:
                times = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
                # With one piece of its kind left among the small ones, the next turn looks anew.
                times = times if partner == room or len(two) == 2 else 1
                fixed.append(((length, partner), times))
                counts[length] -= times
                counts[partner] -= times
            else:
                break
    return fixed


def best_fit(counts: Counter, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first: patterns of lengths with the number of sequences of each.

    Sequences with one pattern are handled together.
    """
    open_by_room: dict[int, list[list]] = {}
    rooms: list[int] = []

    def put(pattern: tuple[int, ...], room: int, times: int) -> None:
        if room not in open_by_room:
            open_by_room[room] = []
            insort(rooms, room)
        open_by_room[room].append([pattern, times])

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left > 0:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(size // length, left)
                times = left // each
                put((length,) * each, size - each * length, times)
                left -= each * times
                continue
            room = rooms[at]
            pattern, times = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room]
                rooms.pop(at)
            each = min(room // length, left)
            used = min(times, left // each)
            if used < times:
                put(pattern, room, times - used)
            put(pattern + (length,) * each, room - each * length, used)
            left -= each * used
    return [(pattern, times) for room in open_by_room.values() for pattern, times in room]


def plan(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with the number of sequences packed by it."""
    left = Counter(counts)
    fixed = reduce_dominated(left, size)
    return fixed + best_fit(+left, size)


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first number, pieces in a sequence, first sequence, offset), sorted."""
    rows, numbered, sequence = [], Counter(), 0
    for pattern, times in patterns:
        offset = 0
        for length, each in Counter(pattern).items():
            rows.append((length, numbered[length], each, sequence, offset))
            numbered[length] += each * times
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, from their ``length`` (1 to ``size``).

    Pass only the columns that are needed: they are written once to the shared
    checkpoint folder, so that pieces keep their numbers when a task runs again.
    """
    checkpoint_root(pieces.sparkSession)
    rows = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = max(1, rows.count() // NUMBERED_TOGETHER)
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    sizes = rows.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_n")).collect()}
    places = _places(plan(counts, size))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_group").orderBy("_row")
    numbered = (rows.join(first, ["length", "_group"])
                .withColumn("_number", F.col("_first") + F.row_number().over(within) - 1))
    keys = places[:, 0] << 44 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        found = places[np.searchsorted(keys, length << 44 | number, side="right") - 1]
        turn = number - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + turn // found[:, 2],
                             "offset": found[:, 4] + turn % found[:, 2] * length})

    return (numbered.withColumn("_place", place("length", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
