"""Byte-level BPE encoding and decoding with a rank file.

The bytes of a piece map one to one to Latin-1 characters, so an Aho-Corasick
automaton over the vocabulary finds every token at every position in one pass.
The encoder then walks the piece from the left, takes the longest token that may
follow the one before it, and steps back to a shorter one where none fits. Two
tokens may be neighbours exactly when merging their joined bytes gives the same
two tokens again; that answer is remembered for each pair. A position that led
nowhere is never entered twice, so the walk is linear in the piece's length and
gives the tokens that merging by rank gives.

Defined results: a NULL text counts as empty and has no ids; invalid ids make
decoding fail.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The split pattern published with the rank files: contractions, then letters,
# numbers and other signs with one leading space, then white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
          r"|\s+(?!\S)|\s+")
ROWS_PER_BATCH = 256
# Entries kept by each memo before it starts anew; this bounds a worker's memory.
REMEMBERED = 700_000


class BytePairs:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.ranks = ranks
        self.pieces = regex.compile(pattern)
        self.longest = max(map(len, ranks))
        self.tokens = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens.add_word(token.decode("latin-1"), (rank, len(token)))
        self.tokens.make_automaton()
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.by_id = by_id
        self.table = pa.array(by_id, pa.large_binary())
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of a short piece by repeated merging of the lowest-ranked pair."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            options = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            best = min(options)
            if best == 1 << 60:
                break
            at = options.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def may_follow(self, left: int, right: int) -> bool:
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            known = self.merge(self.by_id[left] + self.by_id[right]) == [left, right]
            self.neighbours[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one piece of the split pattern."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        # Tokens starting at each position, the longest last.
        starts: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end, (rank, length) in self.tokens.iter(piece.decode("latin-1")):
            starts[end - length + 1].append((rank, length))
        dead, at, found = bytearray(len(piece) + 1), 0, []
        while at < len(piece):
            for rank, length in reversed(starts[at]):
                if not dead[at + length] and (not found or self.may_follow(found[-1][0], rank)):
                    found.append((rank, length))
                    at += length
                    break
            else:
                dead[at] = 1
                at -= found.pop()[1]
        return [rank for rank, _ in found]

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text between two places where pieces surely part, as 32-bit integers."""
        ids = self.chunks.get(chunk)
        if ids is None:
            if len(self.chunks) >= REMEMBERED:
                self.chunks.clear()
            found = []
            for piece in self.pieces.findall(chunk):
                if (word := self.words.get(piece)) is None:
                    if len(self.words) >= REMEMBERED:
                        self.words.clear()
                    word = array("i", self.encode_piece(piece.encode())).tobytes()
                    if len(piece) <= 64:
                        self.words[piece] = word
                found.append(word)
            ids = b"".join(found)
            if len(chunk) <= 64:
                self.chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        # A single space before a visible character always starts a new piece.
        first, *rest = PARTING.split(text)
        known, encode = self.chunks, self.encode_chunk
        return encode(first) + b"".join([known.get(c) or encode(c) for c in rest])

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids."""
        starts = ids.offsets.to_numpy()
        tokens = self.table.take(ids.values)
        ends = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset:]
        return pa.Array.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(ends[starts].tobytes()), tokens.buffers()[2]])


PARTING = regex.compile(r"(?= \S)(?<!^)")


@lru_cache(maxsize=2)
def load(path: str) -> BytePairs:
    """The encoder of a rank file, once in each Python process."""
    return BytePairs.from_file(path)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_PER_BATCH):
            yield batch.slice(at, ROWS_PER_BATCH)


def encode_and_decode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      rank_file: str | None = None) -> DataFrame:
    """Per row of ``docs``: its id, ``ids`` (array of int) and ``decoded`` (the ids' bytes).

    ``rank_file`` is read where the tasks run; it defaults to the many-language
    ranks in ``TOKENIZER_DIR``. Texts are encoded whole, without special tokens.
    """
    path = rank_file or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(path)
        for batch in _batches(batches):
            found = [coder.encode(t or "") for t in batch.column(1).to_pylist()]
            offsets = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), np.int32)))
            decoded = coder.decode(ids).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, decoded], ["id", "ids", "decoded"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, ids array<int>, decoded binary")
            .withColumnRenamed("id", id_col))
