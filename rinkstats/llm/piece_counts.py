"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece ending at each character,
and dynamic programming carries the best score and its number of pieces. Among
equal scores the path whose last piece starts first wins, as unigram tokenizers
decide it. A character outside the vocabulary scores 10 below the worst piece and
counts as its UTF-8 bytes where the vocabulary has byte pieces, else a run of
such characters counts once.

No piece spans the start of a word, so the best path of a text is made of the
best paths of its words, and the count of a word is remembered.

Defined results: a NULL or empty text has 0 tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 500_000


class PieceCounter:
    """Counter for a list of (piece, score); ``byte_pieces``: unknown characters become bytes."""

    def __init__(self, pieces: list[tuple[str, float]], byte_pieces: bool = True):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.byte_pieces = byte_pieces
        spans = any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        # A word is a run of spaces with the visible characters after it.
        self.words = regex.compile(r"(?s).+" if spans else rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> PieceCounter:
        """Pieces and scores of a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        return cls([(model.id_to_piece(i), model.get_score(i)) for i in usual], any(map(model.is_byte, ids)))

    def count_word(self, word: str) -> int:
        # For each end: the pieces that end there, the longest first.
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        for end, piece in self.automaton.iter(word):
            ending[end + 1].append(piece)
        best, count, lost = [0.0], [0], [False]
        for end in range(1, len(word) + 1):
            top, pieces, unknown = None, 0, False
            for length, score in sorted(ending[end], reverse=True):
                if top is None or best[end - length] + score > top:
                    top, pieces = best[end - length] + score, count[end - length] + 1
            if not any(length == 1 for length, _ in ending[end]):
                score = best[end - 1] + self.unknown
                if top is None or score > top:
                    size = len(word[end - 1].encode("utf-8", "replace")) if self.byte_pieces else not lost[end - 1]
                    top, pieces, unknown = score, count[end - 1] + size, True
            best.append(top)
            count.append(pieces)
            lost.append(unknown)
        return count[-1]

    def count(self, text: str) -> int:
        """Pieces of a text, spaces marked and one put in front."""
        if not text:
            return 0
        known, total = self.known, 0
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            if (pieces := known.get(word)) is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                pieces = self.count_word(word)
                if len(word) <= 64:
                    known[word] = pieces
            total += pieces
        return total


@lru_cache(maxsize=2)
def load(path: str) -> PieceCounter:
    return PieceCounter.from_file(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 model_file: str | None = None) -> DataFrame:
    """Per row of ``docs``: its id and ``n_tokens``, the pieces of the whole text.

    The model file's pieces and scores are used as a unigram vocabulary.
    """
    path = model_file or default_model()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = load(path)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "n_tokens": [counter.count(t or "") for t in batch["text"]]})

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)
