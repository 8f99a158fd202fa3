"""Log probability of texts under a hidden Markov language model.

Tokens are words, with ASCII capitals made small, and one end for each text. A
hidden state emits a class of words, and the class its word: every frequent word
is a class of its own, and the others share classes by their last letters. A
word has at least one ``FREQUENT``-th of all tokens to be frequent, so there are
no more such words than that, however large the corpus is.

* Word counts cover every training text. Rare words meet their counts in a join.
* Baum-Welch: each pass adds up the expected state counts of all training texts,
  task by task and then in Spark, and makes the next model from the sums.
* The scaled forward recursion gives the exact likelihood of a whole text. Only in
  training are texts cut, into runs of ``SEGMENT`` tokens.

Within a class a word has its count and one more, and one unseen word has one,
so the probabilities of all words and one unseen word add up to 1.

Defined results: a NULL text counts as empty and has one token, its end. Rows with
equal ids are scored each on its own. Without training texts every token has the
base probability 1. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkstats.session import checkpoint_root

STATES = 8
PASSES = 4
FREQUENT = 20_000
ENDINGS = 2048
SEGMENT = 256
# Tokens worked on together, and distinct words held by a task before it passes them on.
TOGETHER = 1_000_000
WORDS_HELD = 300_000


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space; bytes know no other, and no other capitals."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """Rows (``word`` as bytes, ``n``) over the column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in chain(batches, [None]):
            if batch is not None:
                for text in batch.column(0):
                    held.update(words_of(text.as_py()))
                    if len(held) > WORDS_HELD:
                        yield _counted(held)
                        held = Counter()
        yield _counted(held)

    return (texts.select("text").mapInArrow(run, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counted(held: Counter) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                           ["word", "n"])


@dataclass
class Vocabulary:
    """Classes: frequent words in their order, then endings, then the end of a text."""

    words: list[bytes]
    tokens: int
    distinct: int
    # Tokens of each class with one more for each rare word and for an unseen one.
    mass: np.ndarray

    @property
    def end(self) -> int:
        return len(self.words) + ENDINGS

    def log_counts(self) -> np.ndarray:
        """log10(count + 1) of frequent words and the end; 0 for classes of rare words."""
        logs = np.zeros(self.end + 1)
        own = np.r_[0:len(self.words), self.end]
        logs[own] = np.log10(self.mass[own] + 1)
        return logs


class ClassIds(dict):
    """Class of each word; rare words are remembered up to a bound."""

    def __init__(self, words: list[bytes]):
        super().__init__((w, i) for i, w in enumerate(words))
        self.frequent = len(words)

    def __missing__(self, word: bytes) -> int:
        found = self.frequent + crc32(word[-3:]) % ENDINGS
        if len(self) < self.frequent + WORDS_HELD:
            self[word] = found
        return found


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The classes made from the counts of all training words and the number of texts."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, distinct = total + texts, distinct + (texts > 0)
    # At most FREQUENT words can have such a share.
    often = F.col("n") * FREQUENT >= tokens
    frequent = sorted((bytes(r[0]), r[1]) for r in counts.where(often).collect())
    ending = F.crc32(F.substring("word", -3, 3)) % ENDINGS
    rare = counts.where(~often).groupBy(ending.alias("ending")).agg(F.sum(F.col("n") + 1)).collect()
    mass = np.ones(len(frequent) + ENDINGS + 1)
    mass[:len(frequent)] = [n for _, n in frequent]
    mass[-1] = texts
    for at, n in rare:
        mass[len(frequent) + at] += n
    return Vocabulary([w for w, _ in frequent], tokens, distinct, mass)


def class_sequences(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """``docs`` with ``text`` replaced by ``classes``: two bytes for each token, the end included."""
    words, end = known.words, known.end
    keep = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = ClassIds(words)
        for batch in batches:
            coded = [np.array([*map(ids.__getitem__, words_of(t.as_py())), end], "<u2").tobytes()
                     for t in batch.column("text")]
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(coded, pa.binary())],
                                  [*keep, "classes"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.mapInArrow(run, f"{fields}, classes binary")


@dataclass
class Model:
    """Start and transition probabilities of the states, and of each class (a row) in each state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def first_model(known: Vocabulary, states: int = STATES) -> Model:
    """Lasting states whose emissions differ a little from the corpus as a whole."""
    emits = (known.mass[:, None] + .01) * np.random.default_rng(0).uniform(.5, 1.5, (len(known.mass), states))
    moves = np.full((states, states), .1 / max(states - 1, 1))
    np.fill_diagonal(moves, .9)
    return Model(np.full(states, 1 / states), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def _side_by_side(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences laid out by place: first tokens of all, then second tokens, and so on.

    Returns the order (longest first), where each place starts, and the tokens.
    """
    lengths = np.array([len(r) for r in runs])
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    still = len(runs) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    starts = np.r_[0, np.cumsum(still)]
    tokens = np.empty(starts[-1], np.int64)
    for row, i in enumerate(order):
        tokens[starts[:lengths[row]] + row] = runs[i]
    return order, starts, tokens


def log_likelihoods(runs: list[np.ndarray], model: Model) -> np.ndarray:
    """log10 probability of each class sequence, by the scaled forward recursion."""
    order, starts, tokens = _side_by_side(runs)
    found = np.zeros(len(runs))
    state = np.broadcast_to(model.start, (len(runs), len(model.start)))
    for place, (a, b) in enumerate(zip(starts, starts[1:])):
        state = (state[:b - a] @ model.moves if place else state) * model.emits[tokens[a:b]]
        scale = state.sum(1)
        state /= scale[:, None]
        found[:b - a] += np.log10(scale)
    result = np.empty(len(runs))
    result[order] = found
    return result


def expected_counts(runs: list[np.ndarray], model: Model) -> np.ndarray:
    """Expected counts by forward and backward recursion: a row for each class, each move and the start."""
    _, starts, tokens = _side_by_side(runs)
    emitted = model.emits[tokens]
    share = np.empty_like(emitted)
    state = np.broadcast_to(model.start, (len(runs), len(model.start)))
    for place, (a, b) in enumerate(zip(starts, starts[1:])):
        state = (state[:b - a] @ model.moves if place else state) * emitted[a:b]
        scale = state.sum(1, keepdims=True)
        state /= scale
        share[a:b] = state
        emitted[a:b] /= scale
    moves = np.zeros_like(model.moves)
    later = np.ones((starts[-1] - starts[-2], len(model.start)))
    for place in range(len(starts) - 3, -1, -1):
        a, b, c = starts[place:place + 3]
        ahead = emitted[b:c] * later
        moves += share[a:a + c - b].T @ ahead
        later = np.ones((b - a, len(model.start)))
        later[:c - b] = ahead @ model.moves.T
        share[a:b] *= later
    classes = np.stack([np.bincount(tokens, column, len(model.emits)) for column in share.T], 1)
    return np.vstack([classes, moves * model.moves, share[:starts[1]].sum(0)])


def _groups(batches: Iterator[pa.RecordBatch], segment: int | None) -> Iterator[list[np.ndarray]]:
    """Class sequences, cut to ``segment`` where given, in lists of about ``TOGETHER`` tokens."""
    held, size = [], 0
    for batch in batches:
        for value in batch.column("classes"):
            run = np.frombuffer(value.as_buffer(), "<u2")
            step = segment or len(run)
            for at in range(0, len(run), step):
                held.append(run[at:at + step])
                size += len(held[-1])
                if size >= TOGETHER:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def improve(model: Model, sequences: DataFrame, known: Vocabulary) -> Model:
    """One pass of Baum-Welch over all ``sequences``."""
    states = len(model.start)
    names = [f"s{k}" for k in range(states)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(expected_counts(runs, model) for runs in _groups(batches, SEGMENT))
        if isinstance(total, np.ndarray):
            at = np.flatnonzero(total.any(1))
            yield pa.record_batch([pa.array(at), *(pa.array(total[at, k]) for k in range(states))], ["at", *names])

    sums = (sequences.select("classes").mapInArrow(run, "at long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("at").agg(*[F.sum(n) for n in names]).collect())
    total = np.zeros((len(model.emits) + states + 1, states))
    for row in sums:
        total[row[0]] = row[1:]
    if not sums:
        return model
    # A little of the corpus as a whole keeps every class possible in every state.
    usual = known.mass + .01
    emits = total[:-states - 1] + 100 * (usual / usual.sum())[:, None]
    moves, start = total[-states - 1:-1] + 1e-3, total[-1] + 1e-3
    return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def _rare_words(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """Rows (id, ``copy``, ``word``, ``times``): the words of each text that aren't frequent."""
    frequent = frozenset(known.words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words, times = [], [], []
            for row, text in enumerate(batch.column("text")):
                found = Counter(words_of(text.as_py()))
                rare = found.keys() - frequent
                rows.append(np.full(len(rare), row))
                words.extend(rare)
                times.extend(map(found.__getitem__, rare))
                if len(words) > WORDS_HELD or row == batch.num_rows - 1:
                    at = pa.array(np.concatenate(rows))
                    yield pa.record_batch([batch.column("id").take(at), batch.column("copy").take(at),
                                           pa.array(words, pa.binary()), pa.array(times, pa.int64())],
                                          ["id", "copy", "word", "times"])
                    rows, words, times = [], [], []

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "copy", "text").mapInArrow(run, f"id {kind}, copy long, word binary, times long")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                states: int = STATES, passes: int = PASSES) -> DataFrame:
    """Scores of all texts by a model learnt from the rows where ``training`` holds.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts alone) and ``score`` (by the model).
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("copy"),
                       F.coalesce(training, F.lit(False)).alias("training"), text.alias("text"))
    learnt = rows.where("training")
    counts = word_counts(learnt).checkpoint()
    known = vocabulary(counts, learnt.count())
    sequences = class_sequences(rows, known).checkpoint()
    model = first_model(known, states)
    for _ in range(passes):
        model = improve(model, sequences.where("training"), known)

    logs, mass = known.log_counts(), np.log10(np.maximum(known.mass, 1))
    everything = np.log10(known.tokens + known.distinct + 1)
    frequent, end = len(known.words), known.end
    mass[:frequent] = mass[end] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, base, seen, sizes = [], [], [], []
            for runs in _groups(iter([batch]), None):
                scores.append(log_likelihoods(runs, model) - [mass[r].sum() for r in runs])
                base += [logs[r].sum() - len(r) * everything for r in runs]
                seen += [int(((r < frequent) | ((r == end) & (logs[end] > 0))).sum()) for r in runs]
                sizes += map(len, runs)
            if sizes:
                yield pa.record_batch([batch.column("id"), batch.column("copy"), pa.array(sizes, pa.int64()),
                                       pa.array(seen, pa.int64()), pa.array(base, pa.float64()),
                                       pa.array(np.concatenate(scores))],
                                      ["id", "copy", "n_tokens", "seen", "base", "states"])

    kind = rows.schema["id"].dataType.simpleString()
    scored = sequences.select("id", "copy", "classes").mapInArrow(
        run, f"id {kind}, copy long, n_tokens long, seen long, base double, states double")
    # Rare words add the logarithm of their count to both scores. Equal rows add theirs together.
    rare = (_rare_words(rows, known).join(counts.where(F.col("n") * FREQUENT < known.tokens).hint("shuffle_hash"), "word")
            .groupBy(F.col("id").alias("_id"), F.col("copy").alias("_copy"))
            .agg(F.sum("times").alias("_seen"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_logs")))
    equal = F.count(F.lit(1)).over(Window.partitionBy("id", "copy"))
    both = scored.withColumn("_equal", equal).join(
        rare, F.col("id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left")
    added = F.coalesce(F.col("_logs") / F.col("_equal"), F.lit(0.0))
    return both.select(F.col("id").alias(id_col), "n_tokens",
                       (F.col("seen") + F.coalesce(F.col("_seen") / F.col("_equal"), F.lit(0))).cast("long").alias("n_known"),
                       F.lit(known.tokens).cast("long").alias("train_tokens"),
                       (F.col("base") + added).alias("base_score"), (F.col("states") + added).alias("score"))
