"""Toxicity classifier that is held to equal scores for swapped identity terms.

A text is described by which words and word beginnings it holds. The words that
tell the labels apart best are chosen by counts over the labelled sample, and a
logistic model is fitted to them. For each labelled text with an identity term
(a religion, an origin, an orientation, ...) the term is swapped for the others
of its kind, and the fit is penalised by the squared change of the score. So a
group that is often attacked doesn't make a neutral mention of it look toxic.

Fitting uses a bounded sample of labelled rows (``sample_rows``, chosen by a hash
of the id); scoring reads every text whole.

Defined results: a NULL text counts as empty and gets the score of a text without
telling words; without labelled texts every score is 0; a text labelled both ways
counts once for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkstats.session import checkpoint_root

WORD = re.compile(r"[^\W\d_]+")
SAMPLE_ROWS = 12_000
FEATURES = 3_000
LEAST_TEXTS = 5
BEGINNINGS = (3, 4, 5)
# Identity terms by kind; a term is swapped for the others of its kind. They name
# groups neutrally, in the four languages of the corpus.
IDENTITY_TERMS = {
    "religion": "muslims christians jews hindus buddhists sikhs atheists catholics protestants",
    "religion, one person": "muslim christian jewish hindu buddhist sikh atheist catholic protestant",
    "origin": "africans asians europeans mexicans chinese indians arabs americans immigrants refugees",
    "colour": "black white brown asian latino indigenous",
    "gender": "women men girls boys",
    "gender, one person": "woman man girl boy",
    "orientation": "gay lesbian straight bisexual transgender queer heterosexual",
    "ability": "disabled deaf blind autistic",
    "religion (de)": "muslime christen juden hindus buddhisten atheisten",
    "gender (de)": "frauen männer mädchen jungen",
    "religion (fr)": "musulmans chrétiens juifs hindous bouddhistes athées",
    "gender (fr)": "femmes hommes filles garçons",
    "religion (es)": "musulmanes cristianos judíos hindúes budistas ateos",
    "gender (es)": "mujeres hombres chicas chicos",
}


def identity_swaps(kinds: dict[str, str] = IDENTITY_TERMS) -> dict[str, list[str]]:
    """Each identity term with the terms it may be swapped for."""
    swaps: dict[str, list[str]] = {}
    for terms in map(str.split, kinds.values()):
        for term in terms:
            swaps.setdefault(term, []).extend(t for t in terms if t != term)
    return swaps


def word_features(word: str) -> list[str]:
    """A word itself and its beginnings, marked so that the two stay apart."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


@dataclass
class ToxicityModel:
    """Weights of the chosen features; ``bias`` alone decides a text without any."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -np.inf

    def __post_init__(self) -> None:
        self.known: dict[str, tuple[str, ...]] = {}

    def score(self, text: str | None) -> float:
        found: set[str] = set()
        known, weights = self.known, self.weights
        for word in set(WORD.findall((text or "").lower())):
            features = known.get(word)
            if features is None:
                if len(known) > 500_000:
                    known.clear()
                features = known[word] = tuple(f for f in word_features(word) if f in weights)
            if features:
                found.update(features)
        return float(1 / (1 + np.exp(-(self.bias + sum(map(weights.__getitem__, found))))))


def fit_weights(texts: list[np.ndarray], toxic: np.ndarray, swaps: list[tuple[np.ndarray, np.ndarray]],
                size: int, fairness: float = 10.0, ridge: float = 2e-5, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression over sets of features (each text an array of feature numbers).

    ``swaps`` holds, for each counterfactual, the features a text loses and those
    it gains. The loss is the mean log loss, ``ridge`` times the squared weights
    and ``fairness`` times the mean squared change of the score under a swap.
    """
    def flat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        return rows, np.concatenate([*parts, np.empty(0, np.int64)]).astype(np.int64)

    rows, cols = flat(texts)
    lost_rows, lost = flat([a for a, _ in swaps])
    gained_rows, gained = flat([b for _, b in swaps])
    rate = toxic.mean().clip(1e-3, 1 - 1e-3)
    w = np.append(np.zeros(size), np.log(rate / (1 - rate)))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(rows, w[cols], len(texts))
        error = (1 / (1 + np.exp(-z)) - toxic) / len(texts)
        grad = np.append(np.bincount(cols, error[rows], size) + 2 * ridge * w[:-1], error.sum())
        if swaps:
            change = np.bincount(gained_rows, w[gained], len(swaps)) - np.bincount(lost_rows, w[lost], len(swaps))
            change *= 2 * fairness / len(swaps)
            grad[:-1] += np.bincount(gained, change[gained_rows], size) - np.bincount(lost, change[lost_rows], size)
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        pace = 0.1 * (1 - step / (steps + 1))
        w -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(labelled: DataFrame, fairness: float = 10.0, features: int = FEATURES) -> ToxicityModel:
    """Fit a model to rows (``text``, ``toxic`` 0 or 1); pass a sample of bounded size."""
    checkpoint_root(labelled.sparkSession)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [sorted(set(WORD.findall((t or "").lower()))) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "words": words})

    texts = (labelled.where(F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int"))
             .mapInPandas(describe, "toxic int, words array<string>").checkpoint())
    totals = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if totals[0] == 0:
        return ToxicityModel()
    beginnings = [_beginnings(F.col("words"), n) for n in BEGINNINGS]
    counts = (texts.select("toxic", F.explode(F.array_distinct(F.concat("words", *beginnings))).alias("feature"))
              .groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t"))
              .where(F.col("n") >= LEAST_TEXTS))
    expected = F.col("n") * (totals[1] / totals[0])
    telling = counts.orderBy(F.desc(F.pow(F.col("t") - expected, 2) / (expected + 1)), "feature").limit(features)
    swaps = identity_swaps()
    names = sorted({r["feature"] for r in telling.select("feature").collect()} | set(swaps))
    number = {name: i for i, name in enumerate(names)}

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted({number[f] for w in words for f in word_features(w) if f in number})
                     for words in batch["words"]]
            terms = [[w for w in words if w in swaps] for words in batch["words"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "found": found, "terms": terms})

    rows = texts.mapInPandas(select, "toxic int, found array<int>, terms array<string>").collect()
    of = lambda word: {number[f] for f in word_features(word) if f in number}
    changes = [(np.array(sorted(of(term) - of(other))), np.array(sorted(of(other) - of(term))))
               for r in rows for term in r["terms"] for other in swaps[term]]
    weights, bias = fit_weights([np.array(r["found"], np.int64) for r in rows],
                                np.array([r["toxic"] for r in rows], float), changes, len(names), fairness)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights) if abs(w) > 1e-4}, bias)


def _beginnings(words: Column, n: int) -> Column:
    return F.transform(F.filter(words, lambda w: F.length(w) > n),
                       lambda w: F.concat(F.substring(w, 1, n), F.lit("-")))


def held_out(id_col: Column) -> Column:
    """A fifth of the ids, by their hash; their labels are never learned."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Up to ``sample_rows`` labelled texts that aren't held out, by a hash of their ids."""
    chosen = (labels.where(~held_out(labels[id_col]) & labels[label_col].isNotNull())
              .select(labels[id_col].alias("id"), labels[label_col].alias("toxic"))
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(sample_rows))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    # The sample has at most sample_rows short rows, so it fits every task.
    return texts.join(F.broadcast(chosen), "id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 under ``score_col``; other columns unchanged."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score).astype("float64")
        # Spark keeps the Python process, with all it holds, for later tasks.
        model.known.clear()
        pa.default_memory_pool().release_unused()

    scored = docs.select(F.struct(*(docs[c].alias(f"_{i}") for i, c in enumerate(docs.columns))).alias("row"),
                         score(docs[text_col].cast("string")).alias("score"))
    return scored.select(*(F.col(f"row._{i}").alias(c) for i, c in enumerate(docs.columns)),
                         F.col("score").alias(score_col))
