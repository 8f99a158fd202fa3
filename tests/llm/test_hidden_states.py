"""The hidden Markov language model: exact likelihoods, sums to one, held-out texts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkstats.llm import hidden_states
from rinkstats.llm.hidden_states import Model


def small_model():
    return Model(np.array([.7, .3]), np.array([[.8, .2], [.4, .6]]), np.array([[.5, .1], [.3, .3], [.2, .6]]))


def by_all_paths(run, model):
    """Probability of ``run`` and of each path of states."""
    paths = {}
    for path in itertools.product(range(2), repeat=len(run)):
        p = model.start[path[0]] * model.emits[run[0], path[0]]
        for a, b, token in zip(path, path[1:], run[1:]):
            p *= model.moves[a, b] * model.emits[token, b]
        paths[path] = p
    return paths


def test_forward_recursion_equals_the_sum_over_all_paths():
    model = small_model()
    runs = [np.array(r) for r in ([0], [2, 1], [0, 1, 2, 2, 0, 1], [1, 1, 1])]
    want = [math.log10(sum(by_all_paths(r, model).values())) for r in runs]
    assert hidden_states.log_likelihoods(runs, model) == pytest.approx(want)


def test_expected_counts_equal_the_sum_over_all_paths():
    model = small_model()
    runs = [np.array(r) for r in ([0], [2, 1], [0, 1, 2, 2, 0, 1])]
    want = np.zeros((3 + 2 + 1, 2))
    for run in runs:
        paths = by_all_paths(run, model)
        for path, p in paths.items():
            p /= sum(paths.values())
            want[5, path[0]] += p
            for token, state in zip(run, path):
                want[token, state] += p
            for a, b in zip(path, path[1:]):
                want[3 + a, b] += p
    assert hidden_states.expected_counts(runs, model) == pytest.approx(want)


def texts(n, seed):
    """Two invented languages, with rare words and a few odd texts."""
    draw = random.Random(seed)
    words = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou"] for end in ("lo", "sch")]
    made = [" ".join(draw.choices(draw.choice(words), k=draw.randint(1, 60)) + [f"r{draw.randint(0, 4000)}"]) for _ in range(n)]
    return made + ["", None, "BALO balo\tbalo x É", "balo " * 30_000, made[0], made[0]]


def test_scores(spark):
    rows = list(enumerate(texts(400, 1))) + [(3, "balo dalo r1 r1"), (3, "balo dalo r1 r1"), (None, "falo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("x")).withColumn("copy", F.lit(1))
    training = F.coalesce(F.col("doc_id") % 5 != 2, F.lit(True))
    found = hidden_states.score_texts(docs.repartition(3), training).collect()
    assert len(found) == len(rows)

    split = [(i, (t or "").encode().lower().split() + [None]) for i, t in rows]
    counts = Counter(w for i, ws in split if i is None or i % 5 != 2 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((i if i is not None else -1, len(ws), sum(counts[w] > 0 for w in ws), total,
                   round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), 4)) for i, ws in split)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4))
                  for r in found) == want
    held = [r for r in found if r.doc_id is not None and r.doc_id % 5 == 2 and r.n_tokens > 5]
    # Words of one language follow each other, which word counts alone don't know.
    assert sum(r.score for r in held) > .92 * sum(r.base_score for r in held)
    assert sum(r.score > r.base_score for r in held) > .95 * len(held)


def test_words_and_one_unseen_word_add_up_to_one(spark):
    docs = spark.createDataFrame([(t,) for t in texts(300, 2)], "text string")
    counts = hidden_states.word_counts(docs)
    known = hidden_states.vocabulary(counts, docs.count())
    model = hidden_states.first_model(known)
    ids = hidden_states.ClassIds(known.words)
    within = np.zeros(known.end + 1)
    for word, n in counts.collect():
        at = ids[bytes(word)]
        within[at] += 1 if at < len(known.words) else (n + 1) / known.mass[at]
    endings = slice(len(known.words), known.end)
    assert within[endings] + 1 / known.mass[endings] == pytest.approx(1)
    assert within[:len(known.words)] == pytest.approx(1)
    assert model.emits.sum(0) == pytest.approx(1)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in hidden_states.score_texts(docs, F.lit(False)).collect()}
    assert (found[1].n_tokens, found[1].n_known, found[1].base_score) == (3, 0, 0.0)
    assert all(math.isfinite(r.score) for r in found.values())
    assert hidden_states.score_texts(docs.limit(0), F.lit(True)).count() == 0
