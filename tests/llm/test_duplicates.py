"""Duplicate operators against brute force over small made-up tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from rinkstats.llm import exact_copies, vector_links, weighted_minhash


def test_exact_copies(spark):
    rows = [(1, "a", 7), (5, "a", 8), (3, None, 1), (4, "", 2), (6, "A", 3), (6, "A", 3), (None, "a", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id int")
    found = exact_copies.mark_copies(docs, keep="largest").collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    assert (by_id[1].keep_id, by_id[1].group_size, by_id[1].kept) == (5, 3, False)
    assert by_id[5].kept and by_id[4].kept and by_id[3].keep_id == 4 and by_id[None].keep_id == 5
    assert by_id[6].text_sha256 == hashlib.sha256(b"A").hexdigest()
    assert exact_copies.mark_copies(docs).where("doc_id = 1").first().kept
    kept = exact_copies.drop_copies(docs, keep="largest")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(4, "", 2), (5, "a", 8), (6, "A", 3)]
    assert exact_copies.mark_copies(docs.limit(0)).count() == 0


def similarity(a: str, b: str) -> float:
    runs = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.lower().split(), b.lower().split())]
    return len(runs[0] & runs[1]) / len(runs[0] | runs[1])


def groups_by_hand(texts: dict[int, str]) -> dict[int, int]:
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and texts[i].split() and texts[j].split() and similarity(texts[i], texts[j]) >= 0.8:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark):
    chance = random.Random(4)
    words = [f"w{i}" for i in range(4000)]
    texts = {}
    for base in range(12):
        original = chance.choices(words, k=200)
        for copy in range(10):
            changed = original.copy()
            for _ in range(copy // 2):
                changed[chance.randrange(200)] = chance.choice(words)
            texts[len(texts)] = " ".join(changed)
    texts |= {500: "", 501: "one two", 502: "One two", 503: "one two three", 504: "same " * 90}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "one two", "x"), (505, None, "x")],
                                 "doc_id long, text string, id string")
    found = {r.doc_id: r for r in weighted_minhash.near_duplicates(docs).collect()}
    by_hand = groups_by_hand(texts)
    assert {i: found[i].group_id for i in texts} == by_hand
    assert found[505].kept and found[505].group_size == 1 and found[None].group_id is None
    assert weighted_minhash.near_duplicates(docs.limit(0)).count() == 0


def test_registers_estimate_the_similarity():
    a, b = np.arange(1, 901, dtype=np.uint64), np.arange(101, 1001, dtype=np.uint64)
    spread = [weighted_minhash._mix(x) for x in (a, b)]
    left, right = weighted_minhash.signatures(spread)
    assert abs((left == right).mean() - 0.8) < 0.12


def test_large_bands_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(weighted_minhash, "BLOCK", 3)
    test_near_duplicates_equal_brute_force(spark)


def check_vectors(spark, rows):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, v string")
    found = {r.vec_id: r for r in vector_links.link_table(table).collect()}
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    near = {i: {j for j, b in usable.items() if j != i and len(a) == len(b)
                and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95} for i, a in usable.items()}
    assert len(found) == len(rows)
    for i, _ in rows:
        reached, ahead = {i}, [i]
        while ahead:
            new = near.get(ahead.pop(), set()) - reached
            reached |= new
            ahead += new
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(near.get(i, ())), min(reached), i == min(reached))


def test_vector_links_equal_brute_force(spark, monkeypatch):
    chance = np.random.default_rng(3)
    rows = []
    for _ in range(25):
        centre = chance.standard_normal(48)
        for _ in range(6):
            rows.append((len(rows), (centre + chance.standard_normal(48) * 0.2).tolist()))
    rows += [(900, rows[0][1]), (901, None), (902, []), (903, [0.0] * 48), (904, [None, *rows[0][1][1:]]),
             (905, [float("nan"), *rows[0][1][1:]]), (906, [float("inf"), *rows[0][1][1:]]), (907, [1.0, 0.0]), (908, [2.0, 0.0])]
    check_vectors(spark, rows)
    monkeypatch.setattr(vector_links, "BLOCK", 4)
    check_vectors(spark, rows)
