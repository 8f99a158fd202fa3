"""The filter audit against a plain run of every order over every document."""

from __future__ import annotations

import random
import re
from itertools import permutations

from rinkstats.llm import filter_audit

FAILS = {
    "A": lambda text, words: len(words) < 50,
    "B": lambda text, words: 100 * len(set(words)) < 65 * len(words),
    "C": lambda text, words: 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
    "D": lambda text, words: bool(re.search("[#$%&*|]", text)),
}


def brute_force(docs, labels):
    """Every order applied one filter at a time."""
    failed = []
    for doc_id, text, source in docs:
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        bad = {name for name, test in FAILS.items() if test(text, words)}
        if doc_id is not None and any(o is not None and o < doc_id and (t or "") == text for o, t, _ in docs):
            bad.add("E")
        own = [(q, t) for i, q, t in labels if i is not None and i == doc_id]
        failed.append((source or "", bad, any(q == 1 for q, _ in own), any(t == 1 for _, t in own)))
    rows, removed_in_all = set(), {}
    parts = {f[0] for f in failed}
    for part in parts:
        for order in permutations("ABCDE"):
            left = [f for f in failed if f[0] == part]
            everything = left
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
                rows.add((part, "".join(order), step, len(left), len(gone),
                          sum(name in f[1] for f in everything) - len(gone),
                          sum(f[1] == {name} for f in everything), sum(f[2] for f in gone), sum(f[3] for f in gone)))
    return {(*r, removed_in_all[r[0], r[1][r[2] - 1]]) for r in rows}


def frames(spark, docs, labels):
    return (spark.createDataFrame(docs, "doc_id long, text string, source string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_equals_every_order_run_by_hand(spark):
    draw = random.Random(3)
    words = ["ice", "puck", "Goal", "NET", "stick", "a|b", "rink", "team", "é", "50%"]
    docs = [(i, " ".join(draw.choices(words[:draw.choice([4, 7, 10])] + [f"w{n}" for n in range(draw.choice([0, 80]))],
                                      k=draw.choice([5, 60, 90]))), draw.choice(["x", "y", None])) for i in range(120)]
    docs += [(1000 + i, docs[i % 7][1], "x") for i in range(60)]
    docs += [(2000, None, "y"), (2001, "", "y"), (2002, " \t\n ", None), (2003, "long " * 50_000, "x"),
             (None, docs[0][1], "y"), (None, docs[0][1], "y"), (7, docs[7][1], "x"), (7, "other text", "y")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 130, 2)] + [(4, 1, 0), (None, 1, 1)]
    found = filter_audit.audit_filters(*frames(spark, docs, labels)).collect()
    assert len(found) == 3 * 600
    assert {tuple(r) for r in found} == brute_force(docs, labels)


def test_other_columns_and_no_rows(spark):
    docs, labels = frames(spark, [(1, "A B", "s"), (2, "A B", "s")], [(2, 1, 1)])
    clashing = docs.selectExpr("*", "1 as id", "2 as part", "3 as bits", "4 as quality", "5 as n")
    assert set(filter_audit.audit_filters(clashing, labels).collect()) == set(filter_audit.audit_filters(docs, labels).collect())
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
