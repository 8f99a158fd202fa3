"""The conversation trie against a plain trie that keeps every member."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from rinkstats.llm import turn_trie


def brute_force(rows):
    """Nodes as a dictionary from turn sequences to members."""
    first = lambda value: (value is not None, value or 0)
    original = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], first(r[1]), r[2] or "", r[3] or "")):
        original.setdefault(conv, []).append((role or "", text or ""))
    members, ends = {}, {}
    for conv, own in original.items():
        taken = zlib.crc32(str(conv).encode()) % 4
        rebuilt = tuple(original.get(conv - conv % 20, [])[:taken] + own[taken:])
        for depth in range(len(rebuilt) + 1):
            members.setdefault(rebuilt[:depth], []).append(conv)
        ends.setdefault(rebuilt, []).append(conv)
    found = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len([w for w in re.split("[\x20\x09-\x0d]+", n[-1][1]) if w]) for n in below if n)
        listed = ",".join(map(str, sorted(ends.get(node, []))))
        found.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                   sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(listed.encode()).hexdigest()))
    return found, len(members)


def trie(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return turn_trie.build_trie(turn_trie.with_shared_openings(turn_trie.ordered_turns(table)))


def test_equals_a_plain_trie(spark):
    draw = random.Random(5)
    # Made-up chat turns.
    lines = ["hello there", "one two three", "", None, "yes", "a\tb\nc", "é è"]
    rows = [(conv, turn if draw.random() < .9 else None, draw.choice(["user", "assistant", None]), draw.choice(lines))
            for conv in range(0, 90) if conv % 17 for turn in range(draw.choice([1, 2, 3, 5]))]
    # Copies of one conversation, a long one, repeated rows, and a family without its first conversation.
    rows += [(conv, turn, "user", f"copy {turn}") for conv in range(200, 240) for turn in range(4)]
    rows += [(300, turn, "user", f"t{turn} x y") for turn in range(60)]
    rows += rows[:5] + [(20_011, 0, "user", "alone"), (19_999, 0, "user", "alone")]
    found = trie(spark, rows).collect()
    want, nodes = brute_force(rows)
    assert len(found) == nodes
    assert {tuple(r) for r in found} == want


def test_no_rows_and_no_id(spark):
    assert trie(spark, [(None, 0, "user", "x")]).count() == 0


def test_long_end_lists_are_hashed_in_order(spark):
    ids = spark.range(0, 70_000, 3).selectExpr("id as conv_id", "cast('n' as binary) as node")
    (row,) = turn_trie.end_lists(ids.repartition(5)).collect()
    assert row.ends_sha256 == hashlib.sha256(",".join(map(str, range(0, 70_000, 3))).encode()).hexdigest()
