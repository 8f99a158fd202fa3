"""Changes between fetches, closest teammates and division-adjusted careers (all players are invented)."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import permutations

from rinkstats.operators import between_fetches, comparison
from tests.oracle import assert_same_rows
from tests.rows import history

HEAD = "<tr><th colspan=5>Stats</th></tr><tr><th>Name</th><th>Team</th><th>GP</th><th>Goals</th><th>Ass.</th></tr>"
URL = "https://a.example/stats/players?league=1&season=5&level=10"


def page(*lines):
    return f"<table>{HEAD}" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in line) + "</tr>" for line in lines) + "</table>"


def test_changes_between_fetches(spark):
    day = lambda n: dt.datetime(2026, 9, n)
    ada, bo = ("Ada", "Ants", 3, 2, 1), ("Bo", "", 1, 0, 0)
    fetches = [
        (7, URL, day(1), 200, page(ada, ada, ("Ada", "Ants", 1, 0, 0))),      # a repeated line counts once: 4, 2, 1
        (3, URL, day(2), 503, None), (4, URL, day(3), 200, "<p>down</p>"),    # passed over
        (2, URL, day(4), 200, page(("Ada", "Ants", 6, 2, 1), bo)),            # arrived before the first
        (5, URL, day(5), 200, page(("Ada", "Ants", 6, 1, 1), bo)),            # taken at the same time as the next
        (6, URL, day(5), 200, page()),                                        # everybody vanishes
        (8, URL, day(6), 200, page(bo, ("", "Ants", 9, 9, 9))),
        (9, URL.replace("season=5", "season=4"), day(6), 200, page(ada)),
    ]
    want = {(2, "Ada", "Ants", 2, 0, 0, day(1)), (2, "Bo", None, 1, 0, 0, day(1)), (5, "Ada", "Ants", 0, -1, 0, day(4)),
            (6, "Ada", "Ants", -6, -1, -1, day(5)), (6, "Bo", None, -1, 0, 0, day(5)), (8, "Bo", None, 1, 0, 0, day(5))}
    kind = "fetch_id long, url string, fetched_at timestamp, status int, html string"
    for order in (fetches, fetches[::-1]):
        found = between_fetches.stats_between_fetches(spark.createDataFrame(order, kind)).collect()
        assert {(r.fetch_id, r.name, r.team, r.gp, r.goals, r.assists, r.since) for r in found} == want
        assert {(r.league_id, r.season_id, r.division_id) for r in found} == {(1, 5, "10")}


def test_closest_teammates_equal_brute_force(spark):
    draw = random.Random(2)
    names = ["Ada", "ada", "Bo", "Cy", "Émile", "Di", "Spare", " SPÁRE ", None, "Eve", "Fay"]
    rows = [(draw.choice(names), "1", draw.choice(["Ants", "Bees", None]), 1, 1, 1, 0, 0, 1.0, 2, draw.randint(1, 9), "D1", 1)
            for _ in range(150)] + [("Solo", "1", "Alone", 1, 1, 1, 0, 0, 1.0, 2, 1, "D1", 1)]
    rosters = {}
    for r in rows:
        if r[2] and r[0] and "sp" not in r[0].lower():
            rosters.setdefault((r[10], r[2]), set()).add(r[0])
    shared = {}
    for roster in rosters.values():
        for a, b in permutations(roster, 2):
            shared.setdefault(a, {}).setdefault(b, 0)
            shared[a][b] += 1
    want = {(a, *min(((b, n) for b, n in of.items()), key=lambda x: (-x[1], x[0])), len(of)) for a, of in shared.items()}
    found = {tuple(r) for r in comparison.closest_teammates(history(spark, rows)).collect()}
    assert found == want
    # If A's teammate is B, B's own shares at least as many rosters.
    most = {r[0]: r[2] for r in found}
    assert all(most[r[1]] >= r[2] for r in found)


def test_division_adjusted_careers(spark, sf001, odd):
    rows = [("Ada", "1", "Ants", 10, 15, 5, 0, 0, 2.0, 20, 1, "D1", 1), ("Bo", "1", "Ants", 10, None, None, 0, 0, 0.0, 0, 1, "D1", 1),
            (None, "1", "Ants", 20, 20, 0, 0, 0, 1.0, 20, 1, "D1", 1), ("Cy", "1", "Ants", None, 3, 0, 0, 0, None, 3, 2, "D1", 1)]
    found = {r.name: tuple(r)[1:] for r in comparison.division_adjusted_careers(history(spark, rows)).collect()}
    assert found == {"Ada": (10, 20, 10.0, 2.0), "Bo": (10, 0, 10.0, 0.0), "Cy": (0, 3, 0.0, None)}
    for folder in (sf001, odd):
        table = spark.read.parquet(os.path.join(folder, "player_history.parquet"))
        assert_same_rows(comparison.division_adjusted_careers(table), folder, comparison.DIVISION_ADJUSTED_SQL)
