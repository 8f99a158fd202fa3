"""Scoring in each division, compared with a dense least-squares solution and planted strengths (players are invented)."""

from __future__ import annotations

import random

import numpy as np

from rinkstats.operators import division_strength as module
from rinkstats.operators.division_strength import division_strength
from tests.rows import history


def line(name, games, goals, assists, season, division, league=1):
    return name, "1", "Ants", games, goals, assists, 0, 0, 1.0, 0, season, division, league


def strengths(spark, rows):
    return {(r.league_id, r.season_id, r.division): r for r in division_strength(history(spark, rows)).collect()}


def dense_solution(rows):
    """Scoring per cell, groups of linked cells and players per cell, solved as one dense system."""
    sums = {}
    for r in rows:
        if r[0] and r[0].strip().lower() != "spare":
            g, p = sums.get((r[0], (r[12], r[10], r[11])), (0, 0))
            sums[r[0], (r[12], r[10], r[11])] = g + (r[3] or 0), p + (r[4] or 0) + (r[5] or 0)
    sums = {k: v for k, v in sums.items() if v[0] > 0}
    names, cells = (sorted({k[i] for k in sums}) for i in (0, 1))
    a, y = np.zeros((len(sums), len(names) + len(cells))), np.zeros(len(sums))
    group = {c: {c} for c in cells}
    for i, ((name, cell), (g, p)) in enumerate(sums.items()):
        a[i, names.index(name)] = a[i, len(names) + cells.index(cell)] = g ** 0.5
        y[i] = p / g ** 0.5
        for other in [c for n, c in sums if n == name]:
            joined = group[cell] | group[other]
            for c in joined:
                group[c] = joined
    b = dict(zip(cells, np.linalg.lstsq(a, y, rcond=None)[0][len(names):]))
    found = {}
    for cell in cells:
        inside = [(c, g, p) for (_, c), (g, p) in sums.items() if c in group[cell]]
        shift = sum(p - g * b[c] for c, g, p in inside) / sum(g for _, g, _ in inside)
        found[cell] = b[cell] + shift, frozenset(group[cell]), sum(c == cell for c, _, _ in inside)
    return found


def test_equals_a_dense_solution(spark):
    draw = random.Random(4)
    # Two leagues without common players, a cell of its own, substitutes and lines without games or name.
    rows = [line(f"{league}{draw.randint(1, 25)}", draw.choice([None, 0, 3, 9, 20]), draw.choice([None, 0, 4, 15]), draw.randint(0, 9),
                 draw.randint(1, 5), draw.choice(["D1", "D2"]), league) for league in (1, 2) for _ in range(90)]
    rows += [line("Solo", 10, 5, 0, 9, "D9"), line(" SpARE ", 9, 9, 9, 1, "D1"), line("Spare", 9, 9, 9, 1, "D1", 2),
             line(None, 9, 9, 9, 2, "D1"), line("Spare", 5, 5, 5, 8, "D8"), rows[0]]
    want, found = dense_solution(rows), strengths(spark, rows)
    assert found.keys() == want.keys()
    for cell, (scoring, group, players) in want.items():
        assert abs(found[cell].scoring - scoring) < 1e-8
        assert (found[cell].players, found[cell].linked_cells) == (players, len(group))
        assert {c for c in found if found[c].linked_group == found[cell].linked_group} == group

    # Players of one cell only move a group as a whole.
    cells_of = {}
    for r in rows:
        if r[3]:
            cells_of.setdefault(r[0], set()).add((r[12], r[10], r[11]))
    fewer = strengths(spark, [r for r in rows if len(cells_of.get(r[0], ())) > 1])
    for a in fewer:
        b = next(c for c in fewer if fewer[c].linked_group == fewer[a].linked_group)
        assert abs((fewer[a].scoring - fewer[b].scoring) - (found[a].scoring - found[b].scoring)) < 1e-8


def test_cells_dealt_out_in_blocks_give_the_same_fit(spark, monkeypatch):
    draw = random.Random(7)
    rows = [line(f"{league}{draw.randint(1, 15)}", draw.randint(1, 20), draw.randint(0, 9), 0, draw.randint(1, 4), "D1", league)
            for league in (1, 2) for _ in range(60)]
    whole = strengths(spark, rows)
    monkeypatch.setattr(module, "BLOCK_ROWS", 15)
    dealt = strengths(spark, rows)
    assert dealt.keys() == whole.keys() and {r.linked_cells for r in dealt.values()} == {4}
    assert all(abs(dealt[cell].scoring - whole[cell].scoring) < 1e-8 for cell in whole)


def test_strong_players_do_not_make_a_division_look_easy(spark):
    # Ada scores 3 a game more than Bo everywhere; D2 is easier by exactly 1 a game, yet D1 has more of Ada.
    rows = [line("Ada", 30, 120, 0, 1, "D1"), line("Ada", 10, 50, 0, 1, "D2"), line("Bo", 10, 10, 0, 1, "D1"), line("Bo", 30, 60, 0, 1, "D2")]
    found = strengths(spark, rows)
    assert abs(found[1, 1, "D2"].scoring - found[1, 1, "D1"].scoring - 1) < 1e-9


def test_without_shared_players_or_lines(spark):
    found = strengths(spark, [line("Ada", 10, 5, 0, 1, "D1"), line("Bo", 4, 8, 0, 2, "D1")])
    assert {k: (v.scoring, v.players, v.linked_cells) for k, v in found.items()} == {(1, 1, "D1"): (0.5, 1, 1), (1, 2, "D1"): (2.0, 1, 1)}
    assert strengths(spark, []) == {}
