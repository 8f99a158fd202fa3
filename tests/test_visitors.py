"""Tournament visitors planted among local players (all players and teams are invented)."""

from __future__ import annotations

import random

from rinkstats.operators import visitors
from rinkstats.schemas import HISTORY

TOURNAMENT = ("name string, jersey string, team string, gp long, goals long, assists long, season_id int, league_id long")


def stored(name, jersey, team, league):
    return (name, jersey, team, 1, 1, 1, 0, 0, 1.0, 2, 5, "D1", league)


def test_planted_visitors_are_found_and_namesakes_left_alone(spark, scratch):
    draw = random.Random(8)
    word = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n)).title()
    people = [f"{word(6)} {word(8)}" for _ in range(300)]
    teams = [[f"{word(5)} {k}" for k in range(6)] for _ in range(8)]
    # Every name plays in two leagues, with its own number and team in each.
    players = [(name, str(draw.randint(1, 98)), draw.choice(teams[league]), league + 1)
               for name in people for league in draw.sample(range(8), 2)]
    history = [stored(*p) for p in players] + [stored("Spare", None, t, 1) for t in teams[0]]
    exact, misprinted = players[:150], players[150:250]
    lines = [(name.upper(), number, f" {team} ", 3, 2, 1, 9, 100) for name, number, team, _ in exact]
    lines += [(name[:4] + name[5:] if i % 2 else name[:4] + "q" + name[5:], number, team, 3, 2, 1, 9, 100)
              for i, (name, number, team, _) in enumerate(misprinted)]
    local = [(name, "99", "Local Heroes", 1, 0, 0, 9, 100) for name in people[100:300]]
    others = [(f"{word(7)} {word(9)}", "5", teams[0][0], 1, 0, 0, 9, 100) for _ in range(50)]
    odd = [(None, "1", teams[0][0], 1, 0, 0, 9, 100), ("SPARE ", None, teams[0][0], 1, 0, 0, 9, 100), ("", None, None, None, None, None, 9, 100)]
    tournaments = spark.createDataFrame(lines + local + others + odd + lines[:5], TOURNAMENT)
    found = visitors.write_visitors(tournaments, spark.createDataFrame(history, HISTORY), f"{scratch}/v").collect()

    assert len(found) == len(set(lines)) + len(local) + len(others) + 1
    by_line = {(r.name, r.jersey, r.team): r for r in found}
    right = [by_line[line[:3]].player == p[0] and by_line[line[:3]].player_league_id == p[3] for line, p in zip(lines, exact + misprinted)]
    assert sum(right[:150]) >= .99 * 150 and sum(right[150:]) >= .9 * 100
    assert not any(by_line[line[:3]].player for line in local + others)
    assert all((r.player is not None) == (r.probability >= .5) and 0 <= r.probability <= 1 for r in found)
    # Repeated lines count in the figures like any other.
    games = spark.read.parquet(f"{scratch}/v/players").agg({"gp": "sum"}).first()[0]
    assert games == 3 * (sum(right) + 5)


def test_without_rows(spark):
    history, lines = spark.createDataFrame([stored("Ada", "1", "Ants", 1)], HISTORY), spark.createDataFrame(
        [("Bo", "1", "Ants", 1, 1, 1, 9, 100)], TOURNAMENT)
    assert visitors.find_visitors(lines.limit(0), history).count() == 0
    for stored_lines in (history, history.limit(0)):
        (row,) = visitors.find_visitors(lines, stored_lines).collect()
        assert (row.player, row.probability) == (None, 0)
