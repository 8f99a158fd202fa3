"""Player turnover against exact sets (all players are invented)."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from rinkstats.operators import turnover
from tests.rows import history


def exact(rows):
    """Span -> (players, new, returning, lost) from sets of (league, name)."""
    seasons = {}
    for league, season, name in rows:
        seasons.setdefault(season, set()).update([(league, name)] if name is not None else [])
    order, found = sorted(seasons), {}
    for i, first in enumerate(order):
        earlier = set().union(*(seasons[s] for s in order[:i]))
        last = seasons[order[i - 1]] if i else set()
        for j in range(i, len(order)):
            span = set().union(*(seasons[s] for s in order[i:j + 1]))
            found[first, order[j]] = (len(span), len(span - earlier), len((span & earlier) - last), len(last - span))
    return found


def answers(found):
    return {(r[0], r[1]): tuple(r)[2:] for r in found.collect()}


def test_small_spans_are_exact(spark, scratch):
    draw = random.Random(1)
    rows = [(f"n{draw.randint(0, 40)}" if draw.random() < .9 else None, "1", "Ants", 1, 1, 1, 0, 0, 1.0, 2,
             draw.choice([3, 4, 9, 12, 13]), "D1", draw.randint(1, 2)) for _ in range(200)]
    rows += [(None, "1", "Ants", 1, 1, 1, 0, 0, 1.0, 2, 20, "D1", 1)]
    found = answers(turnover.write_turnover(history(spark, rows), f"{scratch}/sketches"))
    assert found == exact([(r[12], r[10], r[0]) for r in rows])
    assert turnover.player_turnover(turnover.season_sketches(history(spark).limit(0))).count() == 0


def test_error_on_many_players(spark):
    # 400,000 players, a third of whom play in each of eight seasons.
    people = spark.range(400_000).select(F.col("id").cast("string").alias("name"), F.explode(F.sequence(F.lit(1), F.lit(8))).alias("season_id"))
    lines = people.where(F.xxhash64("name", "season_id") % 3 == 0).withColumn("league_id", F.lit(1))
    found = answers(turnover.player_turnover(turnover.season_sketches(lines)))
    want = exact((1, r.season_id, r.name) for r in lines.collect())
    for span, numbers in want.items():
        assert found[span] == pytest.approx(numbers, abs=.05 * numbers[0])


def test_stored_history(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "player_history.parquet"))
    want = exact(tuple(r) for r in lines.select("league_id", "season_id", "name").collect())
    assert answers(turnover.player_turnover(turnover.season_sketches(lines))) == want
