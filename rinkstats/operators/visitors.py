"""Stored league players among the lines of tournaments.

A visitor's name may be misprinted and shared by others, so the name, the jersey number
and the team are weighed together. How much each tells is learnt from the tables, by
expectation maximisation over two kinds of pairs of a line and a player: the same person
or not. Only how many pairs agree in what matters to that, which is a table of a few rows.

Pairs with similar names that agree in neither number nor team are by far the most. They
are counted as products and never listed: such a line is no visitor anyway.

Names and teams are compared without case, accents and extra white space. A player is a
league and such a name.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkstats.functions.text import fold_name
from rinkstats.session import checkpoint_root

MOST_EDITS = 2
LINE = ["league_id", "season_id", "team", "name", "jersey"]
LEARNING_STEPS = 200


def _folded(rows: DataFrame) -> DataFrame:
    """``rows`` with the folded name (``form``) and team (``club``), without unnamed and substitutes' lines."""
    for column, folded in (("name", "form"), ("team", "club")):
        texts = rows.select(F.col(column).alias("_text")).where(F.col("_text").isNotNull()).distinct()
        rows = rows.join(texts.withColumn(folded, fold_name("_text")), F.col(column) == F.col("_text"), "left").drop("_text")
    return rows.where(F.col("form").isNotNull() & (F.col("form") != "spare"))


def _with_deletions(forms: DataFrame, name: str) -> DataFrame:
    """Every form under itself and under itself less one letter."""
    less_one = F.transform(F.sequence(F.lit(1), F.greatest(F.length("form"), F.lit(1))),
                           lambda i: F.concat(F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, F.length("form"))))
    return forms.select("form", F.explode(F.array_distinct(F.concat(F.array("form"), less_one)))).toDF(name, "_key")


def similar_forms(forms: DataFrame, stored: DataFrame) -> DataFrame:
    """Pairs (``form``, ``stored``) up to two edits apart: all at most one apart, and many at two."""
    near = _with_deletions(forms, "form").join(_with_deletions(stored, "stored"), "_key").select("form", "stored").distinct()
    return near.withColumn("edits", F.levenshtein("form", "stored")).where(F.col("edits") <= MOST_EDITS)


def learn_odds(patterns: dict[tuple[int, int, int], float]) -> dict[tuple[int, int, int], float]:
    """Odds that a pair is one person, by (edits, number, team), from the numbers of such pairs.

    Number and team are 1 where they agree and 0 where they don't; a number of 2 is missing.
    """
    keys = np.array(sorted(patterns), int).reshape(-1, 3)
    pairs = np.array([patterns[tuple(k)] for k in keys.tolist()], float)
    # First guess: one person mostly keeps name, number and team. Each row is a kind of pair.
    shares = [np.array([[.9, .08, .02], [1 / 3] * 3]), np.array([[.1, .9, 1.], [.95, .05, 1.]]), np.array([[.1, .9], [.95, .05]])]
    same = .01

    def chances() -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.prod([s[kind, keys[:, i]] for i, s in enumerate(shares)], 0) for kind in (0, 1))

    for _ in range(LEARNING_STEPS):
        one, other = chances()
        belief = same * one / (same * one + (1 - same) * other)
        same = float(np.clip((pairs * belief).sum() / max(pairs.sum(), 1), 1e-9, 1 - 1e-6))
        for i, share in enumerate(shares):
            for kind, weight in enumerate((pairs * belief, pairs * (1 - belief))):
                known = keys[:, i] < (2 if i == 1 else 3)
                counts = np.bincount(keys[known, i], weight[known], share.shape[1])[:2 if i == 1 else None] + .01
                share[kind, :len(counts)] = counts / counts.sum()
    one, other = chances()
    return {tuple(k): float(o) for k, o in zip(keys.tolist(), same * one / ((1 - same) * other))}


def _odds(table: dict[tuple[int, int, int], float]) -> Column:
    """The learnt odds of a candidate's pattern."""
    listed = F.create_map(*[x for (e, n, t), odds in table.items() for x in (F.lit(f"{e}{n}{t}"), F.lit(odds))])
    return F.try_element_at(listed, F.concat(*[F.col(c).cast("string") for c in ("edits", "number", "club_agrees")]))


def find_visitors(tournaments: DataFrame, history: DataFrame) -> DataFrame:
    """Every distinct named tournament line with the stored player it most likely is.

    ``probability`` is the best candidate's, all candidates and nobody considered; the player
    is given from 0.5 on. A line without candidates has 0.
    """
    checkpoint_root(history.sparkSession)
    lines = _folded(tournaments.select(*LINE).distinct()).withColumn("line", F.monotonically_increasing_id()).checkpoint()
    players = _folded(history.select("league_id", "name", "jersey", "team").distinct()).select(
        F.col("league_id").alias("player_league_id"), F.col("name").alias("player"), F.col("form").alias("stored"),
        F.col("jersey").alias("_jersey"), F.col("club").alias("_club")).checkpoint()
    similar = similar_forms(lines.select("form").distinct(), players.select(F.col("stored").alias("form")).distinct()).checkpoint()

    near = lines.join(similar, "form").select("line", "stored", "edits", "jersey", "club")
    person = ["line", "edits", "stored", "player_league_id"]
    by_number = near.join(players, (near["stored"] == players["stored"]) & (F.col("jersey") == F.col("_jersey"))).select(
        "line", "edits", near["stored"], "player_league_id", F.lit(1).alias("n"), F.lit(0).alias("t"))
    by_club = near.join(players, (near["stored"] == players["stored"]) & (F.col("club") == F.col("_club"))).select(
        "line", "edits", near["stored"], "player_league_id", F.lit(0).alias("n"), F.lit(1).alias("t"))
    unknown = lines.select("line", F.col("jersey").isNull().alias("_unknown"))
    candidates = (by_number.union(by_club).groupBy(*person).agg(F.max("n").alias("n"), F.max("t").alias("club_agrees"))
                  .join(unknown, "line").withColumn("number", F.when(F.col("_unknown"), 2).otherwise(F.col("n"))).checkpoint())

    # All pairs with similar names, by numbers of lines and players; what isn't listed agrees in nothing.
    leagues = players.groupBy("stored").agg(F.count_distinct("player_league_id").alias("_players"))
    totals = (lines.groupBy("form", F.col("jersey").isNull().alias("_unknown")).agg(F.count(F.lit(1)).alias("_lines"))
              .join(similar, "form").join(leagues, "stored").groupBy("edits", "_unknown")
              .agg(F.sum(F.col("_lines") * F.col("_players"))).collect())
    patterns = {(e, n, t): float(c) for e, n, t, c in candidates.groupBy("edits", "number", "club_agrees").count().collect()}
    for edits, missing, total in totals:
        number = 2 if missing else 0
        listed = sum(c for (e, n, _), c in patterns.items() if e == edits and (n == 2) == missing)
        patterns[edits, number, 0] = patterns.get((edits, number, 0), 0) + total - listed

    weighed = candidates.withColumn("odds", _odds(learn_odds(patterns)) if patterns else F.lit(0.0))
    best = weighed.groupBy("line").agg(F.sum("odds").alias("_all"), F.max(
        F.struct("odds", -F.col("player_league_id"), "stored")).alias("_best")).select(
        "line", (F.col("_best.odds") / (1 + F.col("_all"))).alias("_chance"),
        (-F.col("_best.col2")).alias("_league"), F.col("_best.stored").alias("_form"))
    spelling = players.groupBy(F.col("player_league_id").alias("_league"), F.col("stored").alias("_form")).agg(
        F.min("player").alias("player"))
    sure = F.col("_chance") >= .5
    return lines.join(best.join(spelling, ["_league", "_form"]), "line", "left").select(
        *LINE, F.when(sure, F.col("_league")).alias("player_league_id"), F.when(sure, F.col("player")).alias("player"),
        F.coalesce("_chance", F.lit(0.0)).alias("probability"))


def write_visitors(tournaments: DataFrame, history: DataFrame, path: str) -> DataFrame:
    """Write the lines with their players to ``path``/lines, and each player's tournament games, goals
    and assists to ``path``/players."""
    find_visitors(tournaments, history).write.parquet(f"{path}/lines")
    found = history.sparkSession.read.parquet(f"{path}/lines")
    known = found.where(F.col("player").isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in LINE], "player_league_id", "player")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE]
    (tournaments.join(known, same).groupBy("player_league_id", "player")
     .agg(*[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("gp", "goals", "assists")]).write.parquet(f"{path}/players"))
    return found
