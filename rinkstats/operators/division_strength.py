"""How easy scoring is in each division and season, whoever plays there.

Points per game are explained by a level of the player plus an effect of the cell
(league, season and division), fitted by least squares weighted with games. The
cells' effects follow from the players' levels, so only those are solved for, by
conjugate gradients.

Cells are dealt out in blocks of neighbours, which share most of their players, and
a block is written once, as one row. Each step sends a block one value for each of
its players and gets one back, however many of its cells they played in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkstats.functions.columns import zero_if_null
from rinkstats.functions.text import fold_name
from rinkstats.llm.local_groups import unite
from rinkstats.operators.comparison import CELL
from rinkstats.operators.components import linked_components
from rinkstats.session import checkpoint_root

# The squared residual, relative to the squared points, at which the fit ends.
TOLERANCE = 1e-22
# Rows of a player in a cell that make up a block, at 16 bytes each.
BLOCK_ROWS = 250_000

PER_PLAYER = {"player": "long", "games": "double", "points": "double", "expected": "double", "linked": "long"}
PER_CELL = {"cell": "long", "cell_games": "double", "cell_points": "double", "member": "long"}
BLOCK = ", ".join(["block int", *(f"{name} array<{kind}>" for name, kind in (PER_PLAYER | PER_CELL).items()),
                   "who binary", "place binary", "g binary"])


def _as_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for all rows of a task: its players, its cells, and who played how much where."""
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    rows = pd.concat(parts)
    g, p = rows["g"].to_numpy(float), rows["p"].to_numpy(float)
    player, who = np.unique(rows["player"], return_inverse=True)
    cell, first, place = np.unique(rows["cell"], return_index=True, return_inverse=True)
    cell_games, cell_points = np.bincount(place, g), np.bincount(place, p)
    linked = np.arange(len(player))
    unite(linked, who, who[first][place])
    yield pd.DataFrame([{
        "block": rows["block"].iat[0], "player": player, "games": np.bincount(who, g), "points": np.bincount(who, p),
        "expected": np.bincount(who, g * (cell_points / cell_games)[place]), "linked": player[linked],
        "cell": cell, "cell_games": cell_games, "cell_points": cell_points, "member": player[who[first]],
        "who": who.astype(np.int32).tobytes(), "place": place.astype(np.int32).tobytes(), "g": g.tobytes()}])


def _cell_sums(values: pd.DataFrame, block: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per cell the sum over its players of games times the player's value; and the block's ``who``, ``place`` and ``g``."""
    who, place = np.frombuffer(block["who"], np.int32), np.frombuffer(block["place"], np.int32)
    g = np.frombuffer(block["g"])
    value = values.sort_values("player")["value"].to_numpy()
    return np.bincount(place, g * value[who]), who, place, g


def _through_cells(values: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    """Per player the sum over the block's cells of games times the cell's mean value."""
    block = blocks.iloc[0]
    sums, who, place, g = _cell_sums(values, block)
    return pd.DataFrame({"player": block["player"], "back": np.bincount(who, g * (sums / block["cell_games"])[place])})


def _effects(values: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    """Per cell the points per game that its players' levels leave unexplained."""
    block = blocks.iloc[0]
    sums, *_ = _cell_sums(values, block)
    return pd.DataFrame({"cell": block["cell"], "effect": (block["cell_points"] - sums) / block["cell_games"]})


def _cell_effects(blocks: DataFrame, seats: DataFrame) -> DataFrame:
    """(cell, effect); the effects of linked cells are right up to a common shift.

    ``seats`` has a row for each player of each block.
    """
    places = seats.select("block", "player")
    contents = blocks.select(F.col("block").alias("at"), "player", "cell", "cell_games", "cell_points", "who", "place", "g").groupBy("at")

    def ask(state: DataFrame, value: str, answer: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        """The blocks' answers to a value of each player."""
        sent = places.join(state.select("player", F.col(value).alias("value")), "player")
        return sent.groupBy("block").cogroup(contents).applyInPandas(answer, schema)

    def with_image(state: DataFrame) -> DataFrame:
        """Add ``q``, the equations' matrix applied to the direction ``d``."""
        back = ask(state, "d", _through_cells, "player long, back double").groupBy("player").agg(F.sum("back").alias("back"))
        return state.join(back, "player").select(*state.columns, (F.col("w") * F.col("d") - F.col("back")).alias("q")).checkpoint()

    state = (seats.groupBy("player").agg(F.sum("games").alias("w"), F.sum("points").alias("points"), F.sum("expected").alias("expected"))
             .select("player", "w", "points", F.lit(0.0).alias("x"), (F.col("points") - F.col("expected")).alias("r"))
             .withColumn("d", F.col("r") / F.col("w")))
    products = [F.sum(a * b / F.col("w")) for a, b in (
        (F.col("r"), F.col("r")), (F.col("r"), F.col("q")), (F.col("q"), F.col("q")), (F.col("points"), F.col("points")))]
    while True:
        state = with_image(state)
        rr, rq, qq, scale, dq = state.agg(*products, F.sum(F.col("d") * F.col("q"))).first()
        if not rr or rr <= TOLERANCE * scale or dq <= 0:
            return ask(state, "x", _effects, "cell long, effect double")
        step = rr / dq
        turn = max(rr - 2 * step * rq + step * step * qq, 0.0) / rr
        r = F.col("r") - step * F.col("q")
        state = state.select("player", "w", "points", (F.col("x") + step * F.col("d")).alias("x"), r.alias("r"),
                             (r / F.col("w") + turn * F.col("d")).alias("d"))


def division_strength(history: DataFrame) -> DataFrame:
    """Per league, season and division the points per game an average player would score there.

    Only cells linked by shared players, also through other cells, can be compared; each such
    group is set to its own points per game. Unnamed lines, substitutes and players without
    games are left out, and a cell without any other player has no row. Players of a single
    cell count towards their group's average but not towards differences between cells.
    """
    checkpoint_root(history.sparkSession)
    points = zero_if_null(F.col("goals")) + zero_if_null(F.col("assists"))
    sums = (history.where(F.col("name").isNotNull()).groupBy("name", *CELL)
            .agg(F.sum(zero_if_null(F.col("gp"))).alias("g"), F.sum(points).alias("p")).where(F.col("g") > 0).checkpoint())
    # Numbered first: Spark would otherwise fold the name of every row of ``sums``.
    players = (sums.groupBy("name").agg((F.count(F.lit(1)) > 1).alias("moved")).withColumn("player", F.monotonically_increasing_id())
               .where(~fold_name("name").eqNullSafe("spare")).checkpoint())
    played = sums.join(players, "name").select("player", "moved", *CELL, "g", "p").checkpoint()
    # Numbered in order, so that neighbours in number are cells of one league.
    cells = (played.groupBy(*CELL).agg(F.sum("g").alias("g"), F.sum("p").alias("p"), F.count(F.lit(1)).alias("players"))
             .sort(*CELL).withColumn("cell", F.monotonically_increasing_id()).checkpoint())
    shared = played.where("moved").join(cells.select(*CELL, "cell"), CELL).select("player", "cell", "g", "p").checkpoint()
    blocks = (shared.repartitionByRange(shared.count() // BLOCK_ROWS + 1, "cell").withColumn("block", F.spark_partition_id())
              .mapInPandas(_as_block, BLOCK).checkpoint())
    seats = blocks.select("block", F.inline(F.arrays_zip(*PER_PLAYER))).checkpoint()

    components = linked_components(seats.select(F.col("player").alias("a"), F.col("linked").alias("b")))
    linked = (blocks.select(F.inline(F.arrays_zip("cell", "member"))).join(components.withColumnRenamed("node", "member"), "member", "left")
              .select("cell", F.coalesce("component", "member").alias("component")))
    fitted = (cells.join(_cell_effects(blocks, seats), "cell", "left").join(linked, "cell", "left")
              .withColumn("effect", F.coalesce("effect", F.lit(0.0)))
              .withColumn("linked_group", F.coalesce("component", -1 - F.col("cell"))).checkpoint())
    groups = fitted.groupBy("linked_group").agg(
        ((F.sum("p") - F.sum(F.col("g") * F.col("effect"))) / F.sum("g")).alias("shift"), F.count(F.lit(1)).alias("linked_cells"))
    return fitted.join(groups, "linked_group").select(
        *CELL, (F.col("effect") + F.col("shift")).alias("scoring"), "players", "linked_cells", "linked_group")
