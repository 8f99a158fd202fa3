"""Players of any span of seasons, and how many were new, came back or were lost.

Distinct players can't be added up over seasons, so each league and season keeps a
theta sketch: a sample of the hashes of its players, from which unions, intersections
and differences of such sets can be counted too. The sketches have a fixed size
however many lines there are, and any span is answered from them alone.

A player is a league and an exact printed name. With ``2**SIZE`` hashes a sketch is
exact up to 65,536 players, and off by about 0.4% beyond; a part of a far larger set,
such as one season's players among those of all years, is off by more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIZE = 16


def season_sketches(history: DataFrame) -> DataFrame:
    """Per league and season the sketch of its named players (NULL if it has none)."""
    player = F.when(F.col("name").isNotNull(), F.concat(F.col("league_id").cast("string"), F.lit("|"), "name"))
    return history.groupBy("league_id", "season_id").agg(F.theta_sketch_agg(player, SIZE).alias("players"))


def player_turnover(sketches: DataFrame) -> DataFrame:
    """One row per span of seasons: its players, and the new, returning and lost ones.

    New players have no earlier season; returning ones have, but not the season just before
    the span; lost ones played in that season and not in the span.
    """
    # One row for each season there ever was, so these windows stay small.
    in_order = Window.orderBy("season_id")
    seasons = sketches.groupBy("season_id").agg(F.theta_union_agg("players", SIZE).alias("players")).select(
        "season_id", "players", F.row_number().over(in_order).alias("no"),
        F.lag("players").over(in_order).alias("last"),
        F.theta_union_agg("players", SIZE).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    starts = seasons.select(F.col("no").alias("first"), F.col("season_id").alias("first_season_id"), "last", "earlier")
    growing = Window.partitionBy("first").orderBy("no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (seasons.select("no", "season_id", "players", F.explode(F.sequence(F.lit(1), "no")).alias("first"))
             .select("first", F.col("season_id").alias("last_season_id"),
                     F.theta_union_agg("players", SIZE).over(growing).alias("span")))
    begins = F.col("first") == 1
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    back = F.theta_difference(F.theta_intersection("span", "earlier"), F.col("last"))
    return spans.join(starts, "first").select(
        "first_season_id", "last_season_id", count("span").alias("players"),
        F.when(begins, count("span")).otherwise(count(F.theta_difference("span", "earlier"))).alias("new_players"),
        F.when(begins, 0.0).otherwise(count(back)).alias("returning_players"),
        F.when(begins, 0.0).otherwise(count(F.theta_difference("last", "span"))).alias("lost_players"))


def write_turnover(history: DataFrame, path: str) -> DataFrame:
    """Store the sketches of ``history`` under the new folder ``path`` and answer every span from them."""
    season_sketches(history).write.parquet(path)
    return player_turnover(history.sparkSession.read.parquet(path))
