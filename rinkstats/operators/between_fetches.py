"""What players did between two fetches of a page.

A page shows the season's sums so far, so a week is the difference of two fetches.
Each fetch's figures count once for itself and once, negated, for the fetch that
follows it. Adding these up per fetch, player and team gives the differences, also
where a player appears or vanishes, and pairs no player with every fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkstats.functions.columns import url_param, zero_if_null
from rinkstats.session import checkpoint_root
from rinkstats.sources.pages import first_tables, lines_of_tables

FIGURES = ["gp", "goals", "assists"]


def stats_between_fetches(pages: DataFrame) -> DataFrame:
    """Per fetch, name and team the changes of games, goals and assists since the page's fetch before.

    Fetches are ordered by the time they were taken, ties by ``fetch_id``; failed fetches and
    those without a usable table are passed over. A page's first fetch is only a base.
    """
    checkpoint_root(pages.sparkSession)
    tables = (first_tables(pages.where(F.col("status") == 200).select("fetch_id", "url", "fetched_at", "status", "html"))
              .repartition("fetch_id").checkpoint())
    order = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    usable = tables.where(F.col("reason").isNull()).select(
        "fetch_id", "url", "fetched_at", F.lag("fetched_at").over(order).alias("since"),
        F.lead("fetch_id").over(order).alias("following")).checkpoint()

    lines = lines_of_tables(tables).drop("row_no").where(F.col("name").isNotNull()).distinct()
    sums = lines.groupBy("fetch_id", "name", "team").agg(*[F.sum(zero_if_null(F.col(c))).alias(c) for c in FIGURES])
    sides = F.explode(F.array(F.struct(F.col("fetch_id").alias("to"), F.lit(1).alias("sign")),
                              F.struct(F.col("following").alias("to"), F.lit(-1).alias("sign"))))
    moved = sums.join(usable.select("fetch_id", "following"), "fetch_id").select("name", "team", *FIGURES, sides.alias("_side"))
    changes = (moved.groupBy(F.col("_side.to").alias("fetch_id"), "name", "team")
               .agg(*[F.sum(F.col(c) * F.col("_side.sign")).alias(c) for c in FIGURES])
               .where((F.col("gp") != 0) | (F.col("goals") != 0) | (F.col("assists") != 0)))
    url = F.col("url")
    return changes.join(usable.where(F.col("since").isNotNull()), "fetch_id").select(
        "fetch_id", "name", "team", url_param(url, "league").try_cast("bigint").alias("league_id"),
        url_param(url, "season").try_cast("int").alias("season_id"), url_param(url, "level").alias("division_id"),
        "since", "fetched_at", *FIGURES)
