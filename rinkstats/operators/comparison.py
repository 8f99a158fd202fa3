"""Players compared with those around them: teammates and the level they played at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkstats.functions.columns import zero_if_null
from rinkstats.functions.text import fold_name

CELL = ["league_id", "season_id", "division"]

DIVISION_ADJUSTED_SQL = """
with cells as (
    select league_id, season_id, division,
           coalesce(sum(coalesce(goals, 0) + coalesce(assists, 0)) / nullif(sum(coalesce(gp, 0)), 0), 0) as rate
    from player_history group by all),
careers as (
    select name, sum(coalesce(gp, 0))::bigint as gp, sum(coalesce(goals, 0) + coalesce(assists, 0))::bigint as points,
           sum(coalesce(gp, 0) * rate) as expected_points
    from player_history join cells using (league_id, season_id, division) where name is not null group by name)
select *, case when expected_points <> 0 then points / expected_points end as scoring_index from careers
"""


def without_substitutes(lines: DataFrame) -> DataFrame:
    """Named lines that aren't a team's line of substitutes, whatever its case, accents and spaces."""
    names = lines.where(F.col("name").isNotNull()).select("name").distinct()
    spare = names.where(fold_name("name") == "spare")
    return lines.where(F.col("name").isNotNull()).join(spare, "name", "left_anti")


def closest_teammates(history: DataFrame) -> DataFrame:
    """Per name the teammate on most of its rosters, the rosters shared, and the number of teammates.

    A roster is the set of names of one team in a league, season and division; repeated rows
    count once. Pairs are made inside a roster in one order only and counted before they are
    turned around, so a name on very many rosters is reduced in the tasks that find its pairs.
    """
    rosters = without_substitutes(history.where(F.col("team").isNotNull())).select(*CELL, "team", "name").distinct()
    others = rosters.withColumnRenamed("name", "other")
    pairs = (rosters.join(others, [*CELL, "team"]).where(F.col("name") < F.col("other"))
             .groupBy("name", "other").agg(F.count(F.lit(1)).alias("n")))
    both = pairs.select(F.explode(F.array(F.struct("name", "other", "n"),
                                          F.struct(F.col("other").alias("name"), F.col("name").alias("other"), "n"))).alias("p"))
    best = both.select("p.*").groupBy("name").agg(F.min(F.struct(-F.col("n"), "other")).alias("_best"),
                                                  F.count(F.lit(1)).alias("teammates"))
    return best.select("name", F.col("_best.other").alias("teammate"), (-F.col("_best.col1")).alias("shared_rosters"), "teammates")


def division_adjusted_careers(history: DataFrame) -> DataFrame:
    """Per name its points against what an average player of the same divisions scores in as many games.

    Lines are summed per name and cell (league, season and division) first, so the shared
    ``Spare`` line is one row for each cell when it meets the cells' scoring rates.
    """
    points = zero_if_null(F.col("goals")) + zero_if_null(F.col("assists"))
    sums = history.groupBy("name", *CELL).agg(F.sum(zero_if_null(F.col("gp"))).alias("gp"), F.sum(points).alias("points"))
    rate = F.coalesce(F.try_divide(F.sum("points"), F.sum("gp")), F.lit(0.0))
    cells = sums.groupBy(*CELL).agg(rate.alias("_rate"))
    careers = (sums.where(F.col("name").isNotNull()).join(cells, CELL).groupBy("name")
               .agg(F.sum("gp").alias("gp"), F.sum("points").alias("points"),
                    F.sum(F.col("gp") * F.col("_rate")).alias("expected_points")))
    return careers.withColumn("scoring_index", F.try_divide("points", "expected_points"))
