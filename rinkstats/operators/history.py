"""Questions about the stored history of player lines: the current season,
repeated and inconsistent lines, and per-season, per-team and per-league
summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkstats.functions.columns import derive_points, zero_if_null
from rinkstats.operators.ranking import ties_at_top
from rinkstats.schemas import HISTORY_COLUMNS

# Lines among which one task looks for repeats.
LINES_PER_TASK = 1_500_000


def latest_season_value(history: DataFrame) -> Column:
    """The highest season id of the history, as a scalar subquery column.

    It comes from the stored lines, not the season dimension, so a season
    listed but not yet played does not count.
    """
    return history.select(F.max("season_id")).scalar()


def latest_season(history: DataFrame) -> DataFrame:
    """One row: the highest season id in the history."""
    return history.agg(F.max("season_id").cast("int").alias("season_id"))


def drop_latest_season(history: DataFrame) -> DataFrame:
    """Every line not in the latest season, unchanged (repeats kept)."""
    latest = latest_season_value(history)
    return history.where(~F.col("season_id").eqNullSafe(latest))


def of_latest_season(history: DataFrame) -> DataFrame:
    return history.where(F.col("season_id").eqNullSafe(latest_season_value(history)))


def history_duplicates(history: DataFrame) -> DataFrame:
    """Groups of lines equal in every column (NULL equal to NULL) with more than one copy.

    Few lines repeat, so they are dealt out before they are grouped: a task then holds the
    groups of its own share, not those of all the lines it happens to read.
    """
    # Equal numbers with a fraction may be stored differently (0.0 and -0.0).
    exact = [c for c in HISTORY_COLUMNS if c != "pts_per_game"]
    dealt = history.repartition(history.count() // LINES_PER_TASK + 1, *exact)
    return (dealt.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def quality_checks() -> list[tuple[str, Column]]:
    """Consistency checks on a line, in report order: name and failing condition."""
    c = F.col
    return [
        ("null_name", c("name").isNull()),
        ("null_team", c("team").isNull()),
        ("pts_mismatch", c("goals").isNotNull() & c("assists").isNotNull() & c("pts").isNotNull()
         & (c("pts") != c("goals") + c("assists"))),
        ("ppg_mismatch", (c("gp") > 0) & c("pts").isNotNull() & c("pts_per_game").isNotNull()
         & (F.abs(c("pts_per_game") - c("pts") / c("gp")) > 0.005)),
    ]


def with_issues(history: DataFrame) -> DataFrame:
    """Every line with ``issues``: the names of the checks it fails, in order."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in quality_checks()])
    return history.withColumn("issues", F.filter(flags, lambda x: x.isNotNull()))


def history_quality(history: DataFrame) -> DataFrame:
    """Lines failing at least one consistency check, with the failed checks."""
    return with_issues(history).where(F.size("issues") > 0)


def quarantine(history: DataFrame, clean_path: str, flagged_path: str) -> None:
    """Write clean and flagged lines apart, both partitioned by season, to new folders."""
    checked = with_issues(history)
    (checked.where(F.size("issues") == 0).drop("issues")
     .write.partitionBy("season_id").parquet(clean_path))
    (checked.where(F.size("issues") > 0)
     .write.partitionBy("season_id").parquet(flagged_path))


def season_summary(history: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season of the dimension: leagues, teams, players, lines and goals."""
    teams = F.when(F.col("team").isNotNull(), F.struct("league_id", "team"))
    per_season = history.groupBy("season_id").agg(
        F.countDistinct("league_id").alias("leagues"),
        F.countDistinct(teams).alias("teams"),
        F.countDistinct("name").alias("players"),
        F.count(F.lit(1)).alias("lines"),
        zero_if_null(F.sum("goals")).alias("goals"))
    dim = seasons.select("season_id", "year", "season_name")
    joined = dim.join(per_season, "season_id", "left")
    zero = lambda c: zero_if_null(F.col(c)).cast("bigint").alias(c)
    return joined.select(F.col("season_id").cast("int"), F.col("year").cast("int"), "season_name",
                         *[zero(c) for c in ("leagues", "teams", "players", "lines", "goals")])


def player_season_trend(history: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per player and calendar year: games, goals, assists and points, with the
    change from the player's previous year played."""
    dim = seasons.select("season_id", "year")
    lines = history.where(F.col("name").isNotNull()).join(dim, "season_id", "inner") \
        .where(F.col("year").isNotNull())
    yearly = lines.groupBy("name", "year").agg(
        *[zero_if_null(F.sum(c)).alias(c) for c in ("gp", "goals", "assists")])
    yearly = yearly.withColumn("points", derive_points())
    w = Window.partitionBy("name").orderBy("year")
    prev = F.lag("points").over(w)
    return yearly.select("name", F.col("year").cast("int"), "gp", "goals", "assists", "points",
                         prev.alias("prev_points")) \
        .withColumn("delta", F.col("points") - F.col("prev_points"))


def debut_seasons(history: DataFrame) -> DataFrame:
    """First and last stored season per player, with seasons and leagues played."""
    return (history.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.min("season_id").cast("int").alias("first_season_id"),
                 F.max("season_id").cast("int").alias("last_season_id"),
                 F.countDistinct("season_id").alias("seasons"),
                 F.countDistinct("league_id").alias("leagues")))


def active_players(history: DataFrame) -> DataFrame:
    """Players with lines in the latest season: their teams there (sorted) and games."""
    current = of_latest_season(history).where(F.col("name").isNotNull())
    return (current.groupBy("name")
            .agg(F.array_sort(F.collect_set("team")).alias("teams"),
                 zero_if_null(F.sum("gp")).alias("gp")))


TEAM_SEASON_KEYS = ("league_id", "season_id", "division", "team")


def team_season_totals(history: DataFrame) -> DataFrame:
    """Per league, season, division and team: lines, players and summed statistics."""
    return (history.where(F.col("team").isNotNull()).groupBy(*TEAM_SEASON_KEYS)
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("name").alias("players"),
                 *[zero_if_null(F.sum(c)).alias(c) for c in ("gp", "goals", "assists", "pts")]))


def team_rosters(history: DataFrame) -> DataFrame:
    """Per league, season, division and team: its distinct player names, sorted.

    A roster is bounded by the size of one team in one season, so collecting
    it into one row is safe; partial aggregation deduplicates before the shuffle.
    """
    return (history.where(F.col("team").isNotNull()).groupBy(*TEAM_SEASON_KEYS)
            .agg(F.array_sort(F.collect_set("name")).alias("roster")))


def season_leaders(history: DataFrame) -> DataFrame:
    """Point leaders (goals + assists) of each league, season and division, all ties kept."""
    keys = ["league_id", "season_id", "division"]
    scored = (history.where(F.col("name").isNotNull()).groupBy(*keys, "name")
              .agg(zero_if_null(F.sum("goals")).alias("g"), zero_if_null(F.sum("assists")).alias("a"))
              .select(*keys, "name", (F.col("g") + F.col("a")).alias("points")))
    return ties_at_top(scored, keys, "points")


def season_scoring_rates(history: DataFrame) -> DataFrame:
    """Per league, season and named player: summed games, goals, assists and
    points (goals + assists), and points per game from those sums (NULL
    without games), rounded to two decimals like the printed figure."""
    sums = (history.where(F.col("name").isNotNull()).groupBy("league_id", "season_id", "name")
            .agg(*[zero_if_null(F.sum(c)).alias(c) for c in ("gp", "goals", "assists")]))
    points = derive_points()
    rate = F.when(F.col("gp") > 0, F.round(points / F.col("gp"), 2))
    return sums.select("league_id", F.col("season_id").cast("int"), "name", "gp", "goals", "assists",
                       points.alias("points"), rate.alias("points_per_game"))


def league_coverage(leagues: DataFrame, history: DataFrame) -> DataFrame:
    """Per league: stored lines, seasons spanned and named players."""
    stats = history.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.countDistinct("season_id").alias("seasons"),
        F.min("season_id").cast("int").alias("first_line_season"),
        F.max("season_id").cast("int").alias("last_line_season"),
        F.countDistinct("name").alias("named_players"))
    joined = leagues.select("league_id", "backfill").join(stats, "league_id", "left")
    return joined.select("league_id", "backfill",
                         zero_if_null(F.col("history_rows")).alias("history_rows"),
                         zero_if_null(F.col("seasons")).alias("seasons"),
                         "first_line_season", "last_line_season",
                         zero_if_null(F.col("named_players")).alias("named_players"))


# Reference SQL (DuckDB, tables registered as views under their names).

LATEST_SEASON_SQL = "select max(season_id) as season_id from player_history"

DROP_LATEST_SEASON_SQL = """
select * from player_history where season_id <> (select max(season_id) from player_history)
"""

HISTORY_DUPLICATES_SQL = """
select name, jersey, team, gp, goals, assists, hat_tricks, minutes, pts_per_game, pts, season_id,
  division, league_id, count(*) as copies
from player_history
group by all having count(*) > 1
"""

HISTORY_QUALITY_SQL = """
select * from (
  select *, list_filter([
      case when name is null then 'null_name' end,
      case when team is null then 'null_team' end,
      case when goals is not null and assists is not null and pts is not null
           and pts <> goals + assists then 'pts_mismatch' end,
      case when gp > 0 and pts is not null and pts_per_game is not null
           and abs(pts_per_game - pts / gp) > 0.005 then 'ppg_mismatch' end], lambda x: x is not null) as issues
  from player_history) where len(issues) > 0
"""

SEASON_SUMMARY_SQL = """
with per as (
  select season_id, count(distinct league_id) as leagues,
    count(distinct case when team is not null then (league_id, team) end) as teams,
    count(distinct name) as players, count(*) as lines, cast(coalesce(sum(goals), 0) as bigint) as goals
  from player_history group by season_id)
select s.season_id, s.year, s.season_name, coalesce(p.leagues, 0) as leagues,
  coalesce(p.teams, 0) as teams, coalesce(p.players, 0) as players, coalesce(p.lines, 0) as lines,
  coalesce(p.goals, 0) as goals
from season_dim s left join per p using (season_id)
"""

PLAYER_SEASON_TREND_SQL = """
with yearly as (
  select name, s.year, cast(coalesce(sum(gp), 0) as bigint) as gp,
    cast(coalesce(sum(goals), 0) as bigint) as goals, cast(coalesce(sum(assists), 0) as bigint) as assists
  from player_history h join season_dim s using (season_id)
  where name is not null and s.year is not null group by name, s.year)
select name, year, gp, goals, assists, goals + assists as points,
  lag(goals + assists) over (partition by name order by year) as prev_points,
  goals + assists - lag(goals + assists) over (partition by name order by year) as delta
from yearly
"""

DEBUT_SEASONS_SQL = """
select name, min(season_id) as first_season_id, max(season_id) as last_season_id,
  count(distinct season_id) as seasons, count(distinct league_id) as leagues
from player_history where name is not null group by name
"""

ACTIVE_PLAYERS_SQL = """
select name, list_sort(list_distinct(list(team))) as teams, cast(coalesce(sum(gp), 0) as bigint) as gp
from player_history
where name is not null and season_id = (select max(season_id) from player_history)
group by name
"""

TEAM_SEASON_TOTALS_SQL = """
select league_id, season_id, division, team, count(*) as lines, count(distinct name) as players,
  cast(coalesce(sum(gp), 0) as bigint) as gp, cast(coalesce(sum(goals), 0) as bigint) as goals,
  cast(coalesce(sum(assists), 0) as bigint) as assists, cast(coalesce(sum(pts), 0) as bigint) as pts
from player_history where team is not null group by league_id, season_id, division, team
"""

TEAM_ROSTERS_SQL = """
select league_id, season_id, division, team, list_sort(list_distinct(list(name))) as roster
from player_history where team is not null group by league_id, season_id, division, team
"""

SEASON_LEADERS_SQL = """
with scored as (
  select league_id, season_id, division, name,
    cast(coalesce(sum(goals), 0) + coalesce(sum(assists), 0) as bigint) as points
  from player_history where name is not null group by league_id, season_id, division, name)
select league_id, season_id, division, name, points from scored
qualify points = max(points) over (partition by league_id, season_id, division)
"""

LEAGUE_COVERAGE_SQL = """
select l.league_id, l.backfill, count(h.league_id) as history_rows,
  count(distinct h.season_id) as seasons, min(h.season_id) as first_line_season,
  max(h.season_id) as last_line_season, count(distinct h.name) as named_players
from leagues l left join player_history h using (league_id)
group by l.league_id, l.backfill
"""

SEASON_SCORING_RATES_SQL = """
select league_id, season_id, name, gp, goals, assists, goals + assists as points,
  case when gp > 0 then round((goals + assists) / gp, 2) end as points_per_game
from (
  select league_id, season_id, name, cast(coalesce(sum(gp), 0) as bigint) as gp,
    cast(coalesce(sum(goals), 0) as bigint) as goals, cast(coalesce(sum(assists), 0) as bigint) as assists
  from player_history where name is not null group by league_id, season_id, name)
"""
