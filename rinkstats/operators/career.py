"""Career rollup: player lines -> one career row per player.

A player is the exact ``name`` string: namesakes merge and spelling variants
stay apart. Lines with a NULL name are dropped. Sums count NULL as 0, and
``most_recent_season`` is the latest calendar year (from the season
dimension) among the player's lines.

The plan aggregates the lines once, by (player, team), with partial
aggregation before the shuffle, so a hot name such as ``Spare`` is reduced to
one row per team in each task before it moves. Totals and the primary team are
then taken from that much smaller result in a second aggregation. The season
dimension is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkstats.functions.columns import zero_if_null

STATS = ("gp", "goals", "assists", "hat_tricks", "minutes", "pts")
POLICIES = ("alphabetical", "most_games")


class UnknownSeasonError(ValueError):
    """History lines refer to a season that is missing from the dimension or has no year."""


def season_lines(history: DataFrame, seasons: DataFrame) -> DataFrame:
    """History lines with their season's ``year`` and ``season_name`` (NULL when unknown)."""
    dim = seasons.select("season_id", "year", "season_name")
    return history.join(dim, "season_id", "left").select(*history.columns, "year", "season_name")


def history_season_check(history: DataFrame, seasons: DataFrame) -> DataFrame:
    """One row per season id of the history: its line count, whether the dimension
    knows it, its year, and ``ok`` = known with a year."""
    per_season = history.groupBy("season_id").agg(F.count(F.lit(1)).alias("rows"))
    dim = seasons.select("season_id", "year", F.lit(True).alias("known"))
    checked = per_season.join(dim, "season_id", "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    return checked.select(
        F.col("season_id").cast("int"), "rows", known.alias("known"),
        F.col("year").cast("int"), (known & F.col("year").isNotNull()).alias("ok"))


def assert_known_seasons(history: DataFrame, seasons: DataFrame) -> None:
    """Fail when a history line has a season that is unknown or has no year.

    This reads only the season ids (a cheap columnar scan, aggregated per
    season) and returns at most a handful of rows to the driver.
    """
    bad = (history_season_check(history, seasons).where(~F.col("ok"))
           .orderBy("season_id").limit(5).collect())
    if bad:
        listed = ", ".join(f"{r.season_id} ({'no year' if r.known else 'unknown'}, {r.rows} rows)"
                           for r in bad)
        raise UnknownSeasonError(f"history lines with seasons that have no year: {listed}")


def games_by_player_team(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Games per (player, team) over the whole history, NULL games counted as 0;
    pairs with a NULL name or team are dropped."""
    keys = [*by, "name", "team"]
    return (history.where(F.col("name").isNotNull() & F.col("team").isNotNull())
            .groupBy(*keys).agg(zero_if_null(F.sum("gp")).alias("primary_team_gp")))


def _pick(policy: str) -> Column:
    """Aggregate choosing one (team, games) pair among a player's team rows."""
    named = F.col("team").isNotNull()
    if policy == "alphabetical":
        # Smallest team in binary code-point order; games never decide.
        return F.min(F.when(named, F.struct(F.col("team").alias("team"),
                                            F.col("team_gp").alias("gp"))))
    if policy == "most_games":
        # Most games; ties go to the smallest team.
        chosen = F.min(F.when(named, F.struct((-F.col("team_gp")).alias("neg_gp"),
                                              F.col("team").alias("team"))))
        return F.struct(chosen["team"].alias("team"), (-chosen["neg_gp"]).alias("gp"))
    raise ValueError(f"unknown primary-team policy {policy!r}; expected one of {POLICIES}")


def primary_team(team_games: DataFrame, policy: str = "alphabetical",
                 by: Sequence[str] = ()) -> DataFrame:
    """One primary team per player from :func:`games_by_player_team` rows."""
    pick = _pick(policy)
    chosen = (team_games.withColumnRenamed("primary_team_gp", "team_gp")
              .groupBy(*by, "name").agg(pick.alias("_pick")))
    return chosen.select(*by, "name", F.col("_pick.team").alias("team"),
                         F.col("_pick.gp").alias("primary_team_gp"))


def team_row_number(team_games: DataFrame) -> DataFrame:
    """Each player's teams numbered from 1 in team order (binary code points),
    more games first within a team; the first row is the alphabetical primary
    team. A player's rows are bounded by the number of teams."""
    w = Window.partitionBy("name").orderBy(F.col("team").asc(), F.col("primary_team_gp").desc())
    return team_games.withColumn("rn", F.row_number().over(w).cast("int"))


def _team_rollup(history: DataFrame, seasons: DataFrame, by: Sequence[str]) -> DataFrame:
    """Stage one: sums and latest year per (player, team), NULL teams kept."""
    lines = season_lines(history.where(F.col("name").isNotNull()), seasons)
    aggs = [F.sum(c).alias(c) for c in STATS] + [F.max("year").alias("year")]
    return lines.groupBy(*by, "name", "team").agg(*aggs)


def career_totals(history: DataFrame, seasons: DataFrame, by: Sequence[str] = (),
                  validate: bool = True) -> DataFrame:
    """Career sums per player and the latest year played, without a primary team."""
    if validate:
        assert_known_seasons(history, seasons)
    lines = season_lines(history.where(F.col("name").isNotNull()), seasons)
    aggs = [zero_if_null(F.sum(c)).alias(c) for c in STATS]
    return lines.groupBy(*by, "name").agg(
        *aggs, F.max("year").cast("int").alias("most_recent_season"))


def team_rollup(history: DataFrame, seasons: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stage one of the rollup: sums and latest year per (player, team), NULL teams kept.

    Its rows are partial careers: rollups of disjoint parts of a history can
    be unioned and finished together by :func:`careers_from_pairs`.
    """
    return _team_rollup(history, seasons, by)


def careers_from_pairs(pairs: DataFrame, policy: str = "alphabetical", by: Sequence[str] = (),
                       merge: bool = False) -> DataFrame:
    """Stage two: one career row per player from (player, team) partial sums.

    With ``merge`` the pairs may repeat (rollups of several history parts) and
    are first summed per (player, team).
    """
    if merge:
        pairs = pairs.groupBy(*by, "name", "team").agg(
            *[F.sum(c).alias(c) for c in STATS], F.max("year").alias("year"))
    pairs = pairs.withColumn("team_gp", zero_if_null(F.col("gp")))
    aggs = [zero_if_null(F.sum(c)).alias(c) for c in STATS]
    careers = pairs.groupBy(*by, "name").agg(
        *aggs, F.max("year").cast("int").alias("most_recent_season"), _pick(policy).alias("_pick"))
    return careers.select(*by, "name", *STATS, "most_recent_season",
                          F.col("_pick.team").alias("team"),
                          F.col("_pick.gp").cast("bigint").alias("primary_team_gp"))


def career_table(history: DataFrame, seasons: DataFrame, policy: str = "alphabetical",
                 by: Sequence[str] = (), validate: bool = True) -> DataFrame:
    """One career row per player (per ``by`` group, e.g. league): summed
    statistics, the latest year played and the primary team with its games.

    ``policy`` chooses the primary team: ``alphabetical`` (the first team in
    binary code-point order, the rule the published careers have always used) or
    ``most_games`` (the team with the most games, ties to the first team).
    With ``validate`` the job fails before rolling up when any line's season
    is unknown or has no year.
    """
    if validate:
        assert_known_seasons(history, seasons)
    return careers_from_pairs(_team_rollup(history, seasons, by), policy, by)


def career_by_division(history: DataFrame) -> DataFrame:
    """Totals per player and division label: seasons played and summed statistics."""
    return (history.where(F.col("name").isNotNull())
            .groupBy("name", "division")
            .agg(F.countDistinct("season_id").alias("seasons"),
                 *[zero_if_null(F.sum(c)).alias(c) for c in ("gp", "goals", "assists", "pts")]))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the rollup queries return; the test suite compares the jobs with it.

_CAREER_SQL = """
with lines as (
  select h.*, s.year from player_history h left join season_dim s using (season_id)
  where h.name is not null
), totals as (
  select {by} name,
    cast(coalesce(sum(gp), 0) as bigint) as gp, cast(coalesce(sum(goals), 0) as bigint) as goals,
    cast(coalesce(sum(assists), 0) as bigint) as assists,
    cast(coalesce(sum(hat_tricks), 0) as bigint) as hat_tricks,
    cast(coalesce(sum(minutes), 0) as bigint) as minutes, cast(coalesce(sum(pts), 0) as bigint) as pts,
    cast(max(year) as int) as most_recent_season
  from lines group by {by} name
), teams as (
  select {by} name, team, cast(coalesce(sum(gp), 0) as bigint) as primary_team_gp
  from player_history where name is not null and team is not null group by {by} name, team
), ranked as (
  select *, row_number() over (partition by {by} name order by {order}) as rn from teams
)
select t.*, r.team, r.primary_team_gp
from totals t left join ranked r on r.rn = 1 and r.name = t.name {join}
"""

CAREER_TABLE_SQL = _CAREER_SQL.format(by="", order="team", join="")
CAREER_TABLE_MOST_GAMES_SQL = _CAREER_SQL.format(by="", order="primary_team_gp desc, team", join="")
CAREER_BY_LEAGUE_SQL = _CAREER_SQL.format(by="league_id,", order="team",
                                          join="and r.league_id = t.league_id")

CAREER_TOTALS_SQL = """
select name,
  cast(coalesce(sum(gp), 0) as bigint) as gp, cast(coalesce(sum(goals), 0) as bigint) as goals,
  cast(coalesce(sum(assists), 0) as bigint) as assists,
  cast(coalesce(sum(hat_tricks), 0) as bigint) as hat_tricks,
  cast(coalesce(sum(minutes), 0) as bigint) as minutes, cast(coalesce(sum(pts), 0) as bigint) as pts,
  cast(max(s.year) as int) as most_recent_season
from player_history h left join season_dim s using (season_id)
where name is not null group by name
"""

GAMES_BY_PLAYER_TEAM_SQL = """
select name, team, cast(coalesce(sum(gp), 0) as bigint) as primary_team_gp
from player_history where name is not null and team is not null group by name, team
"""

PRIMARY_TEAM_ALPHABETICAL_SQL = f"""
select name, team, primary_team_gp from (
  select *, row_number() over (partition by name order by team) as rn
  from ({GAMES_BY_PLAYER_TEAM_SQL})) where rn = 1
"""

PRIMARY_TEAM_MOST_GAMES_SQL = f"""
select name, team, primary_team_gp from (
  select *, row_number() over (partition by name order by primary_team_gp desc, team) as rn
  from ({GAMES_BY_PLAYER_TEAM_SQL})) where rn = 1
"""

CAREER_BY_DIVISION_SQL = """
select name, division, count(distinct season_id) as seasons,
  cast(coalesce(sum(gp), 0) as bigint) as gp, cast(coalesce(sum(goals), 0) as bigint) as goals,
  cast(coalesce(sum(assists), 0) as bigint) as assists, cast(coalesce(sum(pts), 0) as bigint) as pts
from player_history where name is not null group by name, division
"""

SEASON_LINES_SQL = """
select h.name, h.jersey, h.team, h.gp, h.goals, h.assists, h.hat_tricks, h.minutes, h.pts_per_game,
  h.pts, h.season_id, h.division, h.league_id, s.year, s.season_name
from player_history h left join season_dim s using (season_id)
"""

HISTORY_SEASON_CHECK_SQL = """
select h.season_id, count(*) as rows, s.season_id is not null as known, s.year,
  s.season_id is not null and s.year is not null as ok
from player_history h left join season_dim s using (season_id)
group by h.season_id, s.season_id, s.year
"""

TEAM_ROW_NUMBER_SQL = f"""
select name, team, primary_team_gp,
  cast(row_number() over (partition by name order by team, primary_team_gp desc) as int) as rn
from ({GAMES_BY_PLAYER_TEAM_SQL})
"""
