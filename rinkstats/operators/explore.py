"""The career explorer's queries: facets, slider bounds, filters, search,
leaderboard, top scorers and the scatter series.

Two kinds of points coexist: the table shows and sorts by the stored ``pts``,
while the points range, the top ten and the scatter use ``goals + assists``
(``points``). Filters combine with AND; an empty team selection and a blank
search term filter nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkstats.functions.columns import derive_points, zero_if_null
from rinkstats.operators.ranking import global_position, top_k, top_k_per_group

SEARCHED = "Searched Player"
OTHERS = "Other Players"

# The columns a range may apply to; ``points`` is goals + assists.
RANGE_COLUMNS = ("gp", "goals", "assists", "points", "minutes")


def facet(career: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column``, with their 0-based position in
    ascending binary code-point order."""
    values = career.select(column).where(F.col(column).isNotNull()).distinct()
    return global_position(values, [F.col(column).asc()])


def stat_bounds(career: DataFrame) -> DataFrame:
    """Minimum and maximum of games, goals, assists, points and (when present)
    minutes over the unfiltered careers: the explorer's slider bounds."""
    columns = {"gp": F.col("gp"), "goals": F.col("goals"), "assists": F.col("assists"),
               "points": derive_points()}
    if "minutes" in career.columns:
        columns["minutes"] = F.col("minutes")
    aggs = []
    for key, c in columns.items():
        aggs += [F.min(c).cast("bigint").alias(f"{key}_min"), F.max(c).cast("bigint").alias(f"{key}_max")]
    return career.agg(*aggs)


def filter_teams(career: DataFrame, teams: Iterable[str]) -> DataFrame:
    """Rows whose primary team is one of ``teams`` (exact match); an empty
    selection keeps every row."""
    teams = list(teams)
    if not teams:
        return career
    return career.where(F.col("team").isin(teams))


def range_condition(career: DataFrame, ranges: Mapping[str, tuple[int, int]]) -> Column | None:
    """Inclusive ranges combined with AND; a NULL value fails its range. A
    ``minutes`` range applies only when the table has that column."""
    cond = None
    for key, (lo, hi) in ranges.items():
        if key not in RANGE_COLUMNS:
            raise ValueError(f"no range filter for {key!r}; expected one of {RANGE_COLUMNS}")
        if key == "minutes" and "minutes" not in career.columns:
            continue
        c = derive_points() if key == "points" else F.col(key)
        term = c.between(lo, hi)
        cond = term if cond is None else cond & term
    return cond


def filter_stat_ranges(career: DataFrame, ranges: Mapping[str, tuple[int, int]]) -> DataFrame:
    cond = range_condition(career, ranges)
    return career if cond is None else career.where(F.coalesce(cond, F.lit(False)))


def filter_points_range(career: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows whose goals + assists lie in ``[lo, hi]``; stored ``pts`` plays no part."""
    return filter_stat_ranges(career, {"points": (lo, hi)})


def filter_optional_column(career: DataFrame, column: str, lo: int, hi: int) -> DataFrame:
    """A range on ``column`` applied only when the table has that column."""
    if column not in career.columns:
        return career
    return career.where(F.coalesce(F.col(column).between(lo, hi), F.lit(False)))


def search_pattern(term: str | None) -> str | None:
    """The regular expression for a search term, or None for a blank term.

    The term is stripped and used unanchored, in Java's dialect, matching
    case-insensitively with Unicode case folding. An invalid pattern fails at
    once.
    """
    if term is None or not term.strip():
        return None
    pattern = "(?iU)" + term.strip()
    sc = SparkContext._active_spark_context
    if sc is not None and getattr(sc, "_jvm", None) is not None:
        # Compile with the JVM's engine, which is the one that will run it.
        sc._jvm.java.util.regex.Pattern.compile(pattern)
    return pattern


def name_matches(term: str | None) -> Column | None:
    pattern = search_pattern(term)
    return None if pattern is None else F.coalesce(F.col("name").rlike(pattern), F.lit(False))


def search_name(career: DataFrame, term: str | None) -> DataFrame:
    """Rows whose name matches ``term``; a blank term keeps every row, and a
    NULL name never matches."""
    cond = name_matches(term)
    return career if cond is None else career.where(cond)


def highlight(term: str | None) -> Column:
    cond = name_matches(term)
    if cond is None:
        return F.lit(OTHERS)
    return F.when(cond, F.lit(SEARCHED)).otherwise(F.lit(OTHERS))


def highlight_matches(career: DataFrame, term: str | None) -> DataFrame:
    """Every row's name with its label: matching the search or not."""
    return career.select("name", highlight(term).alias("highlighted"))


def leaderboard_order() -> list[Column]:
    return [F.col("goals").desc(), F.col("assists").desc(), F.col("pts").desc(),
            F.col("name").asc()]


def leaderboard(career: DataFrame) -> DataFrame:
    """All careers with their 0-based ``position`` by goals, assists and stored
    points (descending), then name."""
    return global_position(career, leaderboard_order())


def _totals_by_name(filtered: DataFrame, *statistics: str) -> DataFrame:
    """Sums per name, NULL statistics counting as 0; lines without a name belong to nobody."""
    return (filtered.where(F.col("name").isNotNull()).groupBy("name")
            .agg(*(zero_if_null(F.sum(c)).alias(c) for c in statistics)).withColumn("points", derive_points()))


def scorer_totals(filtered: DataFrame) -> DataFrame:
    """Goals, assists and points (goals + assists) per name."""
    return _totals_by_name(filtered, "goals", "assists")


def scatter_series(filtered: DataFrame) -> DataFrame:
    """Games, goals, assists and points (goals + assists) per name."""
    return _totals_by_name(filtered, "gp", "goals", "assists")


def top_scorers(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with the most points, ties by name; ``rank`` 1..k."""
    return top_k(scorer_totals(filtered), [F.col("points").desc(), F.col("name").asc()], k)


def penalty_leaders(career: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` players with the most penalty minutes, ties by name."""
    return top_k(career.select("name", "minutes", "gp"),
                 [F.col("minutes").desc(), F.col("name").asc()], k)


def league_top_scorers(league_careers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` top point scorers of every league."""
    scored = league_careers.select("league_id", "name", "goals", "assists",
                                   derive_points().alias("points"))
    return top_k_per_group(scored, ["league_id"], [F.col("points").desc(), F.col("name").asc()], k)


def explore_filtered(career: DataFrame, teams: Iterable[str],
                     ranges: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Careers kept by the team selection and the statistic ranges."""
    return filter_stat_ranges(filter_teams(career, teams), ranges)


def explore_table(career: DataFrame, teams: Iterable[str],
                  ranges: Mapping[str, tuple[int, int]], term: str | None) -> DataFrame:
    """The explorer table: filtered and searched careers with ``points`` and
    their leaderboard ``position``."""
    kept = search_name(explore_filtered(career, teams, ranges), term)
    return global_position(kept.withColumn("points", derive_points()), leaderboard_order())


def explore_scatter(career: DataFrame, teams: Iterable[str],
                    ranges: Mapping[str, tuple[int, int]], term: str | None) -> DataFrame:
    """Games against points for the filtered players; the search term labels
    rows and never removes one."""
    series = scatter_series(explore_filtered(career, teams, ranges))
    return series.select("name", "gp", "goals", "assists", "points",
                         highlight(term).alias("highlighted"))


# Reference SQL (DuckDB, tables registered as views under their names), over
# the career rollup. The explorer selection is written out literally.

def _over_careers(query: str) -> str:
    from rinkstats.operators.career import CAREER_TABLE_SQL
    return f"with career as ({CAREER_TABLE_SQL})\n{query}"


_TEAMS_IN = "('Beer & Pucks', 'ice dogs', 'Les Castors Éclair', 'Rink Rats', 'Sticks & Stones', 'Top Shelf')"
_RANGES = ("gp between 20 and 2000 and goals between 5 and 1000 and assists between 0 and 1000 "
           "and goals + assists between 10 and 2000 and minutes between 0 and 300")
_MATCH = "coalesce(regexp_matches(name, '(?i)spare|é'), false)"

STAT_BOUNDS_SQL = _over_careers("""
select min(gp) as gp_min, max(gp) as gp_max, min(goals) as goals_min, max(goals) as goals_max,
  min(assists) as assists_min, max(assists) as assists_max,
  cast(min(goals + assists) as bigint) as points_min, cast(max(goals + assists) as bigint) as points_max,
  min(minutes) as minutes_min, max(minutes) as minutes_max from career
""")

TEAM_FACETS_SQL = _over_careers("""
select team, row_number() over (order by team) - 1 as position
from (select distinct team from career where team is not null)
""")

NAME_FACETS_SQL = _over_careers("""
select name, row_number() over (order by name) - 1 as position from career
""")

FILTER_TEAMS_SQL = _over_careers(f"select * from career where team in {_TEAMS_IN}")

FILTER_STAT_RANGES_SQL = _over_careers(f"select * from career where {_RANGES}")

SEARCH_NAME_SQL = _over_careers(f"select * from career where {_MATCH}")

HIGHLIGHT_MATCHES_SQL = _over_careers(
    f"select name, case when {_MATCH} then 'Searched Player' else 'Other Players' end as highlighted from career")

LEADERBOARD_SQL = _over_careers("""
select *, row_number() over (order by goals desc, assists desc, pts desc, name) - 1 as position from career
""")

TOP_SCORERS_SQL = _over_careers(f"""
select name, goals, assists, goals + assists as points,
  cast(row_number() over (order by goals + assists desc, name) as int) as rank
from career where team in {_TEAMS_IN} and {_RANGES}
order by points desc, name limit 10
""")

PENALTY_LEADERS_SQL = _over_careers("""
select name, minutes, gp, cast(row_number() over (order by minutes desc, name) as int) as rank
from career order by minutes desc, name limit 10
""")

EXPLORE_TABLE_SQL = _over_careers(f"""
select *, goals + assists as points,
  row_number() over (order by goals desc, assists desc, pts desc, name) - 1 as position
from career where team in {_TEAMS_IN} and {_RANGES} and {_MATCH}
""")

EXPLORE_SCATTER_SQL = _over_careers(f"""
select name, gp, goals, assists, goals + assists as points,
  case when {_MATCH} then 'Searched Player' else 'Other Players' end as highlighted
from career where team in {_TEAMS_IN} and {_RANGES}
""")


def _league_top_scorers_sql() -> str:
    from rinkstats.operators.career import CAREER_BY_LEAGUE_SQL
    return f"""
with career as ({CAREER_BY_LEAGUE_SQL})
select league_id, name, goals, assists, goals + assists as points,
  cast(row_number() over (partition by league_id order by goals + assists desc, name) as int) as rank
from career qualify rank <= 5
"""


LEAGUE_TOP_SCORERS_SQL = _league_top_scorers_sql()

FILTER_POINTS_RANGE_SQL = _over_careers("select * from career where goals + assists between 10 and 40")

FILTER_OPTIONAL_COLUMN_SQL = _over_careers("select * from career where minutes between 0 and 20")

SCORER_TOTALS_SQL = """
select name, cast(coalesce(sum(goals), 0) as bigint) as goals, cast(coalesce(sum(assists), 0) as bigint) as assists,
  cast(coalesce(sum(goals), 0) + coalesce(sum(assists), 0) as bigint) as points
from player_history where name is not null group by name
"""

SCATTER_SERIES_SQL = """
select name, cast(coalesce(sum(gp), 0) as bigint) as gp, cast(coalesce(sum(goals), 0) as bigint) as goals,
  cast(coalesce(sum(assists), 0) as bigint) as assists,
  cast(coalesce(sum(goals), 0) + coalesce(sum(assists), 0) as bigint) as points
from player_history where name is not null group by name
"""
