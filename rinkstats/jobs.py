"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the Parquet tables it needs from ``folder`` and returns a
lazy DataFrame (jobs that publish write first and return what they wrote,
read back). Jobs that write use new folders under the session's shared
checkpoint folder unless a path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkstats.operators import approx, between_fetches, career, comparison, explore, history, identity, name_index
from rinkstats.operators import turnover, visitors
from rinkstats.operators import division_strength as strength
from rinkstats.plans import archive, backfill, grid, publish, refresh, versions
from rinkstats.schemas import HISTORY
from rinkstats.session import scratch_path
from rinkstats.sources import fetches, loose_tables, pages as page_tables, tables

FLAGGED = T.StructType([*HISTORY.fields, T.StructField("issues", T.ArrayType(T.StringType()))])

# The explorer selection the reports below run with: primary teams, inclusive
# statistic ranges and a name search term.
EXPLORER_TEAMS = ("Beer & Pucks", "ice dogs", "Les Castors Éclair", "Rink Rats",
                  "Sticks & Stones", "Top Shelf")
EXPLORER_RANGES = {"gp": (20, 2000), "goals": (5, 1000), "assists": (0, 1000),
                   "points": (10, 2000), "minutes": (0, 300)}
EXPLORER_TERM = " spare|é "
# Surnames looked up in the name index, one of them in two spellings.
INDEXED_TERM = "matt?sson|kjellberg"


def _hist(spark, folder):
    return tables.history(spark, folder)


def _careers(spark, folder, policy="alphabetical"):
    return career.career_table(_hist(spark, folder), tables.seasons(spark, folder), policy)


# Career rollup and its parts.

def career_table(spark: SparkSession, folder: str) -> DataFrame:
    """One career row per exact player name: summed statistics, latest year and alphabetical primary team."""
    return _careers(spark, folder)


def career_table_most_games(spark: SparkSession, folder: str) -> DataFrame:
    """Career rows with the primary team chosen by most games (ties to the first team)."""
    return _careers(spark, folder, "most_games")


def career_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Career sums and latest year per player, without a primary team."""
    return career.career_totals(_hist(spark, folder), tables.seasons(spark, folder))


def games_by_player_team(spark: SparkSession, folder: str) -> DataFrame:
    """Games per (player, team) over the whole history, NULL games as 0."""
    return career.games_by_player_team(_hist(spark, folder))


def primary_team_alphabetical(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's alphabetically first team with its games."""
    return career.primary_team(career.games_by_player_team(_hist(spark, folder)), "alphabetical")


def primary_team_most_games(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's team with the most games (ties to the first team), with its games."""
    return career.primary_team(career.games_by_player_team(_hist(spark, folder)), "most_games")


def career_by_league(spark: SparkSession, folder: str) -> DataFrame:
    """Career rows per league and player, so namesakes in different leagues stay apart."""
    return career.career_table(_hist(spark, folder), tables.seasons(spark, folder),
                               by=["league_id"])


def career_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Seasons and summed statistics per player and division label."""
    return career.career_by_division(_hist(spark, folder))


def season_lines(spark: SparkSession, folder: str) -> DataFrame:
    """History lines with their season's year and name."""
    return career.season_lines(_hist(spark, folder), tables.seasons(spark, folder))


def history_season_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored season: line count, whether the dimension knows it, its year, and ok."""
    return career.history_season_check(_hist(spark, folder), tables.seasons(spark, folder))


# History questions.

def latest_season(spark: SparkSession, folder: str) -> DataFrame:
    """The highest season id of the stored history."""
    return history.latest_season(_hist(spark, folder))


def drop_latest_season(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history without its latest season."""
    return history.drop_latest_season(_hist(spark, folder))


def history_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of exactly repeated history lines with their copy counts."""
    return history.history_duplicates(_hist(spark, folder))


def history_quality(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """History lines failing a consistency check, with the failed checks."""
    path = path or scratch_path(spark, "quality")
    history.quarantine(_hist(spark, folder), f"{path}/clean", f"{path}/flagged")
    return spark.read.schema(FLAGGED).parquet(f"{path}/flagged").select(*FLAGGED.fieldNames())


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per season: leagues, teams, players, lines and goals (zeros for unplayed seasons)."""
    return history.season_summary(_hist(spark, folder), tables.seasons(spark, folder))


def player_season_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and year: scoring and the change from the previous year played."""
    return history.player_season_trend(_hist(spark, folder), tables.seasons(spark, folder))


def debut_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """First and last stored season per player, with seasons and leagues played."""
    return history.debut_seasons(_hist(spark, folder))


def active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players with lines in the latest season, their teams there and games."""
    return history.active_players(_hist(spark, folder))


def team_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per league, season, division and team: lines, players and summed statistics."""
    return history.team_season_totals(_hist(spark, folder))


def team_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Per league, season, division and team: the sorted distinct player names."""
    return history.team_rosters(_hist(spark, folder))


def season_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Point leaders of each league, season and division, all ties kept."""
    return history.season_leaders(_hist(spark, folder))


def season_scoring_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per league, season and player: summed scoring and points per game from the sums."""
    return history.season_scoring_rates(_hist(spark, folder))


def league_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per league: stored lines, seasons spanned and named players."""
    return history.league_coverage(tables.leagues(spark, folder), _hist(spark, folder))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Folded name forms shared by several raw spellings, with the spellings and lines."""
    return identity.name_variants(_hist(spark, folder))


def name_variant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each name with its cluster of near-identical spellings and the cluster size."""
    return identity.name_variant_clusters(_hist(spark, folder))


def distinct_players_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct named players per season (HyperLogLog, about 1% error)."""
    return approx.distinct_players_approx(_hist(spark, folder))


def career_points_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of career points (goals + assists)."""
    return approx.points_quantiles_approx(_careers(spark, folder))


# Explorer.

# A points window and a penalty-minutes window used by the single-filter reports.
POINTS_WINDOW = (10, 40)
MINUTES_WINDOW = (0, 20)


def filter_points_range(spark: SparkSession, folder: str) -> DataFrame:
    """Careers whose goals + assists lie in the points window."""
    return explore.filter_points_range(_careers(spark, folder), *POINTS_WINDOW)


def filter_optional_column(spark: SparkSession, folder: str) -> DataFrame:
    """Careers inside the penalty-minutes window, applied only when minutes exist."""
    return explore.filter_optional_column(_careers(spark, folder), "minutes", *MINUTES_WINDOW)


def scorer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Goals, assists and points per printed name, regrouped from the history lines."""
    return explore.scorer_totals(_hist(spark, folder))


def scatter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Games, goals, assists and points per printed name, from the history lines."""
    return explore.scatter_series(_hist(spark, folder))


def team_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's teams numbered from 1 in team order."""
    return career.team_row_number(career.games_by_player_team(_hist(spark, folder)))


def stat_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum career statistics: the explorer's slider bounds."""
    return explore.stat_bounds(_careers(spark, folder))


def team_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct primary teams with their positions."""
    return explore.facet(_careers(spark, folder), "team")


def name_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct player names with their positions."""
    return explore.facet(_careers(spark, folder), "name")


def filter_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Careers whose primary team is in the explorer's team selection."""
    return explore.filter_teams(_careers(spark, folder), EXPLORER_TEAMS)


def filter_stat_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Careers inside the explorer's statistic ranges."""
    return explore.filter_stat_ranges(_careers(spark, folder), EXPLORER_RANGES)


def search_name(spark: SparkSession, folder: str) -> DataFrame:
    """Careers whose name matches the explorer's search term."""
    return explore.search_name(_careers(spark, folder), EXPLORER_TERM)


def indexed_name_search(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Careers found by name in a stored table with an index, without reading all of it."""
    path = path or scratch_path(spark, "name-index")
    name_index.write_name_index(_careers(spark, folder), path)
    return name_index.search_index(spark, path, INDEXED_TERM)


def highlight_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every career's name labelled as matching the search term or not."""
    return explore.highlight_matches(_careers(spark, folder), EXPLORER_TERM)


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """All careers with their position by goals, assists and stored points."""
    return explore.leaderboard(_careers(spark, folder))


def top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest point scorers among the explorer's filtered careers."""
    kept = explore.explore_filtered(_careers(spark, folder), EXPLORER_TEAMS, EXPLORER_RANGES)
    return explore.top_scorers(kept)


def penalty_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten players with the most penalty minutes."""
    return explore.penalty_leaders(_careers(spark, folder))


def league_top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """The five top point scorers of every league."""
    return explore.league_top_scorers(career_by_league(spark, folder))


def explore_table(spark: SparkSession, folder: str) -> DataFrame:
    """The explorer table: filtered, searched and ranked careers."""
    return explore.explore_table(_careers(spark, folder), EXPLORER_TEAMS, EXPLORER_RANGES,
                                 EXPLORER_TERM)


def explore_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """The explorer scatter: games against points, search matches labelled."""
    return explore.explore_scatter(_careers(spark, folder), EXPLORER_TEAMS, EXPLORER_RANGES,
                                   EXPLORER_TERM)


# Pages and fetches.

def _page_inputs(spark, folder):
    return (tables.leagues(spark, folder), tables.seasons(spark, folder),
            tables.divisions(spark, folder), tables.pages(spark, folder))


def page_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every league x season x level page address with its division label."""
    leagues, seasons, divisions, _ = _page_inputs(spark, folder)
    return grid.page_grid(leagues, seasons, divisions)


def latest_fetch_per_page(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetched address: newest successful fetch and attempt counts."""
    return fetches.latest_fetch_per_page(tables.pages(spark, folder))


def page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Player lines of every successful fetch's statistics table."""
    return page_tables.page_lines(tables.pages(spark, folder).select("fetch_id", "status", "html"))


def page_fetch_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches without a usable statistics table, with the reason."""
    return page_tables.page_fetch_rejects(tables.pages(spark, folder).select("fetch_id", "url", "status", "html"))


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch counts and page characters per site host, UTC day and status."""
    return fetches.fetch_health(tables.pages(spark, folder))


def late_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches that arrived after a fetch taken more than a day later, with the lag."""
    return fetches.late_fetches(tables.pages(spark, folder))


def full_backfill(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """History of every backfill league, rebuilt from its pages and written by season; resumes under the same path."""
    return backfill.write_backfill(*_page_inputs(spark, folder), path=path or scratch_path(spark, "backfill"))


def skipped_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill grid cells that gave no lines, with the reason."""
    return backfill.skipped_pages(*_page_inputs(spark, folder))


# Weekly refresh.

def _refresh_inputs(spark, folder):
    return (_hist(spark, folder), tables.leagues(spark, folder),
            tables.divisions(spark, folder), tables.pages(spark, folder))


def refresh_latest_season(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The stored history with the latest season replaced by fresh page lines, written with its rejects."""
    return refresh.run_weekly_refresh(*_refresh_inputs(spark, folder), path or scratch_path(spark, "refresh"))


def refresh_upsert(spark: SparkSession, folder: str, path: str | None = None, version: str = "1") -> DataFrame:
    """The stored history with the latest season merged page by page, written as a new version."""
    return refresh.run_upsert(*_refresh_inputs(spark, folder), path or scratch_path(spark, "upsert"), version)


def refresh_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-season pages the refresh could not use, with the stored lines lost."""
    return refresh.refresh_rejects(*_refresh_inputs(spark, folder))


def refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stored against fresh latest-season lines per league, division, player and team."""
    return refresh.refresh_diff(*_refresh_inputs(spark, folder))


def page_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Per latest-season page: last success, last attempt, failures since."""
    hist, leagues, divisions, pages = _refresh_inputs(spark, folder)
    return refresh.page_staleness(hist, leagues, pages, divisions)


def career_refresh_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Career rows the weekly refresh changes, with games and points before and after."""
    hist, leagues, divisions, pages = _refresh_inputs(spark, folder)
    seasons = tables.seasons(spark, folder)
    career.assert_known_seasons(hist, seasons)
    fresh = refresh.fresh_lines(hist, leagues, divisions, pages).checkpoint()
    # Only players with a latest-season line, stored or fresh, can change.
    names = history.of_latest_season(hist).select("name").union(fresh.select("name")).distinct()
    touched = hist.join(names, "name", "left_semi")
    latest = history.latest_season_value(hist)
    after = touched.where(F.col("season_id") != latest).select(*fresh.columns).unionByName(fresh)
    return refresh.career_refresh_delta(career.career_table(touched, seasons, validate=False),
                                        career.career_table(after, seasons, validate=False))


def refresh_and_publish(spark: SparkSession, folder: str, full: bool = False,
                        publish_path: str | None = None) -> DataFrame:
    """The weekly job: refresh, roll up and publish careers as CSV; returns the file read back."""
    hist, leagues, divisions, pages = _refresh_inputs(spark, folder)
    return publish.refresh_and_publish(
        hist, tables.seasons(spark, folder), leagues, divisions, pages,
        work_path=scratch_path(spark, "refreshed-history"),
        publish_path=publish_path or scratch_path(spark, "career-csv"), full=full)


def career_csv_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Careers published as headered CSV; returns the file read back."""
    path = path or scratch_path(spark, "career-csv")
    return publish.publish_careers(_careers(spark, folder), path)


def player_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Which league and printed name belong to the same person (spellings, leagues, jerseys and teams)."""
    return identity.player_identities(_hist(spark, folder))


# Archived pages, weeks and comparisons.

def html_tables_full_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Player lines of every successful fetch, also from tables that the strict extraction rejects."""
    return loose_tables.loose_page_lines(tables.pages(spark, folder))


def _archive_inputs(spark, folder):
    return _hist(spark, folder), tables.read_table(spark, folder, "archive_pages"), tables.divisions(spark, folder)


def history_page_audit(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per archived page, whether the stored older season still equals it; unmatched lines are written beside it."""
    return archive.write_audit(*_archive_inputs(spark, folder), path or scratch_path(spark, "audit"))


def correct_older_seasons(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The stored history with older seasons brought up to date from archived pages, written with its corrections."""
    return archive.write_corrected(*_archive_inputs(spark, folder), path or scratch_path(spark, "corrected"))


def stats_between_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """What each player did between one fetch of a page and the next."""
    return between_fetches.stats_between_fetches(tables.pages(spark, folder))


def closest_teammates(spark: SparkSession, folder: str) -> DataFrame:
    """Per player the teammate they shared most season rosters with."""
    return comparison.closest_teammates(_hist(spark, folder))


def division_adjusted_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's points against what an average player of the same divisions scores in as many games."""
    return comparison.division_adjusted_careers(_hist(spark, folder))


def division_strength(spark: SparkSession, folder: str) -> DataFrame:
    """How easy scoring is in each division and season, judged by players who played in several."""
    return strength.division_strength(_hist(spark, folder))


def career_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each career with the days it was valid, as pages of the latest season came in."""
    hist, leagues, divisions, pages = _refresh_inputs(spark, folder)
    return versions.career_versions(hist, tables.seasons(spark, folder), leagues, divisions, pages)


def player_turnover(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Players of every span of seasons, and how many were new, came back or were lost, from stored sketches."""
    return turnover.write_turnover(_hist(spark, folder), path or scratch_path(spark, "season-sketches"))


def tournament_visitors(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stored league players among the lines of tournaments; their tournament figures are written beside it."""
    return visitors.write_visitors(tables.read_table(spark, folder, "tournament_lines"), _hist(spark, folder),
                                   path or scratch_path(spark, "visitors"))
