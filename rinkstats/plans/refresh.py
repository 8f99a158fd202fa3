"""Weekly refresh of the latest season.

The latest season L is the highest season id of the stored history. The
refresh keeps every stored line of other seasons and replaces season L with
the lines of each league-level page's newest successful fetch. A page that is
missing or unusable contributes nothing, so that league and division loses
its season-L lines; the rejects report makes the loss visible. The stored
history is never written over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkstats.functions.columns import zero_if_null
from rinkstats.operators.history import drop_latest_season, latest_season_value, of_latest_season
from rinkstats.plans.grid import cell_lines, cell_rejects, choose_fetches, chosen_tables, season_cells
from rinkstats.schemas import HISTORY_COLUMNS


def latest_cells(history: DataFrame, leagues: DataFrame, divisions: DataFrame) -> DataFrame:
    """Grid cells of season L for every league and level."""
    return season_cells(leagues, divisions, latest_season_value(history))


def _chosen(history, leagues, divisions, pages):
    chosen = choose_fetches(latest_cells(history, leagues, divisions), pages)
    return chosen, chosen_tables(chosen, pages)


def fresh_lines(history: DataFrame, leagues: DataFrame, divisions: DataFrame,
                pages: DataFrame, parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Season-L lines of every page's newest usable fetch."""
    chosen, tables = parsed or _chosen(history, leagues, divisions, pages)
    return cell_lines(chosen, tables).select(*HISTORY_COLUMNS)


def refresh_latest_season(history: DataFrame, leagues: DataFrame, divisions: DataFrame,
                          pages: DataFrame, parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The stored history with season L replaced by fresh lines."""
    kept = drop_latest_season(history).select(*HISTORY_COLUMNS)
    return kept.unionByName(fresh_lines(history, leagues, divisions, pages, parsed))


def _stored_rows_per_page(history: DataFrame) -> DataFrame:
    return (of_latest_season(history).groupBy("league_id", "division")
            .agg(F.count(F.lit(1)).alias("stored_rows")))


def refresh_rejects(history: DataFrame, leagues: DataFrame, divisions: DataFrame,
                    pages: DataFrame, parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Season-L pages the refresh could not use, with the stored lines it therefore drops."""
    chosen, tables = parsed or _chosen(history, leagues, divisions, pages)
    rejects = cell_rejects(chosen, tables)
    joined = rejects.join(_stored_rows_per_page(history), ["league_id", "division"], "left")
    return joined.select("league_id", "division_id", "url", "reason",
                         zero_if_null(F.col("stored_rows")).alias("stored_rows"))


def refresh_upsert(history: DataFrame, leagues: DataFrame, divisions: DataFrame,
                   pages: DataFrame, parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Merge season L page by page: a page with a usable fresh fetch replaces
    the stored season-L lines of its league and division (even with no body
    rows); other stored season-L lines stay as stored."""
    chosen, tables = parsed or _chosen(history, leagues, divisions, pages)
    usable = (chosen.join(tables.select("fetch_id", "reason"), "fetch_id")
              .where(F.col("reason").isNull()).select("league_id", "division").distinct())
    current = of_latest_season(history)
    kept_current = current.join(usable, ["league_id", "division"], "left_anti")
    fresh = cell_lines(chosen, tables).select(*HISTORY_COLUMNS)
    return (drop_latest_season(history).select(*HISTORY_COLUMNS)
            .unionByName(kept_current.select(*HISTORY_COLUMNS))
            .unionByName(fresh))


def write_history_version(history: DataFrame, root: str, version: str) -> str:
    """Write a history as a new version folder of a history table; returns its path.

    Versions are never overwritten in place, so readers of an older version are
    unaffected and a failed write leaves the previous versions intact.
    """
    path = f"{root.rstrip('/')}/version={version}"
    history.write.mode("errorifexists").partitionBy("season_id").parquet(path)
    return path


def run_weekly_refresh(history: DataFrame, leagues: DataFrame, divisions: DataFrame,
                       pages: DataFrame, out_root: str) -> DataFrame:
    """Write the refreshed history and its rejects report under ``out_root``.

    The stored history is only read. The season's pages are parsed once for
    both outputs (kept in memory, spilling to disk). The refreshed lines go to
    ``out_root/history`` (partitioned by season) and the unusable pages to
    ``out_root/rejects``; neither may exist yet. Returns the written history.
    """
    spark = history.sparkSession
    chosen, tables = _chosen(history, leagues, divisions, pages)
    # The season's parsed pages feed both outputs; keep them rather than parse twice.
    tables = tables.persist()
    try:
        refresh_latest_season(history, leagues, divisions, pages, (chosen, tables)) \
            .write.partitionBy("season_id").parquet(f"{out_root}/history")
        refresh_rejects(history, leagues, divisions, pages, (chosen, tables)) \
            .write.parquet(f"{out_root}/rejects")
    finally:
        tables.unpersist()
    return spark.read.parquet(f"{out_root}/history").select(*HISTORY_COLUMNS)


def run_upsert(history: DataFrame, leagues: DataFrame, divisions: DataFrame,
               pages: DataFrame, table_root: str, version: str) -> DataFrame:
    """Write the page-by-page merge as a new version of the history table,
    with a report of the season pages that kept their stored lines beside the table."""
    spark = history.sparkSession
    chosen, tables = _chosen(history, leagues, divisions, pages)
    parsed = (chosen, tables.persist())
    try:
        merged = refresh_upsert(history, leagues, divisions, pages, parsed)
        path = write_history_version(merged, table_root, version)
        refresh_rejects(history, leagues, divisions, pages, parsed).write.parquet(
            f"{table_root.rstrip('/')}-kept-pages/version={version}")
    finally:
        tables.unpersist()
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


DIFF_KEYS = ("league_id", "division", "name", "team")


def refresh_diff(history: DataFrame, leagues: DataFrame, divisions: DataFrame,
                 pages: DataFrame) -> DataFrame:
    """Stored against fresh season-L lines per league, division, player and team.

    Both sides are tagged and unioned, then aggregated once by the key (NULL
    name or team forming their own groups); no join is needed.
    """
    old = of_latest_season(history).select(
        *DIFF_KEYS, F.col("gp").alias("o_gp"), F.col("pts").alias("o_pts"),
        F.lit(None).cast("bigint").alias("n_gp"), F.lit(None).cast("bigint").alias("n_pts"),
        F.lit(True).alias("o"), F.lit(False).alias("n"))
    new = fresh_lines(history, leagues, divisions, pages).select(
        *DIFF_KEYS, F.lit(None).cast("bigint").alias("o_gp"), F.lit(None).cast("bigint").alias("o_pts"),
        F.col("gp").alias("n_gp"), F.col("pts").alias("n_pts"),
        F.lit(False).alias("o"), F.lit(True).alias("n"))
    sides = old.unionByName(new).groupBy(*DIFF_KEYS).agg(
        F.max("o").alias("o"), F.max("n").alias("n"),
        F.sum("o_gp").alias("o_gp"), F.sum("o_pts").alias("o_pts"),
        F.sum("n_gp").alias("n_gp"), F.sum("n_pts").alias("n_pts"))
    side = lambda flag, c: F.when(F.col(flag), zero_if_null(F.col(c)))
    old_gp, old_pts = side("o", "o_gp"), side("o", "o_pts")
    new_gp, new_pts = side("n", "n_gp"), side("n", "n_pts")
    change = (F.when(~F.col("o"), F.lit("added")).when(~F.col("n"), F.lit("removed"))
              .when((old_gp != new_gp) | (old_pts != new_pts), F.lit("changed"))
              .otherwise(F.lit("same")))
    return sides.select(*DIFF_KEYS, old_gp.alias("old_gp"), old_pts.alias("old_pts"),
                        new_gp.alias("new_gp"), new_pts.alias("new_pts"), change.alias("change"))


def page_staleness(history: DataFrame, leagues: DataFrame, pages: DataFrame,
                   divisions: DataFrame) -> DataFrame:
    """Per season-L page: last success, last attempt, and failures since the last success."""
    cells = latest_cells(history, leagues, divisions).select("league_id", "division_id", "url")
    log = pages.select("url", "fetched_at", "status").join(cells.select("url"), "url", "left_semi")
    ok = F.col("status") == 200
    last_ok = F.max(F.when(ok, F.col("fetched_at"))).over(Window.partitionBy("url"))
    log = log.withColumn("_last_ok", last_ok)
    failed_after = (~ok | F.col("status").isNull()) & (
        F.col("_last_ok").isNull() | (F.col("fetched_at") > F.col("_last_ok")))
    stats = log.groupBy("url").agg(
        F.max("_last_ok").alias("last_success_at"), F.max("fetched_at").alias("last_attempt_at"),
        F.count(F.when(failed_after, 1)).alias("failed_since"))
    joined = cells.join(stats, "url", "left")
    return joined.select("league_id", "division_id", "last_success_at", "last_attempt_at",
                         zero_if_null(F.col("failed_since")).alias("failed_since"))


def career_refresh_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Career rows the refresh changes: present on one side only, or differing
    in any column (NULL equal to NULL)."""
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in before.columns])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in after.columns])
    joined = b.join(a, F.col("b_name") == F.col("a_name"), "full_outer")
    same = None
    for c in before.columns:
        eq = F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        same = eq if same is None else same & eq
    status = (F.when(F.col("b_name").isNull(), F.lit("new"))
              .when(F.col("a_name").isNull(), F.lit("gone")).otherwise(F.lit("changed")))
    return joined.where(~same).select(
        F.coalesce("b_name", "a_name").alias("name"),
        F.col("b_gp").alias("before_gp"), F.col("b_pts").alias("before_pts"),
        F.col("a_gp").alias("after_gp"), F.col("a_pts").alias("after_pts"), status.alias("status"))


# Reference SQL (DuckDB, tables registered as views under their names).

PAGE_STALENESS_SQL = """
with cells as (
  select league_id, division_id,
    'https://' || site_host || '/stats/players?league=' || cast(league_id as varchar)
      || '&season=' || cast((select max(season_id) from player_history) as varchar)
      || '&level=' || division_id as url
  from (select league_id, site_host, unnest(levels) as division_id from leagues)),
log as (
  select url, fetched_at, status,
    max(case when status = 200 then fetched_at end) over (partition by url) as last_ok
  from stat_pages where url in (select url from cells))
select c.league_id, c.division_id, max(l.last_ok) as last_success_at,
  max(l.fetched_at) as last_attempt_at,
  count(l.url) filter (where l.status <> 200 and (l.last_ok is null or l.fetched_at > l.last_ok))
    as failed_since
from cells c left join log l using (url)
group by c.league_id, c.division_id
"""


# Reference SQL for the refresh and backfill plans (DuckDB). Besides the tables it reads
# the views page_lines and page_fetch_rejects: the extracted lines and rejects of every
# fetch, as :mod:`rinkstats.sources.pages` produces them.

_NEWEST_FETCH = """
newest as (
  select url, fetch_id from (
    select url, fetch_id, row_number() over (partition by url order by fetched_at desc, fetch_id desc) as rn
    from stat_pages where status = 200) where rn = 1)"""

_LATEST_CELLS = """
latest as (select max(season_id) as l from player_history),
cells as (
  select x.league_id, cast((select l from latest) as int) as season_id, x.division_id, d.division,
    'https://' || x.site_host || '/stats/players?league=' || cast(x.league_id as varchar)
      || '&season=' || cast((select l from latest) as varchar) || '&level=' || x.division_id as url
  from (select league_id, site_host, unnest(levels) as division_id from leagues) x
  left join division_map d using (division_id))"""

_BACKFILL_CELLS = """
cells as (
  select x.league_id, s.season_id, x.division_id, d.division,
    'https://' || x.site_host || '/stats/players?league=' || cast(x.league_id as varchar)
      || '&season=' || cast(s.season_id as varchar) || '&level=' || x.division_id as url
  from (select league_id, site_host, unnest(levels) as division_id from leagues where backfill) x
  cross join season_dim s left join division_map d using (division_id))"""

_CELL_LINES = """
select p.name, p.jersey, p.team, p.gp, p.goals, p.assists, p.hat_tricks, p.minutes, p.pts_per_game,
  p.pts, c.season_id, c.division, c.league_id
from cells c join newest n using (url) join page_lines p on p.fetch_id = n.fetch_id"""

_CELL_REJECTS = """
select c.*, case when n.fetch_id is null then 'missing' else r.reason end as reason
from cells c left join newest n using (url) left join page_fetch_rejects r on r.fetch_id = n.fetch_id
where n.fetch_id is null or r.reason is not null"""

REFRESH_LATEST_SEASON_SQL = f"""
with {_NEWEST_FETCH}, {_LATEST_CELLS}
select * from player_history where season_id <> (select l from latest)
union all {_CELL_LINES}
"""

REFRESH_REJECTS_SQL = f"""
with {_NEWEST_FETCH}, {_LATEST_CELLS},
rejects as ({_CELL_REJECTS}),
stored as (
  select league_id, division, count(*) as n from player_history
  where season_id = (select l from latest) group by league_id, division)
select r.league_id, r.division_id, r.url, r.reason, coalesce(s.n, 0) as stored_rows
from rejects r left join stored s on s.league_id = r.league_id and s.division = r.division
"""

FULL_BACKFILL_SQL = f"with {_NEWEST_FETCH}, {_BACKFILL_CELLS} {_CELL_LINES}"

SKIPPED_PAGES_SQL = f"""
with {_NEWEST_FETCH}, {_BACKFILL_CELLS}
select league_id, season_id, division_id, url, reason from ({_CELL_REJECTS})
"""

REFRESH_UPSERT_SQL = f"""
with {_NEWEST_FETCH}, {_LATEST_CELLS},
usable as (
  select distinct c.league_id, c.division from cells c join newest n using (url)
  where n.fetch_id not in (select fetch_id from page_fetch_rejects))
select * from player_history where season_id <> (select l from latest)
union all
select h.* from player_history h
where h.season_id = (select l from latest)
  and not exists (select 1 from usable u where u.league_id = h.league_id and u.division = h.division)
union all {_CELL_LINES}
"""

REFRESH_DIFF_SQL = f"""
with {_NEWEST_FETCH}, {_LATEST_CELLS},
fresh as ({_CELL_LINES}),
old as (
  select league_id, division, name, team, cast(sum(coalesce(gp, 0)) as bigint) as gp,
    cast(sum(coalesce(pts, 0)) as bigint) as pts
  from player_history where season_id = (select l from latest) group by all),
new as (
  select league_id, division, name, team, cast(sum(coalesce(gp, 0)) as bigint) as gp,
    cast(sum(coalesce(pts, 0)) as bigint) as pts
  from fresh group by all)
select coalesce(o.league_id, n.league_id) as league_id, coalesce(o.division, n.division) as division,
  case when o.league_id is null then n.name else o.name end as name,
  case when o.league_id is null then n.team else o.team end as team,
  o.gp as old_gp, o.pts as old_pts, n.gp as new_gp, n.pts as new_pts,
  case when o.league_id is null then 'added' when n.league_id is null then 'removed'
       when o.gp <> n.gp or o.pts <> n.pts then 'changed' else 'same' end as change
from old o full outer join new n
  on o.league_id = n.league_id and o.division = n.division
  and o.name is not distinct from n.name and o.team is not distinct from n.team
"""
