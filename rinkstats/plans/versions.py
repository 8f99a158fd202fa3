"""Every version of the career table, with the days it was valid.

Between two fetch days only careers on changed pages can change. Each line
therefore carries the days on which it counted: stored lines of older seasons from
the first day on, a page's lines until the page's next successful fetch. A name's
career is added up once for each stretch between two of its own changes, not once
a day, and equal neighbouring stretches become one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkstats.functions.columns import utc_day
from rinkstats.operators.career import STATS, assert_known_seasons, careers_from_pairs, team_rollup
from rinkstats.operators.history import drop_latest_season
from rinkstats.plans.grid import chosen_tables
from rinkstats.plans.refresh import latest_cells
from rinkstats.session import checkpoint_root
from rinkstats.sources.pages import lines_of_tables

SPAN = ["since", "until"]
ROLLED = ["name", "team", *STATS, "season_id", *SPAN]
CAREER = [*STATS, "most_recent_season", "team", "primary_team_gp"]


def page_versions(cells: DataFrame, pages: DataFrame) -> DataFrame:
    """Grid cells with the fetch that serves them from day ``since`` until before day ``until`` (NULL: still).

    The last successful fetch of a day serves it, by the time taken, then ``fetch_id``.
    """
    checkpoint_root(pages.sparkSession)
    log = (pages.where(F.col("status") == 200).select("url", "fetched_at", "fetch_id")
           .join(cells.select("url"), "url", "left_semi"))
    served = log.groupBy("url", utc_day(F.col("fetched_at")).alias("since")).agg(
        F.max(F.struct("fetched_at", "fetch_id")).alias("_last"))
    following = F.lead("since").over(Window.partitionBy("url").orderBy("since"))
    served = served.select("url", "since", following.alias("until"), F.col("_last.fetch_id").alias("fetch_id"))
    return cells.join(served, "url").checkpoint()


def _first_team_and_rest(careers: DataFrame) -> DataFrame:
    """Careers of a part of the lines as two rows each, which add up with those of other parts.

    Only a part's first team can be the first of all, so its other teams need no rows of their own.
    """
    team = F.struct("team", F.col("primary_team_gp").alias("gp"), *[F.lit(0).cast("bigint").alias(c) for c in STATS[1:]])
    rest = F.struct(F.lit(None).cast("string").alias("team"),
                    (F.col("gp") - F.coalesce("primary_team_gp", F.lit(0))).alias("gp"), *STATS[1:])
    return careers.select("name", *SPAN, F.col("most_recent_season").alias("year"),
                          F.explode(F.array(team, rest)).alias("_part")).select("name", *SPAN, "year", "_part.*")


def career_versions(history: DataFrame, seasons: DataFrame, leagues: DataFrame,
                    divisions: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per name and unbroken run of fetch days on which its career stayed the same.

    A day's careers are those of the stored history with its latest season replaced by the
    pages as fetched by the end of that day. ``valid_to`` is the first day after the run, NULL
    for careers still valid. Days on which a name is missing have no row; without any fetch
    there are no days and no rows. After the first rollup a name has at most one row for each
    pair of days, so nothing that is gathered per name grows with the lines.
    """
    assert_known_seasons(history, seasons)
    served = page_versions(latest_cells(history, leagues, divisions), pages)
    # Written before its lines are read, so that they are dealt out evenly.
    tables = chosen_tables(served, pages).repartition("fetch_id").checkpoint()
    fresh = (lines_of_tables(tables)
             .join(served.select("fetch_id", "season_id", *SPAN), "fetch_id").select(*ROLLED))
    first_day = pages.agg(utc_day(F.min("fetched_at"))).scalar()
    stored = (drop_latest_season(history).withColumn("since", first_day)
              .withColumn("until", F.lit(None).cast("date")).where(F.col("since").isNotNull()).select(*ROLLED))
    parts = _first_team_and_rest(careers_from_pairs(
        team_rollup(stored.unionByName(fresh), seasons, SPAN), by=SPAN))

    name = Window.partitionBy("name")
    changes = F.array_sort(F.array_union(F.collect_set("since").over(name), F.collect_set("until").over(name)))
    stretches = F.transform("_changes", lambda day, i: F.struct(
        day.alias("since"), F.get("_changes", i + 1).alias("until")))
    covered = F.filter(stretches, lambda s: (s["since"] >= F.col("since"))
                       & (F.col("until").isNull() | (s["since"] < F.col("until"))))
    spread = (parts.withColumn("_changes", changes).withColumn("_stretch", F.explode(covered))
              .drop(*SPAN).select("*", "_stretch.*"))
    careers = careers_from_pairs(spread, by=SPAN, merge=True)

    order = name.orderBy("since")
    state = F.struct(*CAREER)
    goes_on = F.lag(state).over(order).eqNullSafe(state) & F.lag("until").over(order).eqNullSafe(F.col("since"))
    runs = careers.withColumn("_starts", (~goes_on).cast("int")).withColumn("_run", F.sum("_starts").over(order))
    return runs.groupBy("name", "_run", *CAREER).agg(
        F.min("since").alias("valid_from"), F.max_by("until", "since").alias("valid_to")).drop("_run")
