"""Stored older seasons against the pages that the sites' archives show today.

Leagues correct old seasons: a goal is credited to someone else, a player is added.
The weekly refresh replaces the latest season only, so the stored history keeps the
old lines. The audit finds such pages, and the correction brings their lines up to date.

Lines are compared whole, in all ten columns, once white space in stored text is made
plain. Equal lines are matched one to one through their numbers on both sides, so a
line stored twice and shown once leaves one over, and no line is compared with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkstats.functions.columns import url_param
from rinkstats.schemas import HISTORY, HISTORY_COLUMNS, LINE_COLUMNS
from rinkstats.session import checkpoint_root
from rinkstats.sources.loose_tables import loose_tables

PAGE = ["league_id", "season_id", "division"]
# Pages whose addresses and keys are sent to every task at most, about 10 MB; more are joined by a shuffle.
BROADCAST_PAGES = 50_000


def plain_line() -> Column:
    """The ten columns of a stored line as one value: single spaces, trimmed, empty text NULL."""
    def plain(name: str) -> Column:
        text = F.trim(F.regexp_replace(name, r"(?U)\s+", " "))
        return F.when(text != "", text)

    return F.struct(*[(plain(c) if HISTORY[c].dataType.simpleString() == "string" else F.col(c)).alias(c)
                      for c in LINE_COLUMNS])


def newest_archived(archive: DataFrame, divisions: DataFrame) -> DataFrame:
    """Per url its newest saved page: what its address names, the level's label and its ``lines``.

    Written to the checkpoint folder, so that pages are read once.
    """
    checkpoint_root(archive.sparkSession)
    newest = archive.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_newest"))
    chosen = archive.join(newest.select("_newest.fetch_id"), "fetch_id", "left_semi")
    url = F.col("url")
    pages = loose_tables(chosen.select("url", "fetched_at", "fetch_id", "html")).select(
        "url", "fetched_at", "fetch_id", url_param(url, "league").try_cast("bigint").alias("league_id"),
        url_param(url, "season").try_cast("int").alias("season_id"), url_param(url, "level").alias("division_id"), "lines")
    return pages.join(divisions.select("division_id", "division"), "division_id", "left").checkpoint()


def _few(pages: DataFrame) -> DataFrame:
    """``pages``, sent to every task when joined if they are few.

    Spark can't tell how many rows a checkpoint holds, and would shuffle the whole history to join them.
    """
    return F.broadcast(pages) if pages.count() <= BROADCAST_PAGES else pages


def line_counts(pages: DataFrame, history: DataFrame) -> DataFrame:
    """Per url and distinct line: how often it is ``stored`` and how often the page shows it (``shown``)."""
    stored = (history.join(_few(pages.select("url", *PAGE)), PAGE)
              .select("url", plain_line().alias("line"), F.lit(1).alias("stored"), F.lit(0).alias("shown")))
    shown = pages.select("url", F.explode("lines").alias("line"), F.lit(0).alias("stored"), F.lit(1).alias("shown"))
    # Casting gives both sides' lines one type.
    kind = stored.schema["line"].dataType
    return (stored.union(shown.withColumn("line", F.col("line").cast(kind))).groupBy("url", "line")
            .agg(F.sum("stored").alias("stored"), F.sum("shown").alias("shown")))


def audit(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per archived url: lines on both sides, matched lines, and whether the page has changed."""
    per_url = counts.groupBy("url").agg(F.sum("stored").alias("s"), F.sum("shown").alias("p"),
                                        F.sum(F.least("stored", "shown")).alias("m"))
    known = pages.select("url", "league_id", "season_id", "division_id", F.col("lines").isNotNull().alias("usable"))
    s, p, m = (F.coalesce(F.col(c), F.lit(0)) for c in "spm")
    status = F.when(~F.col("usable"), "unusable").when((s == m) & (p == m), "same").otherwise("changed")
    return known.join(per_url, "url", "left").select(
        "url", "league_id", "season_id", "division_id", s.alias("stored_lines"), p.alias("page_lines"),
        m.alias("matched"), status.alias("status"))


def differences(counts: DataFrame) -> DataFrame:
    """Unmatched lines of both sides: ``side`` is 'stored' or 'page', ``times`` how many are left over."""
    over = F.col("stored") - F.col("shown")
    return (counts.where(over != 0)
            .select("url", F.when(over > 0, "stored").otherwise("page").alias("side"), F.abs(over).alias("times"), "line.*"))


def write_audit(history: DataFrame, archive: DataFrame, divisions: DataFrame, path: str) -> DataFrame:
    """Audit every archived page; unmatched lines are written to ``path``/differences, the audit to ``path``/pages."""
    pages = newest_archived(archive, divisions)
    counts = line_counts(pages, history).checkpoint()
    differences(counts).write.parquet(f"{path}/differences")
    audit(pages, counts).write.parquet(f"{path}/pages")
    return history.sparkSession.read.parquet(f"{path}/pages")


def corrected(history: DataFrame, counts: DataFrame) -> DataFrame:
    """``history`` with the differing lines of ``counts`` (pinned, with their page) taken out or added.

    Only lines of pages that lose some are compared; all others pass through unmoved.
    """
    over = counts.where(F.col("stored") > F.col("shown")).select(*PAGE, "line", (F.col("stored") - F.col("shown")).alias("_over"))
    losing = _few(over.select(*PAGE).distinct())
    kept = history.join(losing, PAGE, "left_anti").select(*HISTORY_COLUMNS)
    # Of equal lines the first few go, as many as the page doesn't show.
    equal = Window.partitionBy(*PAGE, "line").orderBy(*LINE_COLUMNS)
    rest = (history.join(losing, PAGE, "left_semi").select(*HISTORY_COLUMNS, plain_line().alias("line"))
            .join(over, [*PAGE, "line"], "left").withColumn("_no", F.row_number().over(equal))
            .where(F.col("_over").isNull() | (F.col("_no") > F.col("_over"))).select(*HISTORY_COLUMNS))
    missing = F.sequence(F.lit(1), (F.col("shown") - F.col("stored")).cast("int"))
    added = (counts.where(F.col("shown") > F.col("stored")).withColumn("_copy", F.explode(missing))
             .select("line.*", *PAGE).select(*HISTORY_COLUMNS))
    return kept.unionByName(rest).unionByName(added)


def write_corrected(history: DataFrame, archive: DataFrame, divisions: DataFrame, path: str) -> DataFrame:
    """The history with the changed pages' lines brought up to date, written to ``path``/history.

    The pages' removed ('stored') and added ('page') lines go to ``path``/corrections. If several
    urls name one league, season and division, the page saved last counts. A page without a usable
    table or a known division changes nothing, and neither does it leave room for an older one.
    """
    pages = newest_archived(archive, divisions)
    last = pages.groupBy(*PAGE).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_last"))
    counted = (pages.where(F.col("division").isNotNull()).join(_few(last.select("_last.fetch_id")), "fetch_id", "left_semi")
               .where(F.col("lines").isNotNull()))
    counts = line_counts(counted, history).where(F.col("stored") != F.col("shown")).join(counted.select("url", *PAGE), "url").checkpoint()
    differences(counts).write.parquet(f"{path}/corrections")
    corrected(history, counts).write.parquet(f"{path}/history")
    return history.sparkSession.read.schema(HISTORY).parquet(f"{path}/history")
