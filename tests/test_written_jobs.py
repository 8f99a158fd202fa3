"""Jobs that write: their tables, their reports and the text that comes back."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from rinkstats import jobs
from rinkstats.functions.text import clean_cells
from rinkstats.operators import career, explore, history
from rinkstats.plans import publish, refresh
from rinkstats.schemas import CAREER, HISTORY_COLUMNS
from rinkstats.sources import csv_dialect, snapshot, tables
from tests import rows


def same(a, b) -> bool:
    return Counter(map(repr, map(tuple, a.collect()))) == Counter(map(repr, map(tuple, b.collect())))


def test_published_text_comes_back_exactly(spark, scratch):
    names = ["None", "NA", "null", "", " NaN ", 'a "quoted", name', "two\nlines", "Ren\u00e9e"]
    lines = [(n, 1, 1, 1, 0, None, 2, 2010, t, 1) for n, t in zip(names, ["N/A", "", None, "None", "x", "", "y", "z"])]
    careers = spark.createDataFrame(lines, CAREER)
    assert same(publish.publish_careers(careers, f"{scratch}/careers"), careers)
    # A later export takes the place of the first for every reader.
    assert same(publish.publish_careers(careers.limit(2), f"{scratch}/careers"), careers.limit(2))
    assert same(snapshot.snapshot_load(spark, f"{scratch}/careers").drop("loaded_at"), careers.limit(2))


def test_snapshot_with_other_columns_is_empty(spark, scratch):
    csv_dialect.write_csv(spark.range(3), f"{scratch}/other", {})
    assert snapshot.snapshot_load(spark, f"{scratch}/other").count() == 0


def test_exports_equal_the_career_table(spark, sf0001, scratch):
    assert same(jobs.career_csv_export(spark, sf0001, f"{scratch}/csv"), jobs.career_table(spark, sf0001))
    seasons = tables.seasons(spark, sf0001)
    refreshed = jobs.refresh_latest_season(spark, sf0001, f"{scratch}/refresh")
    assert same(jobs.refresh_and_publish(spark, sf0001), career.career_table(refreshed, seasons))
    assert spark.read.parquet(f"{scratch}/refresh/rejects").columns[-1] == "stored_rows"


def test_upsert_and_quality_write_their_reports(spark, sf0001, scratch):
    merged = jobs.refresh_upsert(spark, sf0001, f"{scratch}/table")
    assert same(spark.read.parquet(f"{scratch}/table/version=1").select(*HISTORY_COLUMNS), merged)
    assert spark.read.parquet(f"{scratch}/table-kept-pages/version=1").count() > 0
    assert spark.read.parquet(f"{scratch}/table").count() == merged.count()
    stored = tables.history(spark, sf0001)
    assert same(jobs.history_quality(spark, sf0001, f"{scratch}/quality"), history.history_quality(stored))
    clean = spark.read.parquet(f"{scratch}/quality/clean").count()
    assert clean + history.history_quality(stored).count() == stored.count()


def test_refresh_delta_equals_the_whole_rollup(spark, sf0001):
    seasons, stored = tables.seasons(spark, sf0001), tables.history(spark, sf0001)
    after = refresh.refresh_latest_season(stored, tables.leagues(spark, sf0001), tables.divisions(spark, sf0001),
                                          tables.pages(spark, sf0001))
    want = refresh.career_refresh_delta(career.career_table(stored, seasons), career.career_table(after, seasons))
    found = jobs.career_refresh_delta(spark, sf0001)
    assert same(found, want) and found.count() > 0


def test_every_named_entity_is_decoded(spark):
    cells = spark.createDataFrame([(["Ren&eacute;e", "&Ntilde;u&szlig;", "a&nbsp;&amp;&nbsp;b", "&nosuch;"],)], "c array<string>")
    assert cells.select(clean_cells(F.col("c"))).first()[0] == ["Renée", "Ñuß", "a & b", "&nosuch;"]


def test_totals_leave_out_nameless_lines(spark):
    lines = rows.history(spark, rows.HISTORY_ROWS + [("Di", "1", "T", None, None, None, None, None, None, None, 11, "D1", 1)])
    assert {r.name: r.points for r in explore.scorer_totals(lines).collect()} == {"Ada": 13, "Bo": 6, "Cy": 1, "Émile": 6, "Di": 0}
    assert explore.scatter_series(lines).where("name = 'Di'").first()[1:] == (0, 0, 0, 0)
