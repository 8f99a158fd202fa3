"""Statistics-table extraction and the weekly refresh on invented pages."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rinkstats.plans import refresh
from tests import rows

HEADER = ("<tr><th colspan=\"10\">Player Stats</th></tr>"
          "<tr><th>Name</th><th>#</th><th>Team</th><th>GP</th><th>Goals</th><th>Ass.</th>"
          "<th>Hat</th><th>Min</th><th>Pts/Game</th><th>Pts</th></tr>")

# The page of season 14, division D1 (invented content).
FRESH_D1 = ("<html><head><script>var t = '<table>';</script></head><body><!-- <table> -->"
            "<table>" + HEADER +
            "<tr><td><a href=\"/p/1\">Ada</a></td><td>9</td><td>Zebras</td><td>3</td><td>2</td>"
            "<td>2</td><td>0</td><td>0</td><td>1.33</td><td>4</td></tr>\n"
            "<tr><td> Dee </td><td></td><td>Ants &amp; Co</td><td>1</td><td>0</td><td>0</td>"
            "<td>0</td><td>0</td><td>0.00</td><td>0</td></tr>"
            "</table><table><tr><th>A second table, ignored</th></tr></table></body></html>")

VARIANTS = {
    1: ("no_table", "<html><body><p>No statistics.</p></body></html>"),
    2: ("bad_header", "<table><tr><th>Name</th><th>GP</th></tr><tr><td>X</td><td>1</td></tr></table>"),
    3: ("unsupported_markup", "<table>" + HEADER + "<tr><td>Y<table><tr><td>C</td></tr></table></td>"
        "<td>1</td><td>T</td><td>1</td><td>0</td><td>0</td><td>0</td><td>0</td><td>0</td><td>0</td></tr></table>"),
    4: (None, "<TABLE><tr><th colspan=9>x</th></tr><tr><th>Pts</th><th>Name</th><th>GP</th><th>Goals</th>"
        "<th>Ass.</th><th>#</th><th>Team</th><th>Min</th><th>Pts/Game</th></tr>"
        "<tr><td>1,204</td><td>Ren&#233;e&nbsp; &#x4E;oir</td><td>1,100</td><td>600</td><td>604</td>"
        "<td>00</td><td>Les Castors &#201;clair</td><td></td><td>1.09</td></tr>"
        "<tr><td>1</td><td>Rep</td><td>1</td><td>1</td><td>0</td><td>1</td><td>T</td><td>0</td><td>1.00</td></tr>"
        "<tr><td>1</td><td>Rep</td><td>1</td><td>1</td><td>0</td><td>1</td><td>T</td><td>0</td><td>1.00</td></tr>"
        "</TABLE>"),
    5: (None, "<table>" + HEADER + "</table>"),
}


def _pages(spark, items):
    """items: (fetch_id, url, status, html, fetched_at)."""
    return spark.createDataFrame(items, "fetch_id long, url string, status int, html string, fetched_at timestamp")


T0 = dt.datetime(2026, 9, 2, 9, 0)


def _refresh_inputs(spark, d1_html, d3=None):
    leagues = spark.createDataFrame(
        [(1, "L", "stats.example", ["99", "210"], False, 11)],
        "league_id long, league_name string, site_host string, levels array<string>, "
        "backfill boolean, first_season_id int")
    divisions = spark.createDataFrame([("99", "D1"), ("210", "D3")], "division_id string, division string")
    url = "https://stats.example/stats/players?league=1&season=14&level={}"
    items = [(100, url.format(99), 200, d1_html, T0),
             (101, url.format(99), 200, "<p>older and late</p>", T0 - dt.timedelta(days=3)),
             (102, url.format(99), 500, None, T0 + dt.timedelta(hours=1))]
    if d3 is not None:
        items.append((103, url.format(210), 200, d3, T0))
    return rows.history(spark), leagues, divisions, _pages(spark, items)


def test_refresh_replaces_latest_season(spark):
    history, leagues, divisions, pages = _refresh_inputs(spark, FRESH_D1)
    out = refresh.refresh_latest_season(history, leagues, divisions, pages)
    assert out.count() == 8
    by_name = {r.name: r for r in out.groupBy("name").agg(
        F.sum("gp").alias("gp"), F.sum("goals").alias("goals"), F.sum("assists").alias("assists"),
        F.sum("pts").alias("pts")).collect()}
    assert (by_name["Ada"].gp, by_name["Ada"].goals, by_name["Ada"].assists, by_name["Ada"].pts) == (15, 9, 7, 16)
    assert "Cy" not in by_name and "Dee" in by_name
    assert out.where("name = 'Dee'").first().team == "Ants & Co"
    rejects = [(r.division_id, r.reason, r.stored_rows)
               for r in refresh.refresh_rejects(history, leagues, divisions, pages).collect()]
    assert rejects == [("210", "missing", 1)]


def test_refresh_is_repeatable_and_keeps_older_seasons(spark):
    history, leagues, divisions, pages = _refresh_inputs(spark, FRESH_D1)
    once = refresh.refresh_latest_season(history, leagues, divisions, pages)
    again = refresh.refresh_latest_season(history, leagues, divisions, pages)
    assert Counter(once.collect()) == Counter(again.collect())
    assert Counter(once.where("season_id <> 14").collect()) == \
        Counter(history.where("season_id <> 14").collect())


def test_upsert_keeps_pages_without_usable_fetch(spark):
    history, leagues, divisions, pages = _refresh_inputs(spark, FRESH_D1)
    out = refresh.refresh_upsert(history, leagues, divisions, pages)
    assert out.where("name = 'Cy' and season_id = 14").count() == 1
    assert out.where("name = 'Dee'").count() == 1


def test_refresh_diff(spark):
    history, leagues, divisions, pages = _refresh_inputs(spark, FRESH_D1)
    diff = {(r.name, r.team): r.change for r in refresh.refresh_diff(history, leagues, divisions, pages).collect()}
    assert diff[("Ada", "Zebras")] == "changed"
    assert diff[("Cy", "Moles")] == "removed"
    assert diff[("Dee", "Ants & Co")] == "added"


def test_weekly_refresh_writes_new_location_and_reruns_the_same(spark, scratch):
    history, leagues, divisions, pages = _refresh_inputs(spark, FRESH_D1)
    out = f"{scratch}/week"
    first = Counter(refresh.run_weekly_refresh(history, leagues, divisions, pages, out).collect())
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        refresh.run_weekly_refresh(history, leagues, divisions, pages, out)
    second = Counter(refresh.run_weekly_refresh(history, leagues, divisions, pages, f"{out}-again").collect())
    assert first == second == Counter(refresh.refresh_latest_season(history, leagues, divisions, pages).collect())
    assert spark.read.parquet(f"{out}/rejects").count() == 1


def test_upsert_writes_a_new_version(spark, scratch):
    history, leagues, divisions, pages = _refresh_inputs(spark, FRESH_D1)
    merged = refresh.run_upsert(history, leagues, divisions, pages, f"{scratch}/table", "1")
    assert Counter(merged.collect()) == Counter(refresh.refresh_upsert(history, leagues, divisions, pages).collect())
    assert spark.read.parquet(f"{scratch}/table-kept-pages/version=1").count() == 1
