"""Streaming jobs: results after a stop and restart equal the batch answers."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from rinkstats.operators.career import career_table, team_rollup
from rinkstats.schemas import HISTORY_COLUMNS
from rinkstats.streaming import fetch_stream as fs
from rinkstats.streaming.batch_log import entries
from tests.rows import history, seasons

T0 = dt.datetime(2026, 9, 2, 9, 0)


def _fetches(spark):
    """Invented fetches: weekly refetches, failures and one fetch arriving nine days late."""
    items, fid = [], 0
    for week in range(6):
        for page in range(4):
            fid += 1
            status = 500 if (week + page) % 5 == 0 else 200
            items.append((fid, f"https://s{page % 2}.example/stats/players?league=1&season=66&level={page}",
                          T0 + dt.timedelta(days=7 * week, minutes=page), status, f"<p>{fid}</p>"))
    fid += 1
    items.append((fid, "https://s0.example/stats/players?league=1&season=66&level=0",
                  T0 + dt.timedelta(days=26), 200, "<p>late</p>"))
    return spark.createDataFrame(items, fs.FETCHES)


def _stage(df, folder, start, parts):
    """Write fetches in arrival order as numbered files, one per future micro-batch."""
    ids = sorted(r.fetch_id for r in df.select("fetch_id").collect())
    chunk = len(ids) // parts + 1
    for i in range(parts):
        lo, hi = ids[0] + i * chunk, ids[0] + (i + 1) * chunk
        df.where((F.col("fetch_id") >= lo) & (F.col("fetch_id") < hi)).coalesce(1) \
            .write.parquet(os.path.join(folder, f"part-{start + i:05d}"))
        time.sleep(0.05)


def _run_twice(spark, scratch, start, read):
    fetches = _fetches(spark)
    source = os.path.join(scratch, "source")
    first = fetches.where("fetch_id <= 12")
    rest = fetches.where("fetch_id > 12")
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    _stage(first, source, 0, 2)
    start(fs.read_fetch_stream(spark, f"{source}/*", 1), checkpoint, sink, merge_every=2).awaitTermination()
    _stage(rest, source, 10, 3)
    start(fs.read_fetch_stream(spark, f"{source}/*", 1), checkpoint, sink, merge_every=2).awaitTermination()
    return fetches, read(spark, sink)


LABELS = "Name # Team GP Goals Ass. Hat Min Pts/Game Pts".split()


def _season_page(players):
    """An invented statistics page: a title row, a label row and a line for each (name, team, goals)."""
    cells = [[name, "7", team, 3, goals, 1, 0, 2, "1.00", goals + 1] for name, team, goals in players]
    return ("<table><tr><th>Players</th></tr><tr>" + "".join(f"<th>{x}</th>" for x in LABELS) + "</tr>"
            + "".join("<tr>" + "".join(f"<td>{x}</td>" for x in row) + "</tr>" for row in cells) + "</table>")


def test_live_season_and_careers_survive_restart_and_replay(spark, scratch):
    """A player leaves a page, a late fetch is ignored, and a batch is written twice."""
    url = "https://s0.example/stats/players?league=1&season=66&level={}"
    fetched = [(1, 0, 0, 200, [("Ann", "Owls", 1), ("Bo", "Owls", 2)]), (2, 1, 0, 200, [("Cy", "Bats", 4)]),
               (3, 0, 7, 200, [("Ann", "Owls", 5)]), (4, 1, 7, 500, []), (5, 1, 14, 200, [("Ann", "Bats", 1)]),
               (6, 0, 3, 200, [("Dee", "Owls", 9)])]
    fetches = spark.createDataFrame([(i, url.format(level), T0 + dt.timedelta(days=day), status, _season_page(rows))
                                     for i, level, day, status, rows in fetched], fs.FETCHES)
    cells = spark.createDataFrame([(url.format(0), 66, "D1", 1), (url.format(1), 66, "D2", 1)],
                                  "url string, season_id int, division string, league_id long")
    seasons = spark.createDataFrame([(65, "Spring", 2026, "Spring 2026"), (66, "Fall", 2026, "Fall 2026")],
                                    "season_id int, season string, year int, season_name string")
    old = ("Bo", "1", "Ants", 5, 5, 5, 0, 0, 2.0, 10, 65, "D1", 1)
    schema = ("name string, jersey string, team string, gp long, goals long, assists long, hat_tricks long, "
              "minutes long, pts_per_game double, pts long, season_id int, division string, league_id long")
    stored = spark.createDataFrame([old], schema).select(*HISTORY_COLUMNS)
    source, sink, checkpoint = (os.path.join(scratch, x) for x in ("source", "sink", "checkpoint"))

    def catch_up():
        stream = fs.read_fetch_stream(spark, f"{source}/*", 1)
        fs.start_streaming_career(stream, cells, stored, seasons, checkpoint, sink, merge_every=2).awaitTermination()

    # A first start that was stopped while it wrote the stored careers.
    os.makedirs(f"{sink}/base_pairs/attempt-0/_temporary")
    _stage(fetches.where("fetch_id <= 3"), source, 0, 2)
    catch_up()
    # As after a crash between the sink and the checkpoint: the last batch is done again.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    _stage(fetches.where("fetch_id > 3"), source, 10, 2)
    catch_up()
    live = fs.live_lines(spark, sink, cells)
    assert sorted((r["name"], r.team, r.goals, r.division) for r in live.collect()) == [
        ("Ann", "Bats", 1, "D2"), ("Ann", "Owls", 5, "D1")]
    want = career_table(stored.unionByName(live), seasons)
    got = fs.streaming_careers(spark, sink).select(*want.columns)
    assert sorted(got.collect()) == sorted(want.collect())


def test_affected_careers_read_the_stored_rollup_once(spark, scratch):
    """Unaffected players stay out, and a player without lines is marked (all players are invented)."""
    line = lambda name, team, goals, season: (name, "7", team, 1, goals, None, 0, 0, 1.0, goals, season, "D1", 1)
    stored = history(spark, [line("Ada", "Owls", 1, 11), line("Ada", None, 2, 12), line("Bo", "Owls", 4, 11),
                             line(None, "Owls", 8, 11)])
    live = history(spark, [line("Ada", "Owls", 3, 14), line("Ada", "Owls", 3, 14), line("Cy", None, 5, 14), line(None, "Bats", 9, 14)])
    team_rollup(stored, seasons(spark)).write.parquet(f"{scratch}/base")
    affected = spark.createDataFrame([("Ada",), ("Cy",), ("Dee",)], "name string").checkpoint()
    found = fs._affected_careers(affected, spark.read.parquet(f"{scratch}/base"), live, seasons(spark), "alphabetical")
    assert sorted((r["name"], r.goals, r.most_recent_season, r.team, r.primary_team_gp, r.gone) for r in found.collect()) == [
        ("Ada", 9, 2009, "Owls", 3, False), ("Cy", 5, 2009, None, None, False), ("Dee", None, None, None, None, True)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "BroadcastHashJoin [name" in plan


def test_batches_without_season_pages_add_no_careers(spark, scratch):
    """None of the invented fetches belongs to the one page of the season."""
    cells = spark.createDataFrame([("https://s9.example/none", 14, "D1", 1)],
                                  "url string, season_id int, division string, league_id long")
    source, sink = f"{scratch}/source", f"{scratch}/sink"
    _stage(_fetches(spark), source, 0, 2)
    fs.start_streaming_career(fs.read_fetch_stream(spark, f"{source}/*", 1), cells, history(spark), seasons(spark),
                              f"{scratch}/checkpoint", sink).awaitTermination()
    assert entries(spark, f"{sink}/career") == []
    want = career_table(history(spark), seasons(spark))
    assert sorted(fs.streaming_careers(spark, sink).select(*want.columns).collect()) == sorted(want.collect())
