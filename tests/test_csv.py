"""The CSV dialect: header binding, missing-value tokens, float-printed integers,
quoting and round trips."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from rinkstats.schemas import CAREER
from rinkstats.sources.csv_dialect import (read_career_csv, read_history_csv, read_seasons_csv,
                                           write_career_csv)
from rinkstats.sources.snapshot import snapshot_load


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_history_csv_binds_by_header_and_reads_tokens(spark, scratch):
    path = _write(os.path.join(scratch, "h"), "part-0.csv",
                  "SeasonID,Pts,Name,#,Team,GP,Goals,Ass.,Hat,Min,Pts/Game,division,league_id\n"
                  '11.0,3,"Lee ""Ace"", Jr.",00,NA,2,1,2,,N/A,1.5,D1,7\n'
                  "12.0,1, Spaced ,None,Ants,1,1,0,NaN,null,1.0,D2,7\n")
    got = {r.season_id: r for r in read_history_csv(spark, path).collect()}
    assert got[11].name == 'Lee "Ace", Jr.' and got[11].jersey == "00" and got[11].team is None
    assert (got[11].hat_tricks, got[11].minutes, got[11].pts_per_game) == (None, None, 1.5)
    assert got[12].name == " Spaced " and got[12].jersey is None and got[12].hat_tricks is None


def test_unreadable_number_fails(spark, scratch):
    path = _write(os.path.join(scratch, "bad"), "part-0.csv",
                  "SeasonID,Season,Year,SeasonName\n11,Winter,twenty,Winter 2007\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_seasons_csv(spark, path).collect()


def test_season_name_keeps_trailing_space(spark, scratch):
    path = _write(os.path.join(scratch, "s"), "part-0.csv",
                  "SeasonID,Season,Year,SeasonName\n0,Current,,Current \n11,Winter,2007.0,Winter 2007\n")
    got = {r.season_id: (r.year, r.season_name) for r in read_seasons_csv(spark, path).collect()}
    assert got == {0: (None, "Current "), 11: (2007, "Winter 2007")}


def test_career_round_trip_and_overwrite(spark, scratch):
    # Made-up careers with awkward text: quotes, commas, outer spaces, a line break.
    careers = spark.createDataFrame(
        [(' "Q", X ', 1, 0, 0, 0, 0, 0, 2020, "Team, A", 1),
         ("Line\nBreak", 2, 1, 1, 0, 4, 2, 2021, None, None),
         ("Émile", 3, 3, 3, 1, 0, 7, None, " Ants ", 3)], CAREER)
    path = os.path.join(scratch, "career")
    write_career_csv(careers, path)
    write_career_csv(careers.limit(3), path)
    header = glob.glob(os.path.join(path, "*", "*.csv"))
    with open(header[0], encoding="utf-8") as f:
        first = f.readline().strip()
    assert first == "Name,GP,Goals,Ass.,Hat,Min,Pts,Most Recent Season,Team,Primary Team GP"
    back = read_career_csv(spark, path, required=True)
    assert back.schema == CAREER
    assert sorted(back.collect(), key=lambda r: r.name) == sorted(careers.collect(), key=lambda r: r.name)


def test_latest_finished_export_counts(spark, scratch):
    path = os.path.join(scratch, "career")
    careers = spark.createDataFrame([("Ada", 1, 0, 0, 0, 0, 0, 2020, "Ants", 1)], CAREER)
    write_career_csv(careers, path)
    # An export that was broken off has no mark of success.
    broken = _write(os.path.join(path, "export=9999999999999999999"), "part-0.csv", "Name,GP\nBo,1\n")
    assert [r.name for r in read_career_csv(spark, path, required=True).collect()] == ["Ada"] and os.path.exists(broken)
    write_career_csv(careers.limit(0), path)
    assert read_career_csv(spark, path, required=True).count() == 0
    assert snapshot_load(spark, path).count() == 0
    write_career_csv(careers, path)
    write_career_csv(careers, path)
    assert read_career_csv(spark, path, required=True).count() == 1


def test_career_file_without_minutes(spark, scratch):
    path = _write(os.path.join(scratch, "c"), "part-0.csv",
                  "Name,GP,Goals,Ass.,Hat,Pts,Most Recent Season,Team,Primary Team GP\nAda,1,1,0,0,1,2020,Ants,1\n")
    df = read_career_csv(spark, path)
    assert "minutes" not in df.columns and df.first().name == "Ada"


def test_snapshot_missing_publication_is_empty_with_schema(spark, scratch):
    df = snapshot_load(spark, os.path.join(scratch, "nothing-here"))
    assert df.count() == 0 and df.columns[-1] == "loaded_at" and len(df.columns) == 11


def test_unreadable_number_fails_without_ansi_mode(spark, scratch):
    path = _write(os.path.join(scratch, "bad2"), "part-0.csv",
                  "SeasonID,Season,Year,SeasonName\n11,Winter,20x7,Winter 2007\n")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises((PySparkException, Py4JJavaError)):
            read_seasons_csv(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
