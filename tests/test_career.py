"""Career rollup semantics on a hand-worked history."""

from __future__ import annotations

import pytest

from rinkstats.operators import career
from tests import rows


def _by_name(df):
    return {r.name: r.asDict() for r in df.collect()}


def test_alphabetical_rollup(spark):
    got = _by_name(career.career_table(rows.history(spark), rows.seasons(spark)))
    assert set(got) == {"Ada", "Bo", "Cy", "Émile"}
    assert got["Ada"] == dict(name="Ada", gp=13, goals=8, assists=5, hat_tricks=1, minutes=6, pts=13,
                              most_recent_season=2009, team="Ants", primary_team_gp=2)
    assert (got["Bo"]["hat_tricks"], got["Bo"]["team"], got["Bo"]["primary_team_gp"]) == (0, "Bees", 4)
    assert got["Cy"]["most_recent_season"] == 2009
    assert (got["Émile"]["team"], got["Émile"]["primary_team_gp"]) == (None, None)


def test_most_games_policy(spark):
    got = _by_name(career.career_table(rows.history(spark), rows.seasons(spark), "most_games"))
    assert (got["Ada"]["team"], got["Ada"]["primary_team_gp"]) == ("Zebras", 11)
    assert (got["Bo"]["team"], got["Bo"]["primary_team_gp"]) == ("Bees", 4)


def test_binary_collation_of_teams(spark):
    lines = [("Di", None, "ants", 5, 0, 0, 0, 0, 0.0, 0, 11, "D1", 1),
             ("Di", None, "Zebras", 1, 0, 0, 0, 0, 0.0, 0, 11, "D1", 1)]
    got = _by_name(career.career_table(rows.history(spark, lines), rows.seasons(spark)))
    assert got["Di"]["team"] == "Zebras"


@pytest.mark.parametrize("season_id", [0, 99])
def test_unknown_or_yearless_season_fails(spark, season_id):
    bad = rows.HISTORY_ROWS + [("Ed", None, "Ants", 1, 0, 0, 0, 0, 0.0, 0, season_id, "D1", 1)]
    with pytest.raises(career.UnknownSeasonError):
        career.career_table(rows.history(spark, bad), rows.seasons(spark))


def test_yearless_line_with_null_name_also_fails(spark):
    bad = rows.HISTORY_ROWS + [(None, None, "Ants", 1, 0, 0, 0, 0, 0.0, 0, 0, "D1", 1)]
    with pytest.raises(career.UnknownSeasonError):
        career.career_totals(rows.history(spark, bad), rows.seasons(spark))


def test_rollup_does_not_depend_on_partitioning(spark):
    h = rows.history(spark)
    one = {r.name: r for r in career.career_table(h.coalesce(1), rows.seasons(spark)).collect()}
    many = {r.name: r for r in career.career_table(h.repartition(7), rows.seasons(spark)).collect()}
    assert one == many


def test_totals_conserved_over_named_players(spark):
    h = rows.history(spark)
    c = career.career_table(h, rows.seasons(spark))
    named = h.where("name is not null").groupBy().sum("gp").first()[0]
    assert c.groupBy().sum("gp").first()[0] == named
    assert c.count() == c.select("name").distinct().count()


def test_history_season_check(spark):
    bad = rows.HISTORY_ROWS + [("Ed", None, "Ants", 1, 0, 0, 0, 0, 0.0, 0, 0, "D1", 1),
                               ("Ed", None, "Ants", 1, 0, 0, 0, 0, 0.0, 0, 99, "D1", 1)]
    got = {r.season_id: (r.rows, r.known, r.year, r.ok)
           for r in career.history_season_check(rows.history(spark, bad), rows.seasons(spark)).collect()}
    assert got[0] == (1, True, None, False)
    assert got[99] == (1, False, None, False)
    assert got[12] == (4, True, 2008, True)


def test_quarantine_splits_lines(spark, sf001, scratch):
    from collections import Counter

    from rinkstats.operators.history import history_quality, quarantine
    from rinkstats.schemas import HISTORY_COLUMNS
    from rinkstats.sources import tables
    history = tables.history(spark, sf001)
    quarantine(history, f"{scratch}/clean", f"{scratch}/flagged")
    clean = spark.read.parquet(f"{scratch}/clean").select(*HISTORY_COLUMNS)
    flagged = spark.read.parquet(f"{scratch}/flagged")
    assert flagged.count() == history_quality(history).count()
    together = clean.unionByName(flagged.select(*HISTORY_COLUMNS))
    assert Counter(together.collect()) == Counter(history.collect())
