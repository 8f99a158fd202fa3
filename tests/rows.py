"""Small tables built by the tests (all names, teams and pages are invented)."""

from __future__ import annotations

from rinkstats.schemas import HISTORY, SEASONS

SEASON_ROWS = [(11, "Winter", 2007, "Winter 2007"), (12, "Spring", 2008, "Spring 2008"),
               (14, "Spring", 2009, "Spring 2009"), (17, "Winter", 2010, "Winter 2010"),
               (0, "Current", None, "Current ")]

# name, jersey, team, gp, goals, assists, hat_tricks, minutes, pts_per_game, pts, season_id, division, league_id
HISTORY_ROWS = [
    ("Ada", "7", "Ants", 2, 1, 1, 0, 2, 1.0, 2, 11, "D1", 1),
    ("Ada", "7", "Zebras", 10, 6, 4, 1, 4, 1.0, 10, 12, "D1", 1),
    ("Ada", "9", "Zebras", 1, 1, 0, 0, 0, 1.0, 1, 14, "D1", 1),
    ("Bo", "4", "Moles", 4, 2, 1, None, 0, 0.75, 3, 11, "D3", 1),
    ("Bo", "4", "Bees", 4, 1, 2, None, 6, 1.0, 4, 12, "D3", 1),
    ("Cy", "2", "Moles", 2, 0, 1, 0, 2, 0.5, 1, 14, "D3", 1),
    ("Émile", None, None, 3, 3, 3, 1, 0, 2.33, 7, 12, "D1", 1),
    (None, "5", "Ants", 9, 9, 9, 0, 0, 2.0, 18, 12, "D1", 1),
]


def seasons(spark):
    return spark.createDataFrame(SEASON_ROWS, SEASONS)


def history(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else HISTORY_ROWS, HISTORY)
