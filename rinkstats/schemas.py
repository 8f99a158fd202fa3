"""Table schemas and the mapping between the sites' column headers and ours."""

from __future__ import annotations

from pyspark.sql import types as T

HISTORY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("jersey", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("gp", T.LongType()),
    T.StructField("goals", T.LongType()),
    T.StructField("assists", T.LongType()),
    T.StructField("hat_tricks", T.LongType()),
    T.StructField("minutes", T.LongType()),
    T.StructField("pts_per_game", T.DoubleType()),
    T.StructField("pts", T.LongType()),
    T.StructField("season_id", T.IntegerType()),
    T.StructField("division", T.StringType()),
    T.StructField("league_id", T.LongType()),
])

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# The ten columns of one player line on a statistics page.
LINE_COLUMNS = HISTORY_COLUMNS[:10]

SEASONS = T.StructType([
    T.StructField("season_id", T.IntegerType()),
    T.StructField("season", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("season_name", T.StringType()),
])

CAREER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("gp", T.LongType()),
    T.StructField("goals", T.LongType()),
    T.StructField("assists", T.LongType()),
    T.StructField("hat_tricks", T.LongType()),
    T.StructField("minutes", T.LongType()),
    T.StructField("pts", T.LongType()),
    T.StructField("most_recent_season", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("primary_team_gp", T.LongType()),
])

CAREER_COLUMNS = [f.name for f in CAREER.fields]

# Page header label -> column name, for the statistics table of a page and the
# stored history CSV. These are the labels the league sites print.
PAGE_LABELS = {
    "Name": "name",
    "#": "jersey",
    "Team": "team",
    "GP": "gp",
    "Goals": "goals",
    "Ass.": "assists",
    "Hat": "hat_tricks",
    "Min": "minutes",
    "Pts/Game": "pts_per_game",
    "Pts": "pts",
}

HISTORY_HEADERS = {**PAGE_LABELS, "SeasonID": "season_id", "division": "division",
                   "league_id": "league_id"}

SEASON_HEADERS = {"SeasonID": "season_id", "Season": "season", "Year": "year",
                  "SeasonName": "season_name"}

# Published career table header -> column name.
CAREER_HEADERS = {
    "Name": "name",
    "GP": "gp",
    "Goals": "goals",
    "Ass.": "assists",
    "Hat": "hat_tricks",
    "Min": "minutes",
    "Pts": "pts",
    "Most Recent Season": "most_recent_season",
    "Team": "team",
    "Primary Team GP": "primary_team_gp",
}
