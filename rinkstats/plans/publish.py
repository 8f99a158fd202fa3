"""Weekly entry point: optional backfill, refresh, career rollup, publication."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rinkstats.operators.career import assert_known_seasons, career_table
from rinkstats.plans.backfill import write_backfill
from rinkstats.plans.refresh import run_weekly_refresh
from rinkstats.schemas import HISTORY_COLUMNS
from rinkstats.sources.csv_dialect import read_career_csv, write_career_csv


def publish_careers(career: DataFrame, path: str) -> DataFrame:
    """Publish careers as one headered CSV data set at ``path`` (in place of the
    previous one for its readers) and return the data read back."""
    write_career_csv(career, path)
    return read_career_csv(career.sparkSession, path, required=True)


def refresh_and_publish(history: DataFrame, seasons: DataFrame, leagues: DataFrame,
                        divisions: DataFrame, pages: DataFrame, work_path: str,
                        publish_path: str, full: bool = False,
                        policy: str = "alphabetical") -> DataFrame:
    """Backfill (when ``full``), refresh the latest season, roll up, publish.

    The refreshed history and its rejects report are written under
    ``work_path`` (never over the stored history) and read back, which cuts
    the lineage: the season check and the rollup both read that table instead
    of re-parsing pages. The job fails,
    publishing nothing, when any line's season has no year.
    """
    base = history.select(*HISTORY_COLUMNS)
    if full:
        base = base.unionByName(write_backfill(leagues, seasons, divisions, pages, f"{work_path}/backfill"))
    stored = run_weekly_refresh(base, leagues, divisions, pages, work_path)
    assert_known_seasons(stored, seasons)
    return publish_careers(career_table(stored, seasons, policy, validate=False), publish_path)
