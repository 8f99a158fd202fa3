"""The refresh and backfill plans against reference SQL over the tables plus the
extracted page lines and rejects (the extraction itself is tested elsewhere)."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from rinkstats import jobs
from rinkstats.plans import refresh
from tests.oracle import TABLE_NAMES, _norm, spark_rows

CASES = {
    "refresh_latest_season": (jobs.refresh_latest_season, refresh.REFRESH_LATEST_SEASON_SQL),
    "refresh_rejects": (jobs.refresh_rejects, refresh.REFRESH_REJECTS_SQL),
    "full_backfill": (jobs.full_backfill, refresh.FULL_BACKFILL_SQL),
    "skipped_pages": (jobs.skipped_pages, refresh.SKIPPED_PAGES_SQL),
    "refresh_upsert": (jobs.refresh_upsert, refresh.REFRESH_UPSERT_SQL),
    "refresh_diff": (jobs.refresh_diff, refresh.REFRESH_DIFF_SQL),
}


@pytest.fixture(scope="module")
def extracted(spark, sf001, odd):
    return {folder: (jobs.page_lines(spark, folder).toPandas(),
                     jobs.page_fetch_rejects(spark, folder).toPandas()) for folder in (sf001, odd)}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_plan_matches_reference_sql(spark, request, extracted, name, tables):
    folder = request.getfixturevalue(tables)
    job, sql = CASES[name]
    lines, rejects = extracted[folder]
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(folder, t + '.parquet')}')")
    con.register("page_lines", lines)
    con.register("page_fetch_rejects", rejects)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
    cols, got = spark_rows(job(spark, folder))
    assert cols == want_cols
    assert got == want, (sum((want - got).values()), sum((got - want).values()))
