"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from rinkstats import jobs
from rinkstats.plans import refresh
from rinkstats.sources import tables


def _formatted(df) -> str:
    import io
    from contextlib import redirect_stdout
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rollup_broadcasts_the_dimension_and_stays_in_the_jvm(spark, sf001):
    plan = _formatted(jobs.career_table(spark, sf001))
    assert "BroadcastExchange" in plan
    assert "PushedFilters: [IsNotNull(name)]" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # Partial aggregation before the first shuffle.
    assert plan.index("partial_sum") < plan.rindex("Exchange")


def test_leaderboard_has_no_single_partition_exchange(spark, sf001):
    plan = _formatted(jobs.leaderboard(spark, sf001))
    assert "SinglePartition" not in plan


def test_per_league_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _formatted(jobs.league_top_scorers(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_refresh_prunes_the_page_scan_by_fetch_id(spark, sf001):
    inputs = (read(spark, sf001) for read in (tables.history, tables.leagues, tables.divisions, tables.pages))
    plan = _formatted(refresh.refresh_latest_season(*inputs))
    assert "GreaterThanOrEqual(fetch_id," in plan and "LessThanOrEqual(fetch_id," in plan


def test_page_parse_is_not_copied_into_filters(spark, sf001):
    plan = _formatted(jobs.page_lines(spark, sf001))
    assert plan.count("(?is)<table") <= 2
