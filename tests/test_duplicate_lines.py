"""Repeated history lines (players and teams are invented)."""

from __future__ import annotations

from rinkstats.operators.history import history_duplicates
from rinkstats.schemas import HISTORY
from tests.rows import HISTORY_ROWS


def test_lines_are_dealt_out_before_they_are_grouped(spark, capsys):
    first, last = list(HISTORY_ROWS[0]), HISTORY_ROWS[-1]
    first[8] = 0.0
    negative = [*first[:8], -0.0, *first[9:]]
    lines = spark.createDataFrame([tuple(first), tuple(negative), last, last, last, *HISTORY_ROWS[1:5]], HISTORY)
    found = history_duplicates(lines)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert sorted((r["name"] or "", r["copies"]) for r in found.collect()) == [("", 3), ("Ada", 2)]
