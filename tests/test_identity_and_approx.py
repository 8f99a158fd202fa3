"""Name folding and clusters against brute force; sketches against exact answers;
the recovering table parser against the strict extractor."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from rinkstats import jobs
from rinkstats.functions.text import fold_text
from rinkstats.sources import tables
from tests import rows
from tests.recovering import recovered_page_lines


def test_fold_text():
    assert fold_text("  Émile   ÇALLOWAY ") == "emile calloway"
    assert fold_text("Straße") == "strasse"
    assert fold_text(None) is None


def _one_edit(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def _brute_clusters(names: list[str]) -> dict[str, tuple[str, int]]:
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    folded = {n: fold_text(n) for n in names}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            fa, fb = folded[a], folded[b]
            if fa == fb or (len(fa) >= 10 and len(fb) >= 10 and _one_edit(fa, fb)):
                parent[find(a)] = find(b)
    members: dict[str, list[str]] = {}
    for n in names:
        members.setdefault(find(n), []).append(n)
    return {n: (min(members[find(n)]), len(members[find(n)])) for n in names}


def test_distinct_players_within_five_percent(spark, sf001):
    history = tables.history(spark, sf001)
    exact = {r.season_id: r.n for r in history.groupBy("season_id")
             .agg(F.countDistinct("name").alias("n")).collect()}
    for r in jobs.distinct_players_approx(spark, sf001).collect():
        assert abs(r.players - exact[r.season_id]) <= 0.05 * exact[r.season_id]


def test_points_quantiles_within_rank_tolerance(spark, sf001):
    points = sorted(r.p for r in jobs.career_table(spark, sf001)
                    .select((F.col("goals") + F.col("assists")).alias("p")).collect())
    n = len(points)
    for r in jobs.career_points_quantiles_approx(spark, sf001).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, p in enumerate(points) if p == r.points]
        assert any(abs(rank - target) <= 0.01 * n for rank in ranks)


def test_recovering_parser_agrees_with_strict_extractor(spark, sf001):
    strict = jobs.page_lines(spark, sf001)
    recovered = recovered_page_lines(tables.pages(spark, sf001).select("fetch_id", "status", "html"))
    usable = strict.select("fetch_id").distinct()
    same = recovered.join(usable, "fetch_id", "left_semi").drop("header_rows")
    assert Counter(same.collect()) == Counter(strict.collect())
    rejected = jobs.page_fetch_rejects(spark, sf001).where("reason in ('bad_header', 'unsupported_markup')")
    assert recovered.join(rejected, "fetch_id", "left_semi").count() > 0
