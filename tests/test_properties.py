"""Property tests: the rollup and the global ranking against plain-Python versions
on random small tables built here, NULLs and repeated rows included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rinkstats.operators import career
from rinkstats.operators.ranking import global_position
from tests import rows

NAMES = st.sampled_from(["Ada", "ada", "Émile", "Emile", "Spare", " Bo", None])
TEAMS = st.sampled_from(["Ants", "ants", "Zebras", "Élan", None])
STAT = st.one_of(st.none(), st.integers(min_value=0, max_value=30))
SEASON = st.sampled_from([11, 12, 14, 17])

LINE = st.tuples(NAMES, st.just(None), TEAMS, STAT, STAT, STAT, STAT, STAT, st.just(None), STAT,
                 SEASON, st.just("D1"), st.just(1))


def _brute(lines, policy):
    year = {s[0]: s[2] for s in rows.SEASON_ROWS}
    out = {}
    for line in lines:
        name, team = line[0], line[2]
        if name is None:
            continue
        c = out.setdefault(name, {"stats": [0] * 6, "year": None, "teams": {}})
        for i, v in enumerate((line[3], line[4], line[5], line[6], line[7], line[9])):
            c["stats"][i] += v or 0
        y = year[line[10]]
        c["year"] = y if c["year"] is None else max(c["year"], y)
        if team is not None:
            c["teams"][team] = c["teams"].get(team, 0) + (line[3] or 0)
    result = {}
    for name, c in out.items():
        if c["teams"]:
            if policy == "alphabetical":
                team = min(c["teams"], key=lambda t: t.encode("utf-8"))
            else:
                team = min(c["teams"], key=lambda t: (-c["teams"][t], t.encode("utf-8")))
            pick = (team, c["teams"][team])
        else:
            pick = (None, None)
        result[name] = (*c["stats"], c["year"], *pick)
    return result


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=0, max_size=25).map(lambda ls: ls + ls[:3]),
       policy=st.sampled_from(["alphabetical", "most_games"]))
def test_rollup_matches_brute_force(spark, lines, policy):
    got = career.career_table(rows.history(spark, lines), rows.seasons(spark), policy).collect()
    assert {r.name: tuple(r)[1:] for r in got} == _brute(lines, policy)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=60),
       parts=st.integers(1, 9))
def test_global_position_matches_sorting(spark, values, parts):
    data = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(data, "id long, a int, b int").repartition(parts)
    ranked = global_position(df, [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()])
    got = {r.id: r.position for r in ranked.collect()}
    want = {row[0]: pos for pos, row in enumerate(sorted(data, key=lambda r: (-r[1], r[2], r[0])))}
    assert got == want


# Made-up player names and teams for rendered pages, with markup-like characters.
WORDS = st.sampled_from(["Ada", "Lee", "O'Neil", "Zoë", "Jean-Luc", "Ants & Co", "<Tag>", "\"Q\"", "Núñez"])
TEXT = st.lists(WORDS, min_size=1, max_size=3).map(" ".join)
COUNT = st.one_of(st.none(), st.integers(0, 2500))


def _render(lines, labels):
    import html as H
    head = "".join(f"<th>{H.escape(label)}</th>" for label in labels)
    body = []
    for line in lines:
        cells = []
        for label in labels:
            v = line[label]
            if v is None:
                cells.append("<td></td>")
            elif isinstance(v, int):
                cells.append(f"<td>{v:,}</td>")
            else:
                cells.append(f"<td>\n  <a href='/p'>{H.escape(v).replace(' ', '&nbsp;', 1)}</a> </td>")
        body.append("<tr>" + "".join(cells) + "</tr>")
    return (f"<html><body><table><tr><th colspan={len(labels)}>Player Stats</th></tr>"
            f"<tr>{head}</tr>" + "\n".join(body) + "</table></body></html>")
