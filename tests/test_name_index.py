"""The name index finds what a search of the whole table finds, and reads less of it."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rinkstats.operators import name_index
from rinkstats.operators.explore import search_name

NAMES = ["Anouk Mattsson", "Zoë MATTSSON", "Mat Son", "Émile Roy", "Bo", "", None, "Spare", "spare 2", "Kim Li",
         "Kim Li", "İlker", "ılker", "Rossſi", "O'Neil", "Mattsson", "Ana  Maria", "Straße", "a{2}b", "Al (Bo) Roy"]
TERMS = ["mattsson", "matt?sson", "mat{1,2}sson", "MAT+SSON|bo$", "mattsson|spare", " spare|é ", "kim", "ilker", "rossi",
         "o'neil", "^ana +maria", r"ana\s+maria", "m[ao]ttsson", "(spare|kim)", r"\Qspare\E", r"\x53pare", "stra(ss|ß)e",
         "straße", r"al \(bo\) roy", "spare.?2", "émile", "nobody here", "  ", None, ".*", "roy|", "mattssonx*", "[^k]im li"]


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    careers = spark.createDataFrame([(name, i) for i, name in enumerate(NAMES)], "name string, goals int")
    path = str(tmp_path_factory.mktemp("names") / "index")
    name_index.write_name_index(careers, path, parts=8)
    return careers, path


@pytest.mark.parametrize("term", TERMS)
def test_same_rows_as_a_full_search(spark, indexed, term):
    careers, path = indexed
    got = name_index.search_index(spark, path, term)
    assert got.columns == careers.columns
    assert sorted(r.goals for r in got.collect()) == sorted(r.goals for r in search_name(careers, term).collect())


def test_required_runs():
    assert name_index.required_runs("matt?s") == [["mat"]]
    assert name_index.required_runs("abc+d|xyz ") == [["abc"], ["xyz"]]
    assert name_index.required_runs("abcd*e") == [["abc"]]
    for term in ("ab|xyz", "(abc)", "abc|", "a.c", r"\x41bcd", "[a[bc]]def", "a{2}{300}"):
        assert name_index.required_runs(term) == []


def test_every_character_that_matches_an_ascii_one_is_folded_to_it(spark):
    characters = spark.range(1, 0x3000).unionByName(spark.range(0xA000, 0xD800)).select(
        F.expr("decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32')").alias("c"))
    wanted = "abcdefghijklmnopqrstuvwxyz0123456789 "
    wrong = F.lit(False)
    for one in wanted:
        wrong = wrong | (F.col("c").rlike(f"(?iU)^{one}$") & (name_index.folded(F.col("c")) != one))
    assert characters.where(wrong).collect() == []


def test_only_parts_with_candidates_are_read(spark, indexed):
    _, path = indexed
    found = name_index.search_index(spark, path, "anouk mattsson")
    assert found.count() == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*part#\d+ = \d+\)", plan)
