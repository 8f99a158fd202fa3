"""Name search over stored careers that reads only the parts with candidates.

The index lists, for every run of three letters, digits or spaces, the names that
hold it. A search looks up the runs that any match must hold, finds the parts of
the career table with such names, and applies the regular expression there. A
pattern that fixes no run of three characters searches the whole table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkstats.operators.career import CAREER_TABLE_SQL
from rinkstats.operators.explore import search_name, search_pattern

PARTS = 64
# Characters beyond ASCII that a search without regard to case takes for an ASCII letter.
LIKE_ASCII, ASCII = "İıſK", "iisk"
# Parts of a pattern that stand for one character, but not for a certain one.
OPEN_CHARACTER = re.compile(r"\\[sdwbSDWB]|\\[^A-Za-z0-9]|\[\^?[\w\s-]+\]")
OPTIONAL_CHARACTER = re.compile(r".(?:[?*]|\{[\d,]*\})[?+]?", re.DOTALL)


def folded(name: Column) -> Column:
    return F.lower(F.translate(name, LIKE_ASCII, ASCII))


def required_runs(term: str) -> list[list[str]]:
    """Per alternative of the pattern, the three-character runs that its matches hold.

    Empty if an alternative has none, or if the pattern has groups, quotations or
    other parts that this doesn't look into.
    """
    text = OPEN_CHARACTER.sub("\n", term.strip())
    text = OPTIONAL_CHARACTER.sub("\n", text)
    if re.search(r"[\\()\[\]{}]", text):
        return []
    text = text.translate(str.maketrans(LIKE_ASCII, ASCII)).lower()
    found = [sorted({run[i:i + 3] for run in re.findall("[a-z0-9 ]{3,}", alternative) for i in range(len(run) - 2)})
             for alternative in text.split("|")]
    return found if all(found) else []


def write_name_index(careers: DataFrame, path: str, parts: int = PARTS) -> None:
    """Write ``careers`` in parts by name, and the index of their names, to the new folder ``path``."""
    part = F.pmod(F.xxhash64("name"), F.lit(parts)).cast("int")
    careers.withColumn("part", part).repartition(parts, "part").write.partitionBy("part").parquet(f"{path}/careers")
    names = careers.sparkSession.read.parquet(f"{path}/careers").select("name", "part").distinct()
    text = folded(F.col("name"))
    runs = F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, F.lit(3)))
    (names.where(F.length(text) >= 3).select(F.explode(F.array_distinct(runs)).alias("run"), "name", "part")
     .where(F.col("run").rlike("^[a-z0-9 ]{3}$"))
     .repartitionByRange("run", "name").sortWithinPartitions("run", "name").write.parquet(f"{path}/runs"))


def search_index(spark: SparkSession, path: str, term: str | None) -> DataFrame:
    """The rows that ``search_name`` finds in the careers written to ``path``."""
    careers = spark.read.parquet(f"{path}/careers")
    needed = required_runs(term) if search_pattern(term) else []
    if needed:
        runs = spark.read.parquet(f"{path}/runs").where(F.col("run").isin(sorted({r for one in needed for r in one})))
        held = runs.groupBy("name", "part").agg(F.collect_set("run").alias("held"))
        matches = F.lit(False)
        for one in needed:
            matches = matches | (F.size(F.array_except(F.array(*map(F.lit, one)), "held")) == 0)
        # At most as many rows as the table has parts.
        parts = [r.part for r in search_name(held.where(matches), term).select("part").distinct().collect()]
        careers = careers.where(F.col("part").isin(parts))
    return search_name(careers, term).drop("part")


INDEXED_NAME_SEARCH_SQL = f"""
select * from ({CAREER_TABLE_SQL}) where regexp_matches(name, '(?i)matt?sson|kjellberg')
"""
