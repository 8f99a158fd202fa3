"""How quality filters overlap, and what their order changes.

Five filters remove documents:

* A: fewer than 50 words;
* B: distinct words are less than 65% of all words;
* C: more than 5% of the characters are the capitals A to Z;
* D: any of the signs ``#$%&*|``;
* E: the same text as a document with a smaller id.

Each document becomes a combination of failed filters. Only the number of
documents of each combination matters to an order of filters, so all 120 orders
are worked out from those counts.

E is a semi-join on a hash, the exact text and a smaller id. Its right side is
reduced to one row for each repeated text, the one with the smallest id, so a text
with millions of copies has one partner and Spark may split its copies.

Defined results: a NULL text or part counts as empty. A NULL id is smaller than no
other and is never a copy. Rows with equal ids are counted each, and aren't copies
of each other. A document labelled several times is good, or toxic, if any label says so.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
# ASCII white space: space, and tab to carriage return.
SPACES = r"[ \t-\r]+"
SIGNS = r"[#$%&*|]"


def failed_alone(text: Column) -> Column:
    """Bits of the filters A to D that ``text`` fails."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")

    def bits(found: Column) -> Column:
        n = F.size(found)
        capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
        return (F.when(n < 50, BIT["A"]).otherwise(0)
                + F.when(F.size(F.array_distinct(found)) * 100 < n * 65, BIT["B"]).otherwise(0)
                + F.when(capitals.cast("long") * 100 > F.length(text).cast("long") * 5, BIT["C"]).otherwise(0)
                + F.when(text.rlike(SIGNS), BIT["D"]).otherwise(0))

    # The words stand in the plan once, as the one element of an array.
    return F.transform(F.array(words), bits)[0]


def later_copies(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``id``, ``text``) whose text a row with a smaller id has too."""
    first = (docs.groupBy("text").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1)
             .select(F.xxhash64("text").alias("_hash"), F.col("text").alias("_text"), "_first"))
    same = ((F.xxhash64(docs["text"]) == F.col("_hash")) & (docs["text"] == F.col("_text"))
            & (F.col("_first") < docs["id"]))
    return docs.join(first, same, "left_semi")


def combinations(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 part_col: str = "source") -> DataFrame:
    """Documents by ``part`` and failed filters (``bits``): their number, the good and the toxic ones."""
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    alone = rows.select("id", "part", failed_alone(F.col("text")).alias("bits"), F.lit(1).alias("n"))
    # A copy moves from its combination without E to the one with it.
    copies = later_copies(rows).select("id", "part", failed_alone(F.col("text")).alias("bits")).select(
        "id", "part", F.explode(F.array(F.struct(F.col("bits"), F.lit(-1).alias("n")),
                                        F.struct((F.col("bits") + BIT["E"]).alias("bits"), F.lit(1).alias("n")))).alias("_move"))
    marked = alone.union(copies.select("id", "part", "_move.bits", "_move.n"))
    judged = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("_good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("_toxic"))
    return (marked.join(judged, F.col("id") == F.col("_id"), "left").groupBy("part", "bits")
            .agg(F.sum("n").alias("docs"), F.coalesce(F.sum(F.col("n") * F.col("_good")), F.lit(0)).alias("good"),
                 F.coalesce(F.sum(F.col("n") * F.col("_toxic")), F.lit(0)).alias("toxic")))


def audit_orders(counts: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, for each part of :func:`combinations`."""
    # What a filter removes depends on the set of filters before it, not on their order.
    steps = [("".join(order), at + 1, BIT[name], sum(BIT[x] for x in order[:at]))
             for order in permutations(FILTERS) for at, name in enumerate(order)]
    turns = sorted({(name, before) for _, _, name, before in steps})
    turn = F.explode(F.array(*[F.struct(F.lit(name).alias("own"), F.lit(before).alias("before"))
                               for name, before in turns])).alias("_turn")
    bits, own, before = F.col("bits"), F.col("own"), F.col("before")
    fails, gone = bits.bitwiseAND(own) != 0, bits.bitwiseAND(before) != 0

    def total(what: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    each = (counts.select("*", turn).select("*", "_turn.*").groupBy("part", "own", "before").agg(
        total("docs", ~fails & ~gone).alias("kept"), total("docs", fails & ~gone).alias("removed"),
        total("docs", fails & gone).alias("redundant"), total("docs", bits == own).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost")))
    # Orders in which exactly this set of filters comes before.
    earlier = F.bit_count("before")
    orders = F.element_at(F.array(*[F.lit(factorial(n) * factorial(len(FILTERS) - 1 - n))
                                    for n in range(len(FILTERS))]), earlier + 1)
    value = each.groupBy(F.col("part").alias("_part"), F.col("own").alias("_own")).agg(
        F.sum(F.col("removed") * orders).alias("shapley"))
    known = each.join(value, (F.col("part") == F.col("_part")) & (own == F.col("_own")))
    plan = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return known.join(plan, ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
        "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """One row for each part, order of the filters and step, with the documents kept, removed and lost there."""
    return audit_orders(combinations(docs, labels, id_col, text_col, part_col))
