"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, folder with the tables) and works on all that
the stage before it kept. ``run`` applies them to the documents table; every
stage's result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkstats.llm import exact_copies, packing, pseudonyms, toxicity, weighted_minhash
from rinkstats.llm.queries import PSEUDONYM_KEY
from rinkstats.session import scratch_path
from rinkstats.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model scores below 0.5."""
    model = toxicity.fit(toxicity.labelled_sample(docs, read_table(spark, folder, "labels")))
    scored = toxicity.score_toxicity(docs, model, score_col="_toxicity")
    return scored.where(F.col("_toxicity") < 0.5).drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    return exact_copies.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = weighted_minhash.near_duplicates(docs)
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with pseudonyms for personal data."""
    return pseudonyms.replace_personal_data(docs, PSEUDONYM_KEY)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048."""
    pieces = packing.token_pieces(docs)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
