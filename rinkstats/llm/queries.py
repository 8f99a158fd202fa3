"""Corpus jobs: each takes (spark, folder with the Parquet tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkstats.llm import (byte_pairs, exact_copies, filter_audit, hidden_states, licence_sentences, main_text, packing,
                           piece_counts, pseudonyms, toxicity, turn_trie, vector_links, weighted_minhash)
from rinkstats.session import checkpoint_root
from rinkstats.sources.tables import read_table

# Key of the pseudonyms in jobs that aren't given one; use a secret key for data that is passed on.
PSEUDONYM_KEY = "corpus"


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    coded = byte_pairs.encode_and_decode(read_table(spark, folder, "documents"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, with the recognised sentences."""
    return licence_sentences.find_licences(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out fifth's labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(toxicity.labelled_sample(docs, read_table(spark, folder, "labels")))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings with a cosine of at least 0.95, and their components."""
    return vector_links.link_table(read_table(spark, folder, "embeddings"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return piece_counts.count_pieces(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their five-word shingles."""
    return weighted_minhash.near_duplicates(read_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; the row with the largest id stays."""
    return exact_copies.mark_copies(read_table(spark, folder, "documents"), keep="largest")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms of the same format."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.replace_personal_data(docs, PSEUDONYM_KEY, count_col="n_replaced")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a hidden Markov model that never saw the held-out seventh."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return hidden_states.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Shared openings of the conversations, rebuilt so that families of ids begin alike."""
    checkpoint_root(spark)
    turns = turn_trie.ordered_turns(read_table(spark, folder, "conversations")).checkpoint()
    return turn_trie.build_trie(turn_trie.with_shared_openings(turns))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove, alone and after each other, in every order and for each source."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
