"""Jobs over the corpus tables of a data folder, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.llm import (
    alignment, chat, collocations, contamination, exact_dedup, licences, line_dedup, mixing, near_dedup, packing, passages,
    top_vectors, toxicity,
)

# The one bulk source; all others are picked by hand.
DOMAINS = {"src0": "bulk"}

# Shares within each node's parent.  Sources weigh the same.
MIXTURE = {
    "bulk": 0.4, "picked": 0.6,
    "bulk/en": 0.55, "bulk/de": 0.15, "bulk/fr": 0.15, "bulk/es": 0.15,
    "picked/en": 0.55, "picked/de": 0.15, "picked/fr": 0.15, "picked/es": 0.15,
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents with the number of times that the training mixture takes each."""
    domain = F.lit("picked")
    for source, name in DOMAINS.items():
        domain = F.when(docs["source"] == source, name).otherwise(domain)
    return mixing.mix_sources(docs, {"domain": domain, "lang": docs["lang"], "source": docs["source"]}, MIXTURE)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mixture takes each document, and its place in the tree."""
    mixed = mixed_documents(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "mix_domain", "mix_lang", "mix_source", "copies")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of their turns and of all text under the loss."""
    read = chat.read_windows(chat.chat_windows(turns))
    return read.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels, expression and confidence of every document."""
    return licences.scan_licences(table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each distinct text."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


TOXIC = 0.7


def held_out(key: str = "doc_id"):
    """A third of all keys, never used to fit the toxicity classifier."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def scored_documents(docs: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """``docs`` with the score of a classifier fitted on the labelled documents of ``data_dir``."""
    labels = table(spark, data_dir, "labels").where(~held_out())
    weights = toxicity.train_toxicity(table(spark, data_dir, "documents"), labels)
    return toxicity.with_toxicity(docs, weights)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scored = scored_documents(table(spark, data_dir, "documents"), spark, data_dir)
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def packed(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under 0.8 similarity of two-word shingles."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), width=2)


def repeated_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats across the documents, and which occurrence stays."""
    found = line_dedup.repeated_lines(table(spark, data_dir, "documents"))
    return found.select("doc_id", "line", "class_id", "class_size", "kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return top_vectors.top_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of documents that also stand in other documents."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary match in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment.align_tokens(table(spark, data_dir, "documents"), *vocabularies)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and of how many items."""
    found = contamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations.find_collocations(table(spark, data_dir, "documents"))
