"""Clean, deduplicate, mix and pack a corpus: the stages of a training-data run."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.llm import jobs
from retailcast.llm.line_dedup import without_repeated_lines
from retailcast.llm.mixing import repeated
from retailcast.llm.near_dedup import without_near_duplicates
from retailcast.llm.staging import staged


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
READ = ("doc_id", "text", "lang", "source")


def _same_columns(stage: Stage) -> Stage:
    """Let ``stage`` return the columns it was given, whatever names its own work uses."""

    @wraps(stage)
    def apply(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        plain = docs.toDF(*[c if c in READ else f"column_{i}" for i, c in enumerate(docs.columns)])
        return stage(spark, plain, data_dir).select(*plain.columns).toDF(*docs.columns)

    return apply


@_same_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the verdict's threshold.

    Null and empty texts are scored as texts without words; equal texts share a fate.
    """
    return jobs.scored_documents(docs, spark, data_dir).where(F.col("toxicity") < jobs.TOXIC)


@_same_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that stand earlier in the corpus.

    One of which nothing is left goes, so of equal texts one stays.  Null and empty texts stay.
    """
    return without_repeated_lines(docs)


@_same_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; null and empty texts stay."""
    return without_near_duplicates(docs)


@_same_columns
def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them.

    A null language or source counts as one of its own.  Equal rows are taken together.
    """
    return repeated(jobs.mixed_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences; a null or empty text is its end mark alone."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each to the written result of the one before."""
    docs = jobs.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
