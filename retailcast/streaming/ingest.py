"""Streaming ingest of arriving sale-line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.operators.dimensions import TYPED_COLUMNS
from retailcast.functions.dates import iso_date
from retailcast.sources.raw import RAW_SCHEMAS


def read_sale_line_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Sale-line files arriving in ``source_dir``, read with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["txn_lines"]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source_dir)


def run_sale_line_ingest(
    spark: SparkSession,
    source_dir: str,
    typed_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
) -> None:
    """Append typed lines and quarantined lines of every file not yet seen.

    Two file-sink queries, each with its own checkpoint: the sink's
    commit log makes every file land exactly once, across stops and
    restarts.  Runs until the files present now are processed.
    """
    stream = read_sale_line_stream(spark, source_dir, fmt)
    parsed = stream.withColumn("sale_date", iso_date(F.col("DATE")))
    typed = parsed.where(F.col("sale_date").isNotNull()).select(*TYPED_COLUMNS)
    bad = parsed.where(F.col("sale_date").isNull()).select(*RAW_SCHEMAS["txn_lines"].fieldNames())
    queries = [
        typed.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir + "/typed")
        .trigger(availableNow=True).start(typed_dir),
        bad.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir + "/quarantine")
        .trigger(availableNow=True).start(quarantine_dir),
    ]
    for q in queries:
        q.awaitTermination()
