"""Stable row positions without a single-task sort."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_row_position(df: DataFrame, name: str = "row_position") -> DataFrame:
    """Add the 1-based position of each row in the scan's order.

    A Parquet table's order is by file name, then by row in the file, in
    whatever order and pieces the files are read.  Other inputs count in
    the order of their partitions.  A small table with one row per file or
    partition gives each one's offset, so no task holds more than its own.
    """
    try:
        tagged = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    except AnalysisException:
        return _by_partition(df, name)
    files = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = (F.col("_offset") + F.col("_index") + 1).cast("bigint")
    return tagged.join(offsets, "_file").withColumn(name, position).drop("_file", "_index", "_offset")


def _by_partition(df: DataFrame, name: str) -> DataFrame:
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    per_part = tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_offset")
    )
