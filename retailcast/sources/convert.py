"""Conversion of raw extracts into columnar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailcast.sources.raw import RAW_TABLES, read_raw


def convert_raw_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    fmt: str = "parquet",
    tables: tuple[str, ...] = RAW_TABLES,
) -> DataFrame:
    """Copy every raw extract to ``out_dir/<name>`` as Parquet, unchanged.

    Each table is read with its declared schema and written with
    ``overwrite``, so a re-run replaces the earlier copy.  Returns one
    row per table with the rows read, the rows found in the written
    copy and the column count.
    """
    rows = []
    for name in tables:
        src = read_raw(spark, data_dir, name, fmt)
        dest = f"{out_dir.rstrip('/')}/{name}"
        src.write.mode("overwrite").parquet(dest)
        written = spark.read.parquet(dest)
        rows.append((name.lower(), src.count(), written.count(), len(written.columns)))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("rows_read", T.LongType()),
            T.StructField("rows_written", T.LongType()),
            T.StructField("column_count", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema).select(
        "table_name", "rows_read", "rows_written", F.col("column_count").cast("int")
    )
