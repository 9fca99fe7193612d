"""The wide feature table kept current batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailcast.operators.enrich import wide_sales_features


def apply_wide_batch(
    spark: SparkSession,
    lines: DataFrame,
    batch_id: str,
    store_dim: DataFrame,
    product_dim: DataFrame,
    loyalty: DataFrame,
    table_dir: str,
) -> None:
    """Merge one batch of raw sale lines into the wide table.

    The batch's wide rows replace exactly the ``(month, batch)``
    partitions it produces: only rows of the dates the batch touches are
    rewritten, other batches' rows of those dates stay, and re-applying
    the batch leaves the table unchanged.  Month partitions let readers
    prune by date without a folder per day.
    """
    wide = wide_sales_features(lines, store_dim, product_dim, loyalty).withColumns(
        {"_month": F.date_format("date", "yyyy-MM"), "_batch": F.lit(batch_id)}
    )
    wide.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_month", "_batch").parquet(
        table_dir
    )


def with_partition_columns(schema: T.StructType) -> T.StructType:
    """``schema`` plus the table's ``_month`` and ``_batch`` partition columns (a new object)."""
    return T.StructType(list(schema.fields) + [T.StructField("_month", T.StringType()), T.StructField("_batch", T.StringType())])


def read_wide_table(spark: SparkSession, table_dir: str, columns: list[str], schema) -> DataFrame:
    """The incrementally maintained wide table, without its partition columns.

    ``schema`` is the wide schema plus string columns ``_month`` and ``_batch``.
    """
    return spark.read.schema(schema).parquet(table_dir).select(*columns)
