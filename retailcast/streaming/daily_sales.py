"""Store-subgroup-day sales totals kept current as sale lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailcast.functions.dates import iso_date
from retailcast.streaming.ingest import read_sale_line_stream

KEYS = ("store_id", "subgroup", "date")
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("subgroup", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("total_sales", T.DoubleType()),
    ]
)
def _readable(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("STORE_ID").alias("store_id"), F.col("SUBGROUP").alias("subgroup"),
        iso_date(F.col("DATE")).alias("date"), "QUANTITY", "TOTAL_SALES",
    ).where(F.col("date").isNotNull())


def _totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("QUANTITY"), F.lit(0.0)).alias("quantity"),
        F.coalesce(F.sum("TOTAL_SALES"), F.lit(0.0)).alias("total_sales"),
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    """Daily totals of raw sale lines in a single pass (readable dates only)."""
    return _totals(_readable(lines))


def apply_sales_batch(spark: SparkSession, lines: DataFrame, batch_id: str, table_dir: str) -> None:
    """Merge one batch of raw sale lines into the daily totals table.

    The batch's partial totals (already aggregated, so small) are stored
    under ``(month, batch)`` partitions, replaced as a whole when the
    batch is applied again.  The published totals, partitioned by month,
    are then recomputed for the months holding the days the batch
    touches, from those months' partials of every batch, and only those
    month partitions are replaced.
    """
    partial_dir, totals_dir = table_dir + "/partials", table_dir + "/totals"
    month = F.date_format("date", "yyyy-MM")
    partial = _totals(_readable(lines)).withColumns({"month": month, "batch": F.lit(batch_id)})
    partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(
        partial_dir
    )
    stored = spark.read.schema(partial.schema).parquet(partial_dir)
    # one row per month the batch touches: a few dozen at most; joining on the
    # partition column lets Spark read only those months' partials
    touched = stored.where(F.col("batch") == batch_id).select("month").distinct()
    affected = stored.join(F.broadcast(touched), "month")
    totals = affected.groupBy("month", *KEYS).agg(
        F.sum("line_count").alias("line_count"), F.sum("quantity").alias("quantity"),
        F.sum("total_sales").alias("total_sales"),
    )
    totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(totals_dir)


def read_daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = T.StructType(DAILY_SCHEMA.fields + [T.StructField("month", T.StringType())])
    return spark.read.schema(schema).parquet(table_dir + "/totals").select(*DAILY_SCHEMA.fieldNames())


def run_streaming_daily_sales(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, fmt: str = "parquet",
) -> None:
    """Keep the daily totals table current from a stream of sale-line files.

    Each micro-batch is merged with ``apply_sales_batch`` under its batch
    id: no streaming state and no watermark, so a line is counted however
    late it arrives (repeat deliveries can come months later), and a
    micro-batch replayed after a restart replaces its own partials.
    """
    lines = read_sale_line_stream(spark, source_dir, fmt)

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_sales_batch(batch.sparkSession, batch, f"stream-{int(batch_id):09d}", table_dir)

    q = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge).trigger(availableNow=True).start()
    q.awaitTermination()
