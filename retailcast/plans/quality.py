"""Data-quality report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailcast.operators import quality
from retailcast.plans.context import Inputs


def sale_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the count of sale lines failing each validation rule."""
    inp = Inputs(spark, data_dir)
    path = inp.out("sale_line_quality_report")
    quality.sale_line_quality_report(inp.txn, inp.stores, inp.master).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sku_subgroup_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines whose subgroup the product master does not list for their SKU."""
    inp = Inputs(spark, data_dir)
    return quality.sku_subgroup_mismatches(inp.txn, inp.master)


def sku_multi_price_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs in two or more price groups, with their sale-line counts."""
    inp = Inputs(spark, data_dir)
    return quality.sku_multi_price_groups(inp.groups, inp.txn)


def closed_store_forecast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids to forecast whose store has closed by the forecast date."""
    inp = Inputs(spark, data_dir)
    return quality.closed_store_forecast_ids(inp.id_parts, inp.stores)


def store_date_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each store's opening and closing dates were read.

    ``OPENDATE`` and ``opendate`` differ in case only.  The report belongs to a
    session of its own that tells them apart, so it can be written to files;
    whoever reads these needs ``spark.sql.caseSensitive`` too.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return quality.store_date_parse_report(Inputs(exact, data_dir).stores)


def customer_city_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer city spellings that lose their loyalty counts for want of trimming or case folding."""
    inp = Inputs(spark, data_dir)
    return quality.customer_city_mismatches(inp.customers, inp.stores)
