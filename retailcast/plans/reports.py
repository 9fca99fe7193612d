"""Jobs that check the wide table, the models' coverage, and the articles' prices and margins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from retailcast.operators import outliers, reports
from retailcast.plans.context import Inputs
from retailcast.plans.history import filtered_grain


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per subgroup and month in the sale lines and in the wide table, with repeats and join fan-out."""
    inp = Inputs(spark, data_dir)
    return reports.sales_reconciliation(inp.txn, inp.store_dim, inp.product_dim, inp.wide)


def product_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, sales and profit of every article, never-sold ones included."""
    inp = Inputs(spark, data_dir)
    return reports.product_margins(inp.txn, inp.master)


def model_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subgroup to forecast, the stores and other levels that its model never learned."""
    inp = Inputs(spark, data_dir)
    return reports.model_coverage(inp.horizon, filtered_grain(inp)[1].dropna())


def sku_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's usual price range; writes the sale lines inside it and those outside to tables of their own."""
    inp = Inputs(spark, data_dir)
    bounds = outliers.sku_price_bounds(inp.txn).checkpoint()
    path = inp.out("sku_price_outliers", uuid.uuid4().hex)
    outliers.judge_prices(inp.txn, bounds).write.parquet(path)
    judged = spark.read.parquet(path)
    judged.where("_side = 0").drop("_side").write.mode("overwrite").parquet(inp.out("sku_price_outliers", "kept_lines"))
    judged.where("_side <> 0").drop("_side").write.mode("overwrite").parquet(inp.out("sku_price_outliers", "dropped_lines"))
    return outliers.sku_price_report(judged, bounds)
