"""Jobs over the sales history: grains, daily series, means, fences and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailcast.operators import grain, impute, outliers
from retailcast.plans.context import Inputs


def training_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-model rows: store × calendar day × line quantity."""
    return grain.training_grain(Inputs(spark, data_dir).wide)


def backtest_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training grain before the backtest cut-off, keyed also by date and id."""
    return grain.backtest_grain(Inputs(spark, data_dir).wide)


def daily_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """True store-subgroup-day totals over the whole history."""
    return grain.daily_actuals(Inputs(spark, data_dir).wide)


def daily_store_subgroup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per date, store and subgroup."""
    return grain.daily_sales(Inputs(spark, data_dir).wide)


def daily_region_subgroup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and units per date, region and subgroup."""
    return grain.daily_region_subgroup_sales(Inputs(spark, data_dir).wide)


def segment_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean price, units and sales per subgroup."""
    return grain.segment_daily_series(Inputs(spark, data_dir).wide)


def daily_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half range, mean and slope of each subgroup's daily price."""
    return grain.daily_price_profile(grain.segment_daily_series(Inputs(spark, data_dir).wide))


def dimension_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and subgroup levels of the whole wide table."""
    return grain.dimension_levels(Inputs(spark, data_dir).wide)


def weekday_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per subgroup and ISO weekday."""
    return impute.weekday_price_means(Inputs(spark, data_dir).wide)


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units, list price, cost and price per subgroup, weekday and day of month."""
    return impute.calendar_profile(Inputs(spark, data_dir).wide)


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level means of units, list price, cost and price per subgroup."""
    return impute.segment_means(Inputs(spark, data_dir).wide)


def store_sales_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 3.5-IQR fences of training-grain sales per subgroup and store."""
    return outliers.store_sales_fences(grain.training_grain(Inputs(spark, data_dir).wide))


def approx_store_sales_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences from quartiles within 1 % rank error, for very large groups."""
    return outliers.approx_store_sales_fences(grain.training_grain(Inputs(spark, data_dir).wide))


def filtered_grain(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    # the grain feeds both the fences and the filter; storing the
    # aggregate keeps the sale lines from being read for each
    tg = grain.stored_grain(grain.training_grain(inp.wide), "training_grain")
    return tg, outliers.filter_outliers(tg, outliers.store_sales_fences(tg))


def outlier_filtered_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-grain rows inside their store's sales fences."""
    return filtered_grain(Inputs(spark, data_dir))[1]


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by the sales fences per subgroup."""
    tg, kept = filtered_grain(Inputs(spark, data_dir))
    return outliers.outlier_report(tg, kept)


def forecast_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subgroups to forecast, their id counts, region spread and history flag."""
    inp = Inputs(spark, data_dir)
    ids = inp.id_parts.where(F.col("subgroup").isNotNull())
    regions = inp.stores.select(F.col("STORE_ID").alias("_sid"), F.col("REGION").alias("_region"))
    with_region = ids.join(regions, ids["store_id"] == regions["_sid"], "left")
    per = with_region.groupBy("subgroup").agg(
        F.count(F.lit(1)).cast("bigint").alias("id_count"),
        F.count_distinct("_region").cast("bigint").alias("region_count"),
    )
    seen = inp.txn.select(F.col("SUBGROUP").alias("subgroup")).where(F.col("subgroup").isNotNull()).distinct()
    seen = seen.withColumn("has_history", F.lit(True))
    out = per.join(seen, "subgroup", "left")
    return out.select(
        "subgroup", "id_count", "region_count", F.coalesce("has_history", F.lit(False)).alias("has_history")
    )


def backtest_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on each side of the backtest split per subgroup."""
    wide = Inputs(spark, data_dir).wide
    train = grain.backtest_grain(wide).where(F.col("subgroup").isNotNull()).groupBy("subgroup").agg(
        F.count(F.lit(1)).alias("train_rows")
    )
    hold = grain.holdout_window(grain.daily_actuals(wide)).where(F.col("subgroup").isNotNull())
    hold = hold.groupBy("subgroup").agg(
        F.count(F.lit(1)).alias("holdout_rows"), F.sum("total_sales").alias("holdout_sales")
    )
    out = train.join(hold, "subgroup", "full")
    return out.select(
        "subgroup",
        F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce("holdout_rows", F.lit(0)).cast("bigint").alias("holdout_rows"),
        F.coalesce("holdout_sales", F.lit(0.0)).alias("holdout_sales"),
    )


def realised_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales less cost of units sold per subgroup over the holdout window."""
    hold = grain.holdout_window(grain.daily_actuals(Inputs(spark, data_dir).wide))
    hold = hold.where(F.col("subgroup").isNotNull())
    term = F.col("total_sales") - F.col("costos") * F.col("quantity")
    per = hold.groupBy("subgroup").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(term), F.lit(0.0)).alias("realised_profit"),
    )
    # one row per subgroup, so the table of totals is tiny
    total = F.sum("realised_profit").over(Window.partitionBy())
    return per.select("subgroup", "n_rows", "realised_profit", total.alias("total_realised_profit"))


def regional_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by the sales fences per (subgroup, region) segment of the regional models."""
    inp = Inputs(spark, data_dir)
    seg = ("subgroup", "region")
    tg = grain.stored_grain(grain.training_grain(inp.wide).where(F.col("region").isNotNull()), "training_grain")
    kept = outliers.filter_outliers(tg, outliers.store_sales_fences(tg, seg), seg)
    return outliers.outlier_report(tg, kept, seg)
