"""Seasonal price curves, residuals and horizon price and feature fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.operators import grain, impute, seasonal
from retailcast.plans.context import Inputs
from retailcast.plans.history import filtered_grain


def seasonal_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sine curve with trend fitted to each subgroup's daily mean price."""
    return seasonal.fit_seasonal_curves(grain.segment_daily_series(Inputs(spark, data_dir).wide))


def curve_fitted_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean price beside the fitted curve for each subgroup with a curve."""
    series = grain.segment_daily_series(Inputs(spark, data_dir).wide)
    return seasonal.curve_fitted_daily_prices(series, seasonal.fit_seasonal_curves(series))


def price_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual of each complete, outlier-filtered training row against its subgroup's curve.

    Rows that miss any value are left out first, so none of them rules out
    its subgroup.  Also writes a status for every subgroup: ``ok``,
    ``no_curve``, ``no_rows`` or ``null_residual``.
    """
    inp = Inputs(spark, data_dir)
    kept = filtered_grain(inp)[1]
    curves = seasonal.fit_seasonal_curves(grain.segment_daily_series(inp.wide))
    res = seasonal.price_residuals(kept.dropna(), curves)
    seasonal.residual_status(kept, curves, res).write.mode("overwrite").parquet(inp.out("price_residuals", "status"))
    return res.select(*grain.GRAIN_KEYS, "quantity", "residuos_precio", "segment_status")


def _horizon_rows(inp: Inputs) -> DataFrame:
    return inp.id_parts.where(F.col("date").isNotNull()).select("STORE_SUBGROUP_DATE_ID", "subgroup", "date")


def horizon_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of each horizon id from its curve, else weekday mean, else subgroup mean."""
    inp = Inputs(spark, data_dir)
    rows = _horizon_rows(inp)
    curves = seasonal.fit_seasonal_curves(grain.segment_daily_series(inp.wide))
    priced = seasonal.horizon_curve_price(rows, curves)
    out = impute.horizon_price_estimate(
        rows, priced, impute.weekday_price_means(inp.wide), impute.segment_means(inp.wide)
    )
    return out.select(
        "STORE_SUBGROUP_DATE_ID", "subgroup", "date", "curve_price", "weekday_price",
        "segment_price", "price_estimate", "source",
    )


def horizon_feature_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, list price, cost, price and ratios of each horizon id from calendar means."""
    inp = Inputs(spark, data_dir)
    out = impute.impute_horizon_features(
        _horizon_rows(inp), impute.calendar_profile(inp.wide), impute.segment_means(inp.wide)
    )
    return out.select(
        "STORE_SUBGROUP_DATE_ID", "subgroup", "date", "quantity", "base_price", "costos", "price",
        "avg_price_ratio", "avg_profit_ratio",
    )
