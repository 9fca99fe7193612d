"""Fill values for the forecast horizon from a segment's history.

The horizon has no prices, units, list prices or costs.  They are filled
from calendar means of the segment's history (same weekday and day of
month, stores pooled), falling back to the segment's overall mean; the
price can alternatively come from the seasonal curve or the weekday
mean.  Each table of means is one aggregation, joined once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.functions.calendar import iso_weekday
from retailcast.functions.prices import ratio
from retailcast.operators.grain import mean

FILLED = ("quantity", "base_price", "costos", "price")


def _history(wide: DataFrame, seg: tuple[str, ...], need_date: bool = True) -> DataFrame:
    rows = wide
    for c in (*seg, *(("date",) if need_date else ())):
        rows = rows.where(F.col(c).isNotNull())
    return rows


def weekday_price_means(wide: DataFrame, seg: tuple[str, ...] = ("subgroup",)) -> DataFrame:
    """Mean sale price per segment and ISO weekday, stores pooled."""
    return _history(wide, seg).groupBy(*seg, "weekday").agg(mean("price").alias("avg_price"))


def calendar_profile(wide: DataFrame, seg: tuple[str, ...] = ("subgroup",)) -> DataFrame:
    """Mean units, list price, cost and price per segment, weekday and day of month."""
    return _history(wide, seg).groupBy(*seg, "weekday", "day").agg(
        *[mean(c).alias(f"avg_{c}") for c in FILLED]
    )


def segment_means(wide: DataFrame, seg: tuple[str, ...] = ("subgroup",)) -> DataFrame:
    """Row-level means of units, list price, cost and price per segment."""
    return _history(wide, seg, need_date=False).groupBy(*seg).agg(
        *[mean(c).alias(f"mean_{c}") for c in FILLED]
    )


def horizon_price_estimate(
    rows: DataFrame,
    curve_priced: DataFrame | None,
    weekday_means: DataFrame,
    seg_means: DataFrame,
    seg: tuple[str, ...] = ("subgroup",),
) -> DataFrame:
    """Price of each horizon row: curve, else weekday mean, else segment mean.

    ``rows`` carries the segment keys and ``date``; ``curve_priced`` is
    the same rows with ``curve_price`` added (see
    ``seasonal.horizon_curve_price``) or None to skip the curve.
    """
    seg = list(seg)
    base = curve_priced if curve_priced is not None else rows.withColumn("curve_price", F.lit(None).cast("double"))
    base = base.withColumn("_wd", iso_weekday(F.col("date")))
    wm = weekday_means.select(*seg, F.col("weekday").alias("_wd"), F.col("avg_price").alias("weekday_price"))
    sm = seg_means.select(*seg, F.col("mean_price").alias("segment_price"))
    out = base.join(wm, [*seg, "_wd"], "left").join(sm, seg, "left").drop("_wd")
    est = F.coalesce("curve_price", "weekday_price", "segment_price")
    source = (
        F.when(F.col("curve_price").isNotNull(), "curve")
        .when(F.col("weekday_price").isNotNull(), "weekday")
        .when(F.col("segment_price").isNotNull(), "segment")
        .otherwise("none")
    )
    return out.withColumn("price_estimate", est).withColumn("source", source)


def impute_horizon_features(
    rows: DataFrame,
    profile: DataFrame,
    seg_means: DataFrame,
    seg: tuple[str, ...] = ("subgroup",),
) -> DataFrame:
    """Fill quantity, list price, cost and price of each horizon row.

    Each value is ``max(0, v)`` with ``v`` the calendar-profile mean for the
    row's weekday and day of month, else the segment mean; with neither
    the value is 0.  Any earlier value is overwritten.  The two average
    ratios follow from the filled price, list price and cost.
    """
    seg = list(seg)
    base = rows.drop(*[c for c in (*FILLED, "avg_price_ratio", "avg_profit_ratio") if c in rows.columns])
    base = base.withColumns({"_wd": iso_weekday(F.col("date")), "_day": F.dayofmonth("date")})
    prof = profile.select(
        *seg, F.col("weekday").alias("_wd"), F.col("day").alias("_day"),
        *[F.col(f"avg_{c}").alias(f"_p_{c}") for c in FILLED],
    )
    sm = seg_means.select(*seg, *[F.col(f"mean_{c}").alias(f"_m_{c}") for c in FILLED])
    out = base.join(prof, [*seg, "_wd", "_day"], "left").join(sm, seg, "left")
    filled = {
        c: F.greatest(F.lit(0.0), F.coalesce(F.col(f"_p_{c}"), F.col(f"_m_{c}"), F.lit(0.0)))
        for c in FILLED
    }
    out = out.withColumns(filled)
    out = out.withColumns(
        {
            "avg_price_ratio": ratio(F.col("price"), F.col("base_price")),
            "avg_profit_ratio": ratio(F.col("price"), F.col("costos")),
        }
    )
    return out.drop("_wd", "_day", *[f"_p_{c}" for c in FILLED], *[f"_m_{c}" for c in FILLED])
