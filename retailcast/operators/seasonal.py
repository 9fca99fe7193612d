"""Seasonal price curves: ``A·sin(B·x + C) + D + S·x`` per segment.

For a fixed frequency B the curve is linear in (a, b, D, S) with
``a·sin(Bx) + b·cos(Bx)``, so the least-squares fit for one period is a
closed form over moment aggregates.  The fit scans a grid of periods
(300 to 430 days) for all segments in one aggregation, refines around
the best period on a finer grid, and keeps the best.  The work grows
with segments × days × periods, never with the number of sale lines.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.functions.calendar import ORIGIN_DATE
from retailcast.functions.prices import curve_price, sinusoid
from retailcast.session import broadcast_if_small, ensure_checkpoint_dir

# Period search range in days, the coarse step and the refinement grid.
PERIOD_MIN, PERIOD_MAX, PERIOD_STEP = 300.0, 430.0, 1.0
REFINE_HALF_WIDTH, REFINE_STEP = 1.0, 0.05
# Fewest priced days a curve is fitted to.
MIN_DAYS = 5

CURVE_COLUMNS = ("status", "n_days", "origin", "A", "B", "C", "D", "S", "r2")


def _fit_periods(rows: DataFrame, seg: list[str]) -> DataFrame:
    """Closed-form fit for every (segment, period) pair of ``rows``.

    ``rows`` holds one row per priced day and candidate period, with
    ``xc`` and ``yc`` (day index and price centred on the segment's
    means) and the segment moments ``vxx``, ``vxy``, ``vyy``, ``mx``,
    ``my``.  Only plain sums are aggregated, so the scan stays in
    generated code.
    """
    w = F.lit(2.0 * math.pi) / F.col("period") * F.col("x")
    rows = rows.select(*seg, "period", "xc", "yc", F.sin(w).alias("u"), F.cos(w).alias("v"))
    m = rows.groupBy(*seg, "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("u").alias("su"), F.sum("v").alias("sv"),
        F.sum(F.col("xc") * F.col("u")).alias("sxu"), F.sum(F.col("xc") * F.col("v")).alias("sxv"),
        F.sum(F.col("u") * F.col("u")).alias("suu"), F.sum(F.col("u") * F.col("v")).alias("suv"),
        F.sum(F.col("v") * F.col("v")).alias("svv"),
        F.sum(F.col("u") * F.col("yc")).alias("suy"), F.sum(F.col("v") * F.col("yc")).alias("svy"),
    )
    n = F.col("n")
    cov = {
        "xu": F.col("sxu") / n, "xv": F.col("sxv") / n,
        "uu": F.col("suu") / n - (F.col("su") / n) ** 2,
        "uv": F.col("suv") / n - (F.col("su") / n) * (F.col("sv") / n),
        "vv": F.col("svv") / n - (F.col("sv") / n) ** 2,
        "uy": F.col("suy") / n, "vy": F.col("svy") / n,
    }
    m = m.select(*seg, "period", "n", (F.col("su") / n).alias("mu"), (F.col("sv") / n).alias("mv"),
                 *[c.alias(f"c_{k}") for k, c in cov.items()])
    return m


def _solve(m: DataFrame, moments: DataFrame, seg: list[str]) -> DataFrame:
    m = m.join(moments, seg)

    def c(p: str):
        return F.col(f"c_{p}")

    def rc(p: str, q: str):
        # covariance with the linear trend in x removed
        cxp = F.col("vxy") if p == "y" else c("x" + p)
        cxq = F.col("vxy") if q == "y" else c("x" + q)
        cpq = F.col("vyy") if p + q == "yy" else c(p + q)
        return cpq - cxp * cxq / F.col("vxx")

    r_uu, r_uv, r_vv = rc("u", "u"), rc("u", "v"), rc("v", "v")
    r_uy, r_vy, r_yy = rc("u", "y"), rc("v", "y"), rc("y", "y")
    m = m.select(
        *seg, "period", "mu", "mv", "mx", "my", "vxx", "vxy", "vyy", "c_xu", "c_xv",
        r_uu.alias("r_uu"), r_uv.alias("r_uv"), r_vv.alias("r_vv"),
        r_uy.alias("r_uy"), r_vy.alias("r_vy"), r_yy.alias("r_yy"),
    )
    det = F.col("r_uu") * F.col("r_vv") - F.col("r_uv") * F.col("r_uv")
    ok = (F.col("vxx") > 0) & (F.abs(det) > F.lit(1e-12) * F.col("r_uu") * F.col("r_vv"))
    a = F.when(ok, (F.col("r_uy") * F.col("r_vv") - F.col("r_vy") * F.col("r_uv")) / det)
    b = F.when(ok, (F.col("r_vy") * F.col("r_uu") - F.col("r_uy") * F.col("r_uv")) / det)
    m = m.select("*", a.alias("a"), b.alias("b"))
    slope = (F.col("vxy") - F.col("a") * F.col("c_xu") - F.col("b") * F.col("c_xv")) / F.col("vxx")
    m = m.withColumn("S", slope)
    d = F.col("my") - F.col("a") * F.col("mu") - F.col("b") * F.col("mv") - F.col("S") * F.col("mx")
    sse = F.col("r_yy") - F.col("a") * F.col("r_uy") - F.col("b") * F.col("r_vy")
    return m.select(
        *seg, "period", "a", "b", "S", d.alias("D"), (F.lit(1.0) - sse / F.col("vyy")).alias("r2_moments"),
    ).where(F.col("a").isNotNull())


def _best(fits: DataFrame, seg: list[str]) -> DataFrame:
    return fits.groupBy(*seg).agg(
        F.max_by(F.struct("period", "a", "b", "S", "D"), "r2_moments").alias("best")
    ).select(*seg, "best.*")


def fit_seasonal_curves(series: DataFrame, seg: tuple[str, ...] = ("subgroup",)) -> DataFrame:
    """One row per segment of ``series`` (the daily price series).

    Days with a null price are left out.  ``status`` is ``no_curve``, with
    null parameters, when fewer than five priced days remain or all
    prices are equal; otherwise ``ok``.  ``origin`` is the segment's first
    sale date, ``x`` in the curve counts days from it, and ``r2`` is
    ``1 - SSres/SStot`` over the days used.
    """
    seg = list(seg)
    # The daily series has one row per segment and day, whatever the number
    # of sale lines; checkpointing it keeps the period scans from re-running
    # the aggregation of the sale lines.
    ensure_checkpoint_dir(series.sparkSession)
    series = series.select(*seg, "first_date", "days_from_first", "price").checkpoint()
    priced = series.where(F.col("price").isNotNull()).select(*seg, "days_from_first", "price")
    info = series.groupBy(*seg).agg(F.min("first_date").alias("origin")).join(
        priced.groupBy(*seg).agg(
            F.count(F.lit(1)).alias("n_days"),
            (F.max("price") > F.min("price")).alias("_varies"),
        ),
        seg,
        "left",
    )
    fittable = info.where((F.col("n_days") >= MIN_DAYS) & F.col("_varies")).select(*seg)
    rows = priced.join(fittable, seg)
    moments = rows.groupBy(*seg).agg(
        F.avg(F.col("days_from_first").cast("double")).alias("mx"), F.avg("price").alias("my"),
        F.var_pop(F.col("days_from_first").cast("double")).alias("vxx"),
        F.covar_pop(F.col("days_from_first").cast("double"), "price").alias("vxy"),
        F.var_pop("price").alias("vyy"),
    )
    centred = rows.join(moments.select(*seg, "mx", "my"), seg).select(
        *seg,
        F.col("days_from_first").cast("double").alias("x"),
        (F.col("days_from_first") - F.col("mx")).alias("xc"),
        (F.col("price") - F.col("my")).alias("yc"),
    )
    n_coarse = int(round((PERIOD_MAX - PERIOD_MIN) / PERIOD_STEP))
    coarse_rows = centred.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(n_coarse)))).withColumn(
        "period", F.lit(PERIOD_MIN) + F.col("_i") * F.lit(PERIOD_STEP)
    )
    coarse = (
        _best(_solve(_fit_periods(coarse_rows, seg), moments, seg), seg)
        .select(*seg, F.col("period").alias("_centre"))
        .checkpoint()
    )
    steps = int(round(2 * REFINE_HALF_WIDTH / REFINE_STEP))
    fine_period = F.least(
        F.lit(PERIOD_MAX),
        F.greatest(F.lit(PERIOD_MIN), F.col("_centre") - REFINE_HALF_WIDTH + F.col("_i") * F.lit(REFINE_STEP)),
    )
    fine_rows = (
        centred.join(coarse, seg)
        .withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .withColumn("period", fine_period)
        .drop("_centre", "_i")
    )
    best = _best(_solve(_fit_periods(fine_rows, seg), moments, seg), seg)
    params = best.select(
        *seg,
        F.hypot("a", "b").alias("A"),
        (F.lit(2.0 * math.pi) / F.col("period")).alias("B"),
        F.atan2("b", "a").alias("C"),
        "D", "S",
    ).checkpoint()
    # r2 evaluated on the data with the chosen parameters.
    resid = rows.join(params, seg).select(
        *seg, "price",
        (F.col("price") - sinusoid(F.col("days_from_first").cast("double"), F.col("A"), F.col("B"), F.col("C"), F.col("D"), F.col("S"))).alias("e"),
    )
    quality = resid.groupBy(*seg).agg(
        (F.lit(1.0) - F.sum(F.col("e") * F.col("e")) / (F.var_pop("price") * F.count(F.lit(1)))).alias("r2")
    )
    fitted = params.join(quality, seg)
    out = info.join(fitted, seg, "left")
    ok = F.col("A").isNotNull()
    return out.select(
        *seg,
        F.when(ok, F.lit("ok")).otherwise(F.lit("no_curve")).alias("status"),
        F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint").alias("n_days"),
        "origin", "A", "B", "C", "D", "S", "r2",
    )


def curve_fitted_daily_prices(series: DataFrame, curves: DataFrame, seg: tuple[str, ...] = ("subgroup",)) -> DataFrame:
    """Each day's mean price beside the curve's value, for segments with a curve."""
    seg = list(seg)
    ok = curves.where(F.col("status") == "ok").select(*seg, "A", "B", "C", "D", "S")
    x = F.col("days_from_first").cast("double")
    fitted = sinusoid(x, F.col("A"), F.col("B"), F.col("C"), F.col("D"), F.col("S"))
    return series.join(ok, seg).select(
        *seg, "date", "days_from_first", "price",
        fitted.alias("fitted"), (F.col("price") - fitted).alias("residual"),
    )


def curve_at(x, curves_prefix: str = "") -> F.Column:
    p = curves_prefix
    return sinusoid(x, F.col(p + "A"), F.col(p + "B"), F.col(p + "C"), F.col(p + "D"), F.col(p + "S"))


def curve_day(align_origin: bool) -> F.Column:
    """Day index at which a row's curve is read.

    By default the row's ``days_since_start`` (days since the fixed
    origin), although the curve was fitted on days since its own origin;
    ``align_origin=True`` reads it on its own day count instead.  Needs
    the curve's ``origin`` column when aligned.
    """
    t = F.col("days_since_start").cast("double")
    if align_origin:
        t = t - F.date_diff(F.col("origin"), F.to_date(F.lit(ORIGIN_DATE))).cast("double")
    return t


def price_residuals(
    filtered: DataFrame, curves: DataFrame, seg: tuple[str, ...] = ("subgroup",), align_origin: bool = False
) -> DataFrame:
    """Residual of each filtered training row's price against its segment's curve.

    The curve is evaluated at ``curve_day(align_origin)``, unfloored.  A
    segment with any null residual gets ``segment_status``
    ``null_residual`` and is not modelled; otherwise ``ok``.
    """
    seg = list(seg)
    ensure_checkpoint_dir(filtered.sparkSession)
    ok = broadcast_if_small(curves.where(F.col("status") == "ok").select(*seg, "origin", "A", "B", "C", "D", "S"))
    rows = filtered.join(ok, seg)
    rows = rows.withColumn("residuos_precio", F.col("price") - curve_at(curve_day(align_origin)))
    status = rows.groupBy(*seg).agg(
        F.when(F.count_if(F.col("residuos_precio").isNull() | F.isnan("residuos_precio")) > 0, "null_residual")
        .otherwise("ok")
        .alias("segment_status")
    )
    return rows.drop("origin", "A", "B", "C", "D", "S").join(broadcast_if_small(status.checkpoint()), seg)


def residual_status(filtered: DataFrame, curves: DataFrame, residuals: DataFrame, seg: tuple[str, ...] = ("subgroup",)) -> DataFrame:
    """What became of each segment of the filtered rows on the way to its price residuals."""
    seg = list(seg)
    ok = curves.where(F.col("status") == "ok").select(*seg, F.lit(True).alias("_curve"))
    judged = residuals.select(*seg, "segment_status").distinct()
    out = filtered.select(*seg).distinct().join(ok, seg, "left").join(judged, seg, "left")
    return out.select(*seg, F.when(F.col("_curve").isNull(), "no_curve").otherwise(F.coalesce("segment_status", F.lit("no_rows"))).alias("status"))


def horizon_curve_price(rows: DataFrame, curves: DataFrame, seg: tuple[str, ...] = ("subgroup",)) -> DataFrame:
    """Add ``curve_price``: the curve at days from its origin to ``date``, floored at 0."""
    seg = list(seg)
    ok = curves.where(F.col("status") == "ok").select(*seg, "origin", "A", "B", "C", "D", "S")
    t = F.date_diff("date", "origin").cast("double")
    out = rows.join(ok, seg, "left")
    return out.withColumn(
        "curve_price", curve_price(t, F.col("A"), F.col("B"), F.col("C"), F.col("D"), F.col("S"))
    ).drop("origin", "A", "B", "C", "D", "S")
