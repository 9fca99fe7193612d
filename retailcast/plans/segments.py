"""Per-segment training and scoring tables shared by the forecast and pricing jobs.

A segment is a subgroup, or a (subgroup, region) pair.  For every
segment at once: training grain → per-store sales fences → seasonal
price curve → price residuals → standardised model inputs.  Fitted
models are kept per session and state of the data folder, so the jobs that share a
model (forecast, audit, backtest, pricing) fit it once.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.functions.prices import curve_price, ratio
from retailcast.operators import forecast as fc
from retailcast.operators import grain, impute, outliers, seasonal
from retailcast.plans.context import Inputs
from retailcast.session import broadcast_if_small

SUBGROUP: tuple[str, ...] = ("subgroup",)
SUBGROUP_REGION: tuple[str, ...] = ("subgroup", "region")
# Subgroups forecast as a constant zero instead of being modelled.
ZERO_SEGMENTS: tuple[str, ...] = ("Snow Sleds",)
GRAIN_KEY_COLUMNS = [*grain.GRAIN_KEYS, "quantity"]


@dataclass
class SegmentRun:
    """Everything one segment-model run produced."""

    seg: tuple[str, ...]
    history: DataFrame          # wide rows the run learns from
    grain: DataFrame            # training grain (or backtest grain; materialised)
    filtered: DataFrame         # grain rows inside the sales fences
    curves: DataFrame           # seasonal curve per segment
    residuals: DataFrame        # filtered rows with residuos_precio and segment_status
    stats: DataFrame            # standardisation statistics per segment
    train: DataFrame            # model inputs and sales of the complete training rows (materialised)
    models: fc.SegmentModels


_RUNS: dict[tuple, SegmentRun] = {}
_LOCK = threading.Lock()


def segment_run(
    inp: Inputs,
    seg: tuple[str, ...] = SUBGROUP,
    cutoff: str | None = None,
    params: fc.BoostingParams = fc.BoostingParams(),
    daily_grain: bool = False,
    complete_rows: bool = False,
    wanted: DataFrame | None = None,
    align_origin: bool = False,
) -> SegmentRun:
    """Build (or reuse) the models of every segment.

    With ``cutoff`` the run only sees history before that date and uses
    the backtest grain.  With ``daily_grain`` the model rows are true
    store-subgroup-day totals (units summed, not a key) and the horizon
    fills come from the same daily totals.  With ``complete_rows`` training
    rows that miss any value are dropped before residuals are taken, so one
    missing price does not rule out its segment.  ``wanted`` holds the keys
    of the segments to fit; all are fitted without it.  With
    ``align_origin`` residuals read the curve on its own day count.
    """
    spark = inp.spark
    key = (spark.sparkContext.applicationId, inp.data_dir, inp.version, seg, cutoff, params, daily_grain, complete_rows, wanted is None,
           align_origin)
    with _LOCK:
        if key in _RUNS:
            return _RUNS[key]
    wide = inp.wide
    lines = wide if cutoff is None else wide.where(F.col("date") < F.to_date(F.lit(cutoff)))
    if daily_grain:
        g = grain.daily_training_grain(wide, cutoff)
    elif cutoff is None:
        history = wide
        g = grain.training_grain(wide)
    else:
        history = lines
        g = grain.backtest_grain(wide, cutoff)
    for c in seg:
        g = g.where(F.col(c).isNotNull())
    if wanted is not None:
        g = g.join(broadcast_if_small(wanted.select(*seg).distinct()), list(seg), "left_semi")
    # Fences, residuals, statistics and training rows all start from the grain; it is made once.
    g = grain.stored_grain(g, "segment_grain")
    if daily_grain:
        history = g
    fences = outliers.store_sales_fences(g, seg)
    filtered = outliers.filter_outliers(g, fences, seg)
    if complete_rows:
        filtered = filtered.dropna()
    curves = seasonal.fit_seasonal_curves(grain.segment_daily_series(lines, seg), seg)
    digest = hashlib.sha1(repr(params).encode()).hexdigest()[:8]
    tag = "_".join(seg) + ("_before_" + cutoff if cutoff else "_all") + "_" + digest + "_" + uuid.uuid4().hex[:12]
    curves = _write(curves, inp.out("runs", tag, "curves"))
    residuals = seasonal.price_residuals(filtered, curves, seg, align_origin)
    ok_rows = residuals.where(F.col("segment_status") == "ok")
    stats = _write(fc.standardisation_stats(ok_rows, seg), inp.out("runs", tag, "stats"))
    keys = [*grain.GRAIN_KEYS, "date"] if daily_grain else GRAIN_KEY_COLUMNS + (["date"] if cutoff else [])
    train = fc.complete_training_rows(fc.model_inputs(ok_rows, stats, seg, training=True), keys)
    train = train.select(*seg, *fc.MODEL_INPUT_COLUMNS, fc.LABEL, "_is_valid")
    train = _write_by_segment(train, seg, inp.out("runs", tag, "train"))
    models = fc.fit_segment_models(train, seg, params)
    run = SegmentRun(seg, history, g, filtered, curves, residuals, stats, train, models)
    with _LOCK:
        _RUNS[key] = run
    return run


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_by_segment(df: DataFrame, seg: tuple[str, ...], path: str) -> DataFrame:
    """Write one folder per segment: a small one as a single file, a large one as several."""
    df.hint("rebalance", *[F.col(c) for c in seg]).write.mode("overwrite").partitionBy(*seg).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def imputed_rows(
    rows: DataFrame,
    history: DataFrame,
    curves: DataFrame,
    seg: tuple[str, ...],
    align_origin: bool = False,
    price_source: str = "calendar",
    units: DataFrame | None = None,
) -> DataFrame:
    """Fill units, list price, cost, price and ratios of ``rows`` from ``history``.

    Adds ``residuos_precio``: the filled price minus the segment's curve
    at ``seasonal.curve_day(align_origin)``.  With ``price_source="curve"``
    the price is the curve's value (floored at 0) where the segment has a
    curve, instead of the calendar mean, and the ratios follow it;
    ``"aligned_curve"`` reads that value on the curve's own day count.
    ``units`` is another history to take the mean units from.
    """
    profile, means = impute.calendar_profile(history, seg), impute.segment_means(history, seg)
    if units is not None:
        days = [*seg, "weekday", "day"]
        profile = profile.drop("avg_quantity").join(impute.calendar_profile(units, seg).select(*days, "avg_quantity"), days, "left")
        means = means.drop("mean_quantity").join(impute.segment_means(units, seg).select(*seg, "mean_quantity"), list(seg), "left")
    filled = impute.impute_horizon_features(rows, profile, means, seg)
    ok = curves.where(F.col("status") == "ok").select(*seg, "origin", "A", "B", "C", "D", "S")
    out = filled.join(ok, list(seg), "left")
    t = seasonal.curve_day(align_origin)
    if price_source in ("curve", "aligned_curve"):
        day = seasonal.curve_day(align_origin or price_source == "aligned_curve")
        out = out.withColumn("price", F.coalesce(curve_price(day, *[F.col(c) for c in "ABCDS"]), F.col("price")))
        out = out.withColumns(
            {
                "avg_price_ratio": ratio(F.col("price"), F.col("base_price")),
                "avg_profit_ratio": ratio(F.col("price"), F.col("costos")),
            }
        )
    elif price_source != "calendar":
        raise ValueError(f"price_source must be 'calendar', 'curve' or 'aligned_curve', not {price_source!r}")
    return out.withColumn("residuos_precio", F.col("price") - seasonal.curve_at(t)).drop("origin", "A", "B", "C", "D", "S")


def score(run: SegmentRun, rows: DataFrame, keep: list[str], path: str) -> DataFrame:
    """Model predictions for ``rows`` (which carry the segment keys and raw inputs).

    The standardised inputs are written first, to a new folder below
    ``path``, so that the plan that produced the rows runs once.  They are
    partitioned by segment where each segment's model scores its own.
    """
    inputs = fc.model_inputs(rows, run.stats, run.seg, training=False)
    inputs = inputs.select(*{*keep, *run.seg, *fc.MODEL_INPUT_COLUMNS})
    path = f"{path}/{uuid.uuid4().hex}"
    written = _write(inputs, path) if run.models.side_by_side else _write_by_segment(inputs, run.seg, path)
    return fc.predict_segments(run.models, written, keep)
