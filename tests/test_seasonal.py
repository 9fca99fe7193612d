import datetime as dt
import math

import numpy as np

from retailcast.operators.seasonal import fit_seasonal_curves


def _series(spark, seg, prices):
    start = dt.date(2021, 1, 1)
    rows = [(seg, start + dt.timedelta(days=x), p, start, x) for x, p in prices]
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "subgroup string, date date, price double, first_date date, days_from_first int")


def test_planted_curve_is_recovered(spark):
    prices = [(x, 10 * math.sin(2 * math.pi * x / 365 + 0.5) + 100 + 0.01 * x) for x in range(1095)]
    c = fit_seasonal_curves(_df(spark, _series(spark, "a", prices))).collect()[0]
    assert c.status == "ok" and c.n_days == 1095
    assert abs(c.r2 - 1.0) < 1e-9
    assert abs(2 * math.pi / c.B - 365) < 0.05
    assert abs(c.A - 10) < 1e-3 and abs(c.D - 100) < 1e-2 and abs(c.S - 0.01) < 1e-4
    assert abs(math.remainder(c.C - 0.5, 2 * math.pi)) < 1e-2


def test_short_or_flat_series_have_no_curve(spark):
    rows = _series(spark, "short", [(x, 10.0 + x) for x in range(4)])
    rows += _series(spark, "flat", [(x, 3.0) for x in range(30)])
    rows += _series(spark, "gaps", [(x, None if x % 2 else 5.0 + x) for x in range(8)])
    got = {r.subgroup: (r.status, r.n_days, r.A) for r in fit_seasonal_curves(_df(spark, rows)).collect()}
    assert got["short"] == ("no_curve", 4, None)
    assert got["flat"] == ("no_curve", 30, None)
    assert got["gaps"] == ("no_curve", 4, None)


def test_fit_is_near_the_best_reachable_r2(spark):
    rng = np.random.default_rng(5)
    x = np.arange(0, 900, 2)
    y = 4 * np.sin(2 * np.pi * x / 333 + 1.0) + 50 - 0.002 * x + rng.normal(0, 2, x.size)
    c = fit_seasonal_curves(_df(spark, _series(spark, "n", list(zip(x.tolist(), y.tolist()))))).collect()[0]
    best = -1.0
    for period in np.arange(300, 430.001, 0.01):
        b = 2 * np.pi / period
        design = np.column_stack([np.sin(b * x), np.cos(b * x), np.ones_like(x), x])
        coef, *_ = np.linalg.lstsq(design, y, rcond=None)
        r2 = 1 - np.sum((y - design @ coef) ** 2) / np.sum((y - y.mean()) ** 2)
        best = max(best, r2)
    assert c.r2 >= best - 1e-3
