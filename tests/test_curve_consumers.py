import datetime as dt
import math


from retailcast.operators.impute import horizon_price_estimate, impute_horizon_features
from retailcast.operators.seasonal import horizon_curve_price, price_residuals

D = dt.date
CURVES = "subgroup string, status string, n_days bigint, origin date, A double, B double, C double, D double, S double, r2 double"


def _curves(spark):
    return spark.createDataFrame(
        [("a", "ok", 10, D(2021, 1, 5), 2.0, 0.1, 0.3, 10.0, 0.01, 0.5),
         ("b", "no_curve", 3, D(2021, 1, 1), None, None, None, None, None, None),
         ("c", "ok", 10, D(2021, 1, 1), 1.0, 0.2, 0.0, -50.0, 0.0, 0.4)], CURVES)


def test_residuals_use_days_since_the_fixed_origin(spark):
    rows = spark.createDataFrame(
        [("a", 100, 12.0), ("b", 5, 3.0), ("c", 7, 1.0), ("c", 8, None)],
        "subgroup string, days_since_start bigint, price double")
    got = {(r.subgroup, r.days_since_start): r for r in price_residuals(rows, _curves(spark)).collect()}
    t = 100.0
    want = 12.0 - (2.0 * math.sin(0.1 * t + 0.3) + 10.0 + 0.01 * t)
    assert abs(got[("a", 100)].residuos_precio - want) < 1e-12 and got[("a", 100)].segment_status == "ok"
    assert ("b", 5) not in got
    assert {got[("c", 7)].segment_status, got[("c", 8)].segment_status} == {"null_residual"}


def test_price_estimate_fallbacks(spark):
    rows = spark.createDataFrame(
        [("i1", "a", D(2021, 1, 15)), ("i2", "c", D(2021, 1, 15)), ("i3", "b", D(2024, 1, 1)),
         ("i4", "b", D(2024, 1, 2)), ("i5", "z", D(2024, 1, 1))],
        "id string, subgroup string, date date")
    wm = spark.createDataFrame([("b", 1, 7.0)], "subgroup string, weekday int, avg_price double")
    sm = spark.createDataFrame([("b", 1.0, 2.0, 3.0, 6.5)],
                               "subgroup string, mean_quantity double, mean_base_price double, mean_costos double, mean_price double")
    curved = horizon_curve_price(rows, _curves(spark))
    got = {r.id: (r.price_estimate, r.source) for r in horizon_price_estimate(rows, curved, wm, sm).collect()}
    x = 10.0  # days from the curve's own origin
    assert abs(got["i1"][0] - (2.0 * math.sin(0.1 * x + 0.3) + 10.0 + 0.01 * x)) < 1e-12 and got["i1"][1] == "curve"
    assert got["i2"] == (0.0, "curve")  # negative curve value floored at zero
    assert got["i3"] == (7.0, "weekday")
    assert got["i4"] == (6.5, "segment")
    assert got["i5"] == (None, "none")


def test_feature_fill_fallbacks_and_ratios(spark):
    rows = spark.createDataFrame(
        [("i1", "a", D(2024, 1, 1)), ("i2", "a", D(2024, 1, 2)), ("i3", "z", D(2024, 1, 1))],
        "id string, subgroup string, date date")
    prof = spark.createDataFrame([("a", 1, 1, 2.0, 10.0, -4.0, 12.0)],
                                 "subgroup string, weekday int, day int, avg_quantity double, avg_base_price double, avg_costos double, avg_price double")
    sm = spark.createDataFrame([("a", 3.0, 20.0, 0.0, 15.0)],
                               "subgroup string, mean_quantity double, mean_base_price double, mean_costos double, mean_price double")
    got = {r.id: r for r in impute_horizon_features(rows, prof, sm).collect()}
    assert (got["i1"].quantity, got["i1"].base_price, got["i1"].costos, got["i1"].price) == (2.0, 10.0, 0.0, 12.0)
    assert got["i1"].avg_price_ratio == 1.2 and got["i1"].avg_profit_ratio is None
    assert (got["i2"].quantity, got["i2"].base_price, got["i2"].price) == (3.0, 20.0, 15.0)
    assert (got["i3"].quantity, got["i3"].price, got["i3"].avg_price_ratio) == (0.0, 0.0, None)


def test_aligned_origin_reads_the_curve_on_its_own_day_count(spark):
    rows = spark.createDataFrame([("a", 100, 12.0)], "subgroup string, days_since_start bigint, price double")
    r = price_residuals(rows, _curves(spark), align_origin=True).collect()[0]
    t = 100.0 - 4.0  # the curve of "a" starts on 2021-01-05
    assert abs(r.residuos_precio - (12.0 - (2.0 * math.sin(0.1 * t + 0.3) + 10.0 + 0.01 * t))) < 1e-12


def test_curve_price_source_replaces_the_calendar_price(spark):
    from retailcast.plans.segments import imputed_rows

    history = spark.createDataFrame(
        [("a", D(2021, 1, 4), 1, 4, 2.0, 10.0, 5.0, 12.0)],
        "subgroup string, date date, weekday int, day int, quantity double, base_price double, costos double, price double")
    rows = spark.createDataFrame([("a", D(2021, 1, 4), 103)], "subgroup string, date date, days_since_start bigint")
    cal = imputed_rows(rows, history, _curves(spark), ("subgroup",)).collect()[0]
    cur = imputed_rows(rows, history, _curves(spark), ("subgroup",), price_source="curve").collect()[0]
    t = 103.0
    curve = 2.0 * math.sin(0.1 * t + 0.3) + 10.0 + 0.01 * t
    assert cal.price == 12.0 and abs(cal.residuos_precio - (12.0 - curve)) < 1e-12
    assert abs(cur.price - curve) < 1e-12 and abs(cur.residuos_precio) < 1e-12
    own = imputed_rows(rows, history, _curves(spark), ("subgroup",), price_source="aligned_curve").collect()[0]
    t = 99.0  # the curve begins four days after the fixed origin
    assert abs(own.price - (2.0 * math.sin(0.1 * t + 0.3) + 10.0 + 0.01 * t)) < 1e-12
    assert abs(cur.avg_price_ratio - curve / 10.0) < 1e-12
