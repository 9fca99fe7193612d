import datetime as dt

from pyspark.sql import functions as F

from retailcast.functions.calendar import calendar_columns, season, years_since
from retailcast.functions.dates import flexible_date, flexible_date_ambiguous, flexible_date_format, iso_date
from retailcast.functions.ids import id_parts
from retailcast.functions.prices import price_features

D = dt.date


def _col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_flexible_dates_in_every_delivered_format(spark):
    values = ["2021-03-04", "2021/03/04 00:00:00", "03-04-2021", "12-25-2020",
              "31-02-2021", "2021-03-04 10:00:00", "junk", None, "TBD", "4-3-2021"]
    got = _col(spark, values, flexible_date)
    assert got == [D(2021, 3, 4), D(2021, 3, 4), D(2021, 4, 3), D(2020, 12, 25),
                   None, None, None, None, None, D(2021, 3, 4)]


def test_date_format_and_ambiguity(spark):
    values = ["03-04-2021", "12-25-2020", "2021-03-04", "junk", None, "05-05-2021"]
    assert _col(spark, values, flexible_date_format) == ["dmy", "mdy", "ymd", "none", None, "dmy"]
    assert _col(spark, values, flexible_date_ambiguous) == [True, False, False, False, None, False]


def test_iso_date_is_strict(spark):
    values = ["2021-03-04", "2021-3-4", "2021-02-30", "2021-03-04 00:00:00", None]
    assert _col(spark, values, iso_date) == [D(2021, 3, 4), None, None, None, None]


def test_season_boundaries(spark):
    days = [D(2021, 3, 19), D(2021, 3, 20), D(2021, 6, 20), D(2021, 6, 21),
            D(2021, 9, 21), D(2021, 9, 22), D(2021, 12, 20), D(2021, 12, 21), None]
    got = _col(spark, days, season, "v date")
    assert got == ["Invierno", "Primavera", "Primavera", "Verano", "Verano", "Otoño", "Otoño", "Invierno", None]


def test_calendar_parts_and_day_index(spark):
    df = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 7),)], "d date")
    cal = calendar_columns(F.col("d"))
    rows = df.select(cal["weekday"], cal["days_since_start"]).collect()
    assert [tuple(r) for r in rows] == [(1, 1095), (7, 1101)]


def test_years_since_open(spark):
    opened = D(2020, 1, 1)
    df = spark.createDataFrame([(D(2019, 12, 31),), (D(2020, 12, 30),), (D(2020, 12, 31),)], "d date")
    got = [r[0] for r in df.select(years_since(F.col("d"), F.lit(opened))).collect()]
    assert got == [-1, 0, 1]


def test_price_features_and_zero_cost(spark):
    df = spark.createDataFrame([(12.0, 10.0, 8.0), (12.0, 10.0, 0.0)], "p double, b double, c double")
    f = price_features(F.col("p"), F.col("b"), F.col("c"))
    rows = df.select(f["price_diff"], f["price_ratio"], f["profit_diff"], f["profit_ratio"]).collect()
    assert tuple(rows[0]) == (2.0, 1.2, 4.0, 1.5)
    assert rows[1][3] is None


def test_id_parts(spark):
    df = spark.createDataFrame([("S00001_Baseball_2024-01-03",), ("S00001_Baseball",), ("a_b_2024-01-03_x",)], "i string")
    p = id_parts(F.col("i"))
    rows = [tuple(r) for r in df.select(p["store_id"], p["subgroup"], p["date"]).collect()]
    assert rows == [("S00001", "Baseball", D(2024, 1, 3)), ("S00001", "Baseball", None), ("a", "b", D(2024, 1, 3))]
