"""Reports on rows written out by hand, and their laws on odd tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from retailcast.operators import outliers, reports
from retailcast.operators.quality import repeated_rows
from retailcast.plans import curves, quality, reports as jobs
from retailcast.plans.context import Inputs
from retailcast.sources.raw import RAW_SCHEMAS

LINES = ("TRANSACTION_ID string, DATE string, STORE_ID string, SKU string, SUBGROUP string, STORE_SUBGROUP_DATE_ID string, "
         "PRICE double, QUANTITY double, TOTAL_SALES double")


def _line(store="s1", sku="a", subgroup="x", date="2023-05-09", price=5.0, quantity=2.0, sales=10.0, basket="t"):
    return basket, date, store, sku, subgroup, "id", price, quantity, sales


def test_reconciliation_tells_repeats_from_fan_out(spark):
    lines = spark.createDataFrame([
        _line(), _line(), _line(), _line(basket="u"), _line("s2", sales=7.0), _line("s2", "b", sales=None),
        _line(sku="b", subgroup=None, sales=3.0), _line(date="soon", sales=100.0), _line(date="2023-06-01", sku="z", sales=1.0)], LINES)
    stores = spark.createDataFrame([("s1",), ("s2",), ("s2",), (None,)], "store_id string")  # s2 has two clusters
    products = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "x")], "sku string, subgroup string")  # a has two price groups
    wide = spark.createDataFrame(
        [("x", dt.date(2023, 5, 9), 10.0)] * 8 + [("x", dt.date(2023, 5, 9), 7.0)] * 4 + [("x", dt.date(2023, 5, 9), None)] * 2
        + [(None, dt.date(2023, 5, 9), 3.0), ("x", dt.date(2023, 6, 1), 1.0)], "subgroup string, date date, total_sales double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.sales_reconciliation(lines, stores, products, wide).collect()}
    assert got == {
        ("x", dt.date(2023, 5, 1)): (47.0, 20.0, 108.0, 61.0), (None, dt.date(2023, 5, 1)): (3.0, 0.0, 3.0, 0.0),
        ("x", None): (100.0, 0.0, 0.0, 0.0), ("x", dt.date(2023, 6, 1)): (1.0, 0.0, 1.0, 0.0)}


def test_reconciliation_adds_up_on_odd_tables(spark, odd_dir):
    rows = jobs.sales_reconciliation(spark, odd_dir).collect()
    for r in rows:
        assert r.wide_sales == pytest.approx(r.line_sales + r.fan_out_sales if r.month else 0.0, abs=1e-4)
    total = Inputs(spark, odd_dir).txn.agg(F.sum("TOTAL_SALES")).first()[0]
    assert math.fsum(r.line_sales for r in rows) == pytest.approx(total)
    assert any(r.fan_out_sales for r in rows) and any(r.repeated_sales for r in rows)


def test_margins_count_every_line_once(spark):
    lines = spark.createDataFrame([
        _line(), _line(), _line(quantity=-1.0, sales=-5.0), _line(quantity=None), _line(subgroup=None), _line(sku="c", date="soon")], LINES)
    master = spark.createDataFrame([("a", "x", 2.0), ("a", "x", 2.0), ("b", "x", None), ("c", "x", None)], "sku string, subgroup string, costos double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.product_margins(lines, master).collect()}
    assert got == {
        ("a", "x"): (True, 2.0, 4, 3.0, 25.0, 15.0 - 2.0 * 3.0), ("a", None): (False, None, 1, 2.0, 10.0, None),
        ("b", "x"): (True, None, 0, 0.0, 0.0, None), ("c", "x"): (True, None, 1, 2.0, 10.0, None)}


def test_coverage_lists_levels_that_were_never_learned(spark):
    schema = "subgroup string, " + ", ".join(f"{c} string" for c in reports.LEARNED_LEVELS)
    row = lambda subgroup, store, cluster="k": (subgroup, store, "r", "t", "b", cluster, "e")
    training = spark.createDataFrame([row("x", "s1"), row("y", "s2")], schema)
    horizon = spark.createDataFrame([row("x", "s1"), row("x", "s3"), row("x", "s2"), row("x", "s2", None), row("new", "s1"), row(None, "s9")], schema)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.model_coverage(horizon, training).collect()}
    assert len(got) == 12
    assert got["x", "store_id"] == (4, 0, ["s2", "s3"], 3) and got["x", "cluster"] == (4, 1, [], 0) and got["x", "region"] == (4, 0, [], 0)
    assert got["new", "store_id"] == (1, 0, ["s1"], 1)


def test_price_bounds_keep_what_lies_on_them(spark):
    prices = [10.0, 10.0, 11.0, 12.0, 12.0, 12.0, 19.0, 19.1, 3.0, 2.9, None, float("nan")]
    lines = spark.createDataFrame([_line(price=p, sales=i + 1.0) for i, p in enumerate(prices)] + [_line(sku="none", price=None)], LINES)
    bounds = outliers.sku_price_bounds(lines).checkpoint()
    judged = outliers.judge_prices(lines, bounds)
    report, = outliers.sku_price_report(judged, bounds).collect()
    assert tuple(report) == ("a", 10, 10.0, 12.0, 3.0, 19.0, 1, 1, 8.0 + 10.0)
    assert judged.count() == 13 and sorted(r.PRICE for r in judged.where("_side <> 0").collect()) == [2.9, 19.1]


def test_price_outliers_split_the_lines(spark, odd_dir):
    jobs.sku_price_outliers(spark, odd_dir).count()
    inp = Inputs(spark, odd_dir)
    kept, dropped = (spark.read.parquet(inp.out("sku_price_outliers", t)) for t in ("kept_lines", "dropped_lines"))
    assert kept.unionByName(dropped).exceptAll(inp.txn).count() == 0 and kept.count() + dropped.count() == inp.txn.count()


def test_every_subgroup_has_a_residual_status(spark, odd_dir):
    rows = curves.price_residuals(spark, odd_dir)
    status = {r.subgroup: r.status for r in spark.read.parquet(Inputs(spark, odd_dir).out("price_residuals", "status")).collect()}
    assert set(status.values()) <= {"ok", "no_curve", "no_rows", "null_residual"}
    assert {r[0] for r in rows.select("subgroup").distinct().collect()} == {s for s, x in status.items() if x in ("ok", "null_residual")}
    assert rows.where("residuos_precio is null").count() == 0


def test_store_dates_can_be_written(spark, tmp_path):
    """The report has columns that differ in case only."""
    schema = RAW_SCHEMAS["store_master"]
    row = dict.fromkeys(schema.names, "x") | {"OPENDATE": "03-04-2021", "CLOSEDATE": None}
    spark.createDataFrame([tuple(row[n] for n in schema.names)], schema).write.parquet(f"{tmp_path}/store_master.parquet")
    quality.store_date_parse_report(spark, str(tmp_path)).write.parquet(f"{tmp_path}/report")
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    got = exact.read.parquet(f"{tmp_path}/report").first()
    assert tuple(got) == ("x", "03-04-2021", dt.date(2021, 4, 3), "dmy", True, None, None, None, None)


def test_repeats_are_found_without_shuffling_whole_lines(spark):
    """As for tables that Spark does not broadcast by itself: only hashes of the lines move."""
    lines = spark.createDataFrame([_line(), _line(), _line("s2"), _line(price=None), _line(price=None), _line(price=None)], LINES)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated_rows(lines)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.PRICE or 0.0, r._n) for r in found.collect()) == [(0.0, 3), (5.0, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
