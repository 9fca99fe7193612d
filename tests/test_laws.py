"""Laws the jobs keep on the small tables."""

import math

from pyspark.sql import functions as F

from retailcast.operators import dimensions as dims
from retailcast.operators import grain
from retailcast.operators.enrich import horizon_features
from retailcast.plans import history
from retailcast.plans.context import Inputs


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_totals_survive_every_grain(spark, sf_small):
    inp = Inputs(spark, sf_small)
    wide_total = inp.wide.agg(F.sum("total_sales")).first()[0]
    for job in (history.daily_actuals, history.daily_store_subgroup_sales, history.daily_region_subgroup_sales):
        assert _close(job(spark, sf_small).agg(F.sum("total_sales")).first()[0], wide_total)


def test_regions_add_up_to_stores(spark, sf_small):
    by_region = history.daily_region_subgroup_sales(spark, sf_small).groupBy("date", "subgroup").agg(F.sum("total_sales").alias("r"))
    by_store = history.daily_store_subgroup_sales(spark, sf_small).groupBy("date", "subgroup").agg(F.sum("total_sales").alias("s"))
    joined = by_region.join(by_store, [by_region.date == by_store.date, by_region.subgroup.eqNullSafe(by_store.subgroup)], "full")
    assert joined.where(F.abs(F.col("r") - F.col("s")) > 1e-6).count() == 0
    assert joined.where(F.col("r").isNull() | F.col("s").isNull()).count() == 0


def test_typed_and_quarantined_lines_add_up(spark, odd_dir):
    inp = Inputs(spark, odd_dir)
    typed, bad = dims.split_sale_lines(inp.txn)
    assert typed.count() + bad.count() == inp.txn.count()
    # made-up lines with dates that cannot be read
    odd_dates = spark.createDataFrame(
        [("t", d, "S", "K", "A", "x", 1.0, 1.0, 1.0) for d in ("2021-02-30", "junk", None, "2021-01-01")],
        inp.txn.schema,
    )
    typed, bad = dims.split_sale_lines(odd_dates)
    assert (typed.count(), bad.count()) == (1, 3)


def test_horizon_and_wide_share_features(spark, sf_small):
    inp = Inputs(spark, sf_small)
    cols = ["store_id", "date", "brand_house", "store_type", "region", "cluster", "estacion", "day_sin",
            "weekday_cos", "month_sin", "days_since_start", "years_since_open", "loyalty_count", "non_loyalty_count"]
    # shift the horizon back onto sale dates so the two tables overlap
    wide = inp.wide.select(*cols).distinct()
    ids = inp.id_parts.withColumn("date", F.date_sub("date", 365 * 2 + 3))
    hz = horizon_features(ids, inp.store_dim, inp.loyalty).select(*cols).distinct()
    common = hz.join(wide.select("store_id", "date").distinct(), ["store_id", "date"])
    assert common.count() > 0
    assert common.exceptAll(wide).count() == 0


def test_backtest_split_is_clean(spark, sf_small):
    wide = Inputs(spark, sf_small).wide
    assert grain.backtest_grain(wide).where(F.col("date") >= F.lit("2023-01-01").cast("date")).count() == 0
    hold = grain.holdout_window(grain.daily_actuals(wide))
    assert hold.where(~F.col("date").between(F.lit("2023-01-01").cast("date"), F.lit("2023-01-08").cast("date"))).count() == 0
