"""Physical-plan properties that matter at scale."""

from retailcast.operators import forecast, grain, outliers, seasonal
from retailcast.plans import segments
from retailcast.plans.context import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_joins_are_broadcast_and_scans_are_pruned(spark, sf_small):
    plan = _plan(grain.daily_sales(Inputs(spark, sf_small).wide))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    # only the columns the daily totals need are read from the sale lines
    assert "ReadSchema: struct<DATE:string,STORE_ID:string,SKU:string,SUBGROUP:string,TOTAL_SALES:double>" in plan


def test_grain_aggregates_before_the_shuffle(spark, sf_small):
    plan = _plan(grain.training_grain(Inputs(spark, sf_small).wide))
    assert plan.count("HashAggregate") >= 2  # partial aggregation before the exchange, final after


def test_the_grain_shuffles_the_date_and_not_what_follows_from_it(spark, sf_small):
    plan = _plan(grain.backtest_grain(Inputs(spark, sf_small).wide))
    assert "avg(day_sin" not in plan and "avg(month_cos" not in plan


def test_fences_are_sent_to_the_grain(spark):
    rows = spark.createDataFrame([("a", "s", float(v)) for v in range(9)], "subgroup string, store_id string, total_sales double")
    plan = _plan(outliers.filter_outliers(rows, outliers.store_sales_fences(rows)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_curves_are_sent_to_the_priced_rows(spark):
    days = spark.createDataFrame([("a", i, 10.0 + i % 7) for i in range(400)], "subgroup string, days_from_first int, price double")
    curves = seasonal.fit_seasonal_curves(days.selectExpr("*", "date'2021-01-01' as first_date"))
    rows = days.selectExpr("subgroup", "price", "days_from_first as days_since_start")
    plan = _plan(seasonal.price_residuals(rows, curves.checkpoint()))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_model_run_makes_its_grain_once(spark, sf_small, monkeypatch):
    monkeypatch.setattr(segments, "_RUNS", {})
    monkeypatch.setattr(forecast, "fit_segment_models", lambda train, seg, params: forecast.SegmentModels(seg))
    run = segments.segment_run(Inputs(spark, sf_small), cutoff="2023-01-01")
    assert "Aggregate" not in _plan(run.grain) and run.train.count() > 0


def test_the_daily_series_reads_the_sale_lines_once(spark, sf_small):
    assert _plan(grain.segment_daily_series(Inputs(spark, sf_small).wide)).count("ReadSchema: struct<DATE:string") == 1


def test_a_stored_grain_reads_back_whole_without_storing_what_follows(spark, sf_small):
    for rows in (grain.training_grain(Inputs(spark, sf_small).wide), grain.daily_training_grain(Inputs(spark, sf_small).wide)):
        rows = rows.checkpoint()
        read = grain.stored_grain(rows, "test_grain")
        assert read.dtypes == rows.dtypes
        assert read.exceptAll(rows).isEmpty() and rows.exceptAll(read).isEmpty()
        assert not {"day", "day_sin", "estacion", "avg_price_ratio"} & set(spark.read.parquet(*read.inputFiles()).columns)
