import random

from pyspark.sql import functions as F

from retailcast.operators.forecast import (
    BoostingParams,
    complete_training_rows,
    fit_segment_models,
    model_inputs,
    predict_segments,
    standardisation_stats,
)
from retailcast.operators.grain import CYCLIC

COLS = ("subgroup string, store_id string, store_type string, brand_house string, cluster string, estacion string, "
        "residuos_precio double, loyalty_count double, non_loyalty_count double, year int, quantity double, "
        "days_since_start bigint, avg_price_ratio double, avg_profit_ratio double, "
        + ", ".join(f"{c} double" for c in CYCLIC) + ", total_sales double, row_id long")


def _planted(spark, n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        seg = "a" if i % 2 else "b"
        q = float(rnd.randint(1, 6))
        r = rnd.uniform(-2, 2)
        store = f"s{rnd.randint(1, 5)}"
        # made-up sales: units and price residual drive them, plus a store effect and noise
        y = 20 * q - 8 * r + (15 if store == "s1" else 0) + rnd.gauss(0, 2) + (50 if seg == "a" else 0)
        rows.append((seg, store, "Mall", "B", "CL1", "Verano", r, 3.0, 2.0, 2022, q, 500 + i % 300, 1.0, 2.0,
                     *([0.0] * len(CYCLIC)), y, i))
    return spark.createDataFrame(rows, COLS)


def test_segment_models_beat_a_constant_on_planted_data(spark):
    train_rows, test_rows = _planted(spark, 1600, 1), _planted(spark, 400, 2)
    seg = ("subgroup",)
    stats = standardisation_stats(train_rows, seg)
    train = complete_training_rows(model_inputs(train_rows, stats, seg, training=True), ["row_id"]).cache()
    models = fit_segment_models(train, seg, BoostingParams(max_iter=30), parallelism=2)
    assert set(models.models) == {("a",), ("b",)} and not models.failures
    scored = predict_segments(models, model_inputs(test_rows, stats, seg, training=False), ["subgroup", "total_sales"])
    r2 = scored.groupBy("subgroup").agg(
        (1 - F.sum((F.col("total_sales") - F.col("prediction")) ** 2)
         / (F.var_pop("total_sales") * F.count(F.lit(1)))).alias("r2")
    )
    assert all(r.r2 > 0.5 for r in r2.collect())


def test_unseen_level_and_missing_inputs_are_still_scored(spark):
    train_rows = _planted(spark, 400, 3)
    seg = ("subgroup",)
    stats = standardisation_stats(train_rows, seg)
    train = complete_training_rows(model_inputs(train_rows, stats, seg, training=True), ["row_id"])
    models = fit_segment_models(train, seg, BoostingParams(max_iter=5), parallelism=2)
    odd = _planted(spark, 10, 4).withColumn("cluster", F.lit("never_seen")).withColumn(
        "loyalty_count", F.lit(None).cast("double"))
    scored = predict_segments(models, model_inputs(odd, stats, seg, training=False), ["row_id"])
    assert scored.where(F.col("prediction").isNotNull()).count() == 10


def test_daily_grain_run_learns_from_store_day_totals(spark, sf_small):
    from retailcast.plans.context import Inputs
    from retailcast.plans.segments import imputed_rows, score, segment_run

    inp = Inputs(spark, sf_small)
    run = segment_run(inp, ("subgroup",), params=BoostingParams(max_iter=5), daily_grain=True)
    keys = ["subgroup", "store_id", "date", "cluster"]
    assert run.grain.groupBy(*keys).count().where("count > 1").count() == 0
    assert run.models.models or run.models.failures
    horizon = inp.horizon.where(F.col("date").isNotNull() & F.col("subgroup").isNotNull())
    rows = imputed_rows(horizon, run.history, run.curves, ("subgroup",))
    preds = score(run, rows, ["store_subgroup_date_id"], inp.out("tests", "daily_grain_scoring"))
    assert preds.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    assert preds.count() > 0


def test_a_segment_in_many_partitions_gets_the_trees_of_one_partition(spark):
    seg, params = ("subgroup",), BoostingParams(max_iter=40, patience=10)
    train_rows = _planted(spark, 900, 5)
    stats = standardisation_stats(train_rows, seg)
    train = complete_training_rows(model_inputs(train_rows, stats, seg, training=True), ["row_id"])
    test = model_inputs(_planted(spark, 200, 6).withColumn("store_id", F.when(F.col("row_id") > 9, F.col("store_id"))), stats, seg, training=False)
    found = []
    for rows in (train.repartition(8).cache(), train.coalesce(1).cache()):
        models = fit_segment_models(rows, seg, params)
        assert set(models.models) == {("a",), ("b",)} and not models.failures
        found.append({r.row_id: r for r in predict_segments(models, test, ["row_id", "total_sales"]).collect()})
    spread, whole = found
    assert len(spread) == 200 and all(abs(r.prediction - whole[i].prediction) < 1e-3 for i, r in spread.items())
    mean = sum(r.total_sales for r in whole.values()) / 200
    assert sum((r.total_sales - r.prediction) ** 2 for r in whole.values()) < 0.3 * sum((r.total_sales - mean) ** 2 for r in whole.values())
