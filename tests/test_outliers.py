import random

from retailcast.operators.outliers import (
    approx_store_sales_fences,
    exact_quantiles,
    filter_outliers,
    store_sales_fences,
)


def _grain(spark, groups):
    rows = [(sub, store, float(v)) for (sub, store), vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "subgroup string, store_id string, total_sales double")


def test_nearest_quartiles(spark):
    f = store_sales_fences(_grain(spark, {("a", "s1"): [4, 1, 3, 2]})).collect()[0]
    assert (f.n_values, f.q1, f.q3, f.iqr) == (4, 2.0, 3.0, 1.0)


def test_fences_are_inclusive(spark):
    g = _grain(spark, {("a", "s1"): [1, 2, 3, 4, 7], ("a", "s2"): [1, 2, 3, 4, 8]})
    fences = store_sales_fences(g, k=1.5)
    b = {r.store_id: (r.lower_bound, r.upper_bound) for r in fences.collect()}
    assert b == {"s1": (-1.0, 7.0), "s2": (-1.0, 7.0)}
    kept = filter_outliers(g, fences).collect()
    assert sorted((r.store_id, r.total_sales) for r in kept if r.total_sales > 4) == [("s1", 7.0)]


def test_nulls_drop_out(spark):
    rows = [("a", "s1", 1.0), ("a", "s1", None), (None, "s1", 5.0), ("a", None, 5.0), ("a", "s1", 2.0)]
    g = spark.createDataFrame(rows, "subgroup string, store_id string, total_sales double")
    fences = store_sales_fences(g)
    assert [(r.subgroup, r.store_id, r.n_values) for r in fences.collect()] == [("a", "s1", 2)]
    assert filter_outliers(g, fences).count() == 2


def test_hot_group_split_over_partitions_matches_brute_force(spark):
    rnd = random.Random(7)
    # a made-up hot store holds most values, with many ties
    groups = {("a", "hot"): [rnd.randint(0, 500) for _ in range(3000)],
              ("a", "s2"): [rnd.random() for _ in range(17)], ("b", "s3"): [5.0]}
    g = _grain(spark, groups)
    got = {(r.subgroup, r.store_id): (r.n_values, r.q1, r.q3)
           for r in exact_quantiles(g, ["subgroup", "store_id"], "total_sales", {"q1": 0.25, "q3": 0.75}, partitions=13).collect()}
    for key, vals in groups.items():
        s = sorted(float(v) for v in vals)
        n = len(s)
        assert got[key] == (n, s[int((n - 1) * 0.25 + 0.5)], s[int((n - 1) * 0.75 + 0.5)])


def test_approximate_fences_within_rank_error(spark):
    rnd = random.Random(3)
    groups = {("a", "big"): [rnd.gauss(0, 1) for _ in range(12000)], ("a", "small"): [1, 2, 3, 4]}
    g = _grain(spark, groups)
    res = {r.store_id: r for r in approx_store_sales_fences(g).collect()}
    assert (res["small"].q1, res["small"].q3) == (2.0, 3.0)
    s = sorted(groups[("a", "big")])
    n = len(s)
    for q, v in ((0.25, res["big"].q1), (0.75, res["big"].q3)):
        exact = int((n - 1) * q + 0.5)
        assert abs(s.index(v) - exact) <= 0.01 * n
    assert res["big"].n_values == n
