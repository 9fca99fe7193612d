import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailcast.llm import top_vectors as module


def _expected(rows, k):
    ints = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (q, a) in enumerate(ints):
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for n, (i, b) in enumerate(ints) if n != at)
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale,shard", [(1.0, 4096), (1.0, 40), (1e6, 40)])
def test_results_equal_a_full_search(spark, monkeypatch, scale, shard):
    monkeypatch.setattr(module, "SHARD", shard)
    monkeypatch.setattr(module, "QUERIES", shard // 4)
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x * scale)) for x in rng.normal(size=8) * [3, 1, 1, 1, .3, .1, .1, .1]]) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 340)] + [(400, None), (405, [1.0, None]), (410, [float("nan")]), (415, [float("inf")]), (420, []), (425, [1.0])]
    rows += [(5, rows[5][1]), (5, rows[5][1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int").repartition(3)
    got = module.top_vectors(df, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == _expected(rows, 5)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in module.top_vectors(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 128)]
    assert module.top_vectors(df.limit(0), F.lit(True)).count() == 0
