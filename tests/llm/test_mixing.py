from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailcast.llm.mixing import budgets, mix_sources, repeated


def _share(children, budget):
    """Water filling among siblings by repeated shares: {name: (weight, capacity)} -> {name: tokens}."""
    given, open_ = {}, dict(children)
    while open_:
        total = sum(w for w, _ in open_.values())
        full = {n: c for n, (w, c) in open_.items() if c <= budget * w / total + 1e-9}
        if not full:
            return given | {n: budget * w / total for n, (w, _) in open_.items()}
        given |= full
        budget -= sum(full.values())
        open_ = {n: x for n, x in open_.items() if n not in full}
    return given


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 5, ("b", "y"): 20, ("c", "x"): 400}
    weights = {"a": 1.0, "b": 2.0, "c": 1.0, "a/x": 3.0}
    df = spark.createDataFrame([(*k, n) for k, n in leaves.items()], "top string, low string, tokens long")
    got = {(r.top, r.low): r.budget for r in budgets(df, ["top", "low"], weights, 0.5, 2).collect()}
    tops = _share({t: (weights[t], 2.0 * sum(n for k, n in leaves.items() if k[0] == t)) for t in "abc"}, 0.5 * sum(leaves.values()))
    for t in "abc":
        for low, tokens in _share({k[1]: (weights.get("/".join(k), 1.0), 2.0 * n) for k, n in leaves.items() if k[0] == t}, tops[t]).items():
            assert got[t, low] == pytest.approx(tokens)


def _docs(spark):
    rows = [(i, "w " * (1 + i % 13), "en" if i % 3 else None, f"s{i % 4}", 9) for i in range(3000)]
    return spark.createDataFrame(rows + [(None, None, None, None, None), (1, "", "en", "s1", 1)], "doc_id long, text string, lang string, source string, copies int")


def test_leaves_meet_their_budgets_within_a_document(spark):
    docs = _docs(spark)
    mixed = mix_sources(docs, {"lang": docs.lang, "source": docs.source}, {"en": 1.0, "unknown": 3.0, "en/s2": 0.0}, share=0.8, epochs=3)
    assert mixed.count() == docs.count()
    words = F.when(F.length("text") > 0, F.size(F.split(F.trim("text"), " "))).otherwise(0)
    sums = mixed.groupBy("mix_lang", "mix_source").agg(F.sum(words).alias("tokens"), F.sum(words * F.col("copies")).alias("taken"))
    leaves = {(r.mix_lang, r.mix_source): r for r in sums.collect()}
    assert leaves["en", "s2"].taken == 0
    plan = budgets(sums, ["mix_lang", "mix_source"], {"en": 1.0, "unknown": 3.0, "en/s2": 0.0}, 0.8, 3).collect()
    for r in plan:
        assert -1 <= leaves[r.mix_lang, r.mix_source].taken - r.budget < 13
    again = mix_sources(docs.repartition(7), {"lang": docs.lang, "source": docs.source}, {"en": 1.0, "unknown": 3.0, "en/s2": 0.0}, share=0.8, epochs=3)
    count = lambda df: Counter((r.doc_id, r.copies) for r in df.collect())
    assert count(mixed) == count(again)
    out = repeated(mixed)
    assert out.columns == ["doc_id", "text", "lang", "source"]
    assert out.count() == mixed.agg(F.sum("copies")).first()[0]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert mix_sources(docs, {"lang": docs.lang}, {}).count() == 0
