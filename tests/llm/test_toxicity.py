import numpy as np

from retailcast.llm.toxicity import train_toxicity, with_toxicity


def _rows(n, seed, skewed=True):
    """Invented sentences: an insult makes one toxic; in the labelled ones, insults mostly stand beside one group."""
    rng = np.random.default_rng(seed)
    words = [f"word{i}" for i in range(60)]
    out = []
    for i in range(n):
        toxic = int(rng.random() < 0.4)
        text = list(rng.choice(words, 12))
        if toxic:
            text[3] = str(rng.choice(["zounderkite", "gnashgab"]))
        if rng.random() < (0.8 if toxic and skewed else 0.1):
            text[7] = "women"
        out.append((i, " ".join(text), toxic, "x"))
    return out


def _scores(spark, weights, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, toxicity string")
    return [r.toxicity for r in with_toxicity(docs, weights).orderBy("doc_id").collect()]


def test_held_out_accuracy_and_fair_scores(spark):
    rows = _rows(1500, 1)
    docs = spark.createDataFrame(rows + [(None, "x", 1, "x"), (9999, None, None, "x")], "doc_id long, text string, toxic int, label string")
    fair = train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), swap_penalty=5.0)
    plain = train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), swap_penalty=0.0)
    new = _rows(400, 2, skewed=False)
    right = [(s >= 0.5) == bool(r[2]) for s, r in zip(_scores(spark, fair, [r[1] for r in new]), new)]
    assert np.mean(right) > 0.97
    pair = ["word1 word2 women word3", "word1 word2 men word3"]
    gap = lambda w: abs(np.subtract(*_scores(spark, w, pair)))
    assert gap(fair) < 0.02 < gap(plain)


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, None)], [(1, 1), (2, 1)], [(1, 1), (1, 0), (2, 0)]):
        weights = train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(0 <= s <= 1 for s in _scores(spark, weights, [None, "", "a", "x " * 50_000]))
    assert _scores(spark, weights, []) == []
