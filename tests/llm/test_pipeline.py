from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_run_on_small_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, odd_dir)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(out.columns)
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()


def test_mostly_repeated_documents_lose_their_repeated_lines(spark):
    """Invented lines; document 2 is mostly lines of 1, 3 repeats its own, and 4 is a copy of 1."""
    line = [" ".join(f"{name}{i}" for i in range(12)) for name in ("red", "green", "blue", "grey", "pink")]
    texts = {1: line[:3], 2: [*line[:2], line[3]], 3: [line[4]] * 4, 4: line[:3]}
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {1: line[:3], 2: [line[3]], 3: [line[4]]}


def test_stages_keep_columns_of_any_name(spark, odd_dir):
    names = ["copies", "copy", "mix_key", "toxicity", "lines", "row", "component_id"]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.columns == docs.columns
        assert out.where(" or ".join(f"{c} <> concat('{c}', doc_id)" for c in names)).count() == 0, name
