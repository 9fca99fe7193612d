import hashlib

from retailcast.llm.exact_dedup import exact_duplicates


def _check(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, keep string").repartition(5)
    got = exact_duplicates(docs, **options).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(-1 if i is None else i)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text_sha256) for r in got) == sorted(
        (i, hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_hash[r.text_sha256]
        assert r.group_size == len(ids) and (-1 if r.keep_id is None else r.keep_id) == max(ids)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_one_row_stays_for_each_text(spark):
    rows = [(i, f"text {i % 7}") for i in range(40)] + [(i, f"only {i}") for i in range(100, 160)]
    rows += [(200, None), (201, ""), (None, "text 1"), (None, None), (39, "text 4"), (7, "A" * 50_000), (8, "A" * 50_000)]
    _check(spark, rows)
    _check(spark, rows, bits=64)  # a filter that takes everything for repeated changes nothing


def test_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
