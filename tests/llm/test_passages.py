import numpy as np

from retailcast.llm import passages
from retailcast.llm.passages import repeated_passages

RNG = np.random.default_rng(11)


def _words(n):
    """Invented words."""
    return [f"w{x}" for x in RNG.integers(0, 10**9, n)]


def test_every_shared_run_of_fifty_words_is_found(spark):
    docs, planted, clean = {}, {}, set()
    for i in range(60):
        passage = _words(int(RNG.integers(50, 90)))
        for j in (2 * i, 2 * i + 1):
            before, after = _words(int(RNG.integers(0, 70))), _words(int(RNG.integers(0, 70)))
            docs[j] = " ".join(before + passage + after)
            planted[j] = (len(before), len(before) + len(passage))
    short = _words(35)
    for j in range(200, 230):  # a shared run of 35 words is no passage
        docs[j] = " ".join(_words(60) + short + _words(60))
        clean.add(j)
    docs |= {300: None, 301: "", 302: "a b"}
    rows = [(i, t, 1) for i, t in docs.items()] + [(0, docs[0], 1), (201, docs[201], 1), (None, None, 1)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, groups int").repartition(4)).collect()
    assert {r.doc_id for r in got} == set(planted)
    assert sorted((r.doc_id, r.start_word, r.end_word) for r in got) == sorted((i, *ends) for i, ends in planted.items())
    assert all(r.kept == (r.doc_id % 2 == 0) for r in got)
    classes = {}
    for r in got:
        classes.setdefault(r.doc_id // 2, set()).add(r.class_id)
    assert len(set.union(*classes.values())) >= len(classes)


def _best_similarity(a, b):
    """The highest Jaccard similarity of a run of 50 words of ``a`` and one of ``b``, by comparing all of them."""
    sets = [[{tuple(w[i + k:i + k + 5]) for k in range(46)} for i in range(len(w) - 49)] for w in (a, b)]
    return max(len(x & y) / len(x | y) for x in sets[0] for y in sets[1])


def test_edited_passages_are_found_and_looser_ones_are_not(spark):
    docs, similar, loose = {}, [], []
    for i in range(0, 900, 2):
        passage = _words(int(RNG.integers(50, 66)))
        edited = list(passage)
        for _ in range(1 + i // 2 % 3):
            at = int(RNG.integers(1, len(edited) - 1))
            edited[at:at + int(RNG.integers(0, 2))] = _words(1)
        docs[i], docs[i + 1] = _words(7) + passage + _words(7), _words(12) + edited + _words(3)
        (similar if _best_similarity(docs[i], docs[i + 1]) >= 0.8 else loose).append(i)
    rows = [(i, " ".join(w)) for i, w in docs.items()]
    found = {r.doc_id for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(similar) > 150 and len(loose) > 50
    recall = sum({i, i + 1} <= found for i in similar) / len(similar)
    assert recall >= 0.9, recall
    assert not found & {j for i in loose for j in (i, i + 1)}


def test_a_very_long_text(spark):
    long = _words(60_000)
    docs = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(_words(5) + long[40_000:40_080]))], "doc_id long, text string")
    got = {(r.doc_id, r.start_word, r.end_word, r.kept) for r in repeated_passages(docs).collect()}
    assert got == {(1, 40_000, 40_080, True), (2, 5, 85, False)}


def test_a_changed_word_and_whole_copies(spark):
    passage = _words(100)
    changed = passage[:60] + ["other"] + passage[61:]
    rows = [(1, " ".join(_words(9) + passage)), (2, " ".join(changed + _words(9))), (3, " ".join(passage)), (4, " ".join(passage))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == {1, 2, 3, 4}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_every_word_of_long_copies_stays_somewhere(spark):
    docs = {}
    for i in range(0, 200, 10):
        passage = _words(70)
        long = _words(110) + passage + _words(110)
        docs |= {i + 1: _words(40) + passage + _words(40), i + 2: long, i + 7: long + _words(5)}
    rows = repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")).collect()
    left = {i: set(words) for i, words in docs.items()}
    for r in rows:
        if not r.kept:
            left[r.doc_id] -= set(docs[r.doc_id][r.start_word:r.end_word])
    assert set.union(*left.values()) == {w for words in docs.values() for w in words}
    assert all(any(r.doc_id == i and not r.kept for r in rows) for i in docs if i % 10 == 7)


def test_contexts_joined_by_a_late_one_are_not_all_compared_in_full(monkeypatch):
    """1,000 contexts made up of the same shingles: one large kind and 34 small ones, which resemble the last context only."""
    rng = np.random.default_rng(5)
    last = np.arange(1, passages.AROUND + 1, dtype=np.uint16) * 97
    rows = np.tile(last, (1000, 1))
    rows[:700] = np.concatenate([last[46:51], last[5:46], last[:5], last[51:]])
    for row, at in zip(rows[700:-1], rng.integers(5, 40, 299)):
        far = at + passages.SHINGLES  # no paragraph holds both places
        row[at:at + 5], row[far:far + 5] = last[far:far + 5], last[at:at + 5]
    compared, common = [], passages._common
    monkeypatch.setattr(passages, "_common", lambda ones, others: compared.append(len(others)) or common(ones, others))
    assert not passages._components(rows, np.array([0])).any()
    assert sum(compared) < 50_000
