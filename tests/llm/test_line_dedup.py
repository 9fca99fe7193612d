import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailcast.llm.line_dedup import LineTable, repeated_lines, within, without_repeated_lines
from tests.llm.test_near_dedup import _components


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


WORDS = st.lists(st.integers(1, 3), max_size=9)


@settings(max_examples=1500, deadline=None)
@given(WORDS, st.lists(WORDS, min_size=1, max_size=4), st.integers(1, 3))
def test_band_equals_the_full_table(a, others, edits):
    want = [_distance(a, b) <= edits for b in others]
    assert [within(a, b, edits) for b in others] == want
    table = LineTable([np.array(x, np.uint32) for x in [a, *others]])
    assert list(table.within(0, np.arange(1, len(others) + 1), edits)) == want


def _documents():
    """Invented lines; each of twenty stands in several documents with up to three random edits."""
    rng = np.random.default_rng(5)
    letters = list("abcdefgh éß")
    lines = ["".join(rng.choice(letters, rng.integers(18, 60))) for _ in range(20)]
    docs = {}
    for i in range(80):
        chosen = []
        for line in rng.choice(lines, 3):
            line = list(line)
            for _ in range(rng.integers(0, 4)):
                at = rng.integers(0, len(line))
                line[at:at + rng.integers(0, 2)] = list(rng.choice(letters, rng.integers(0, 2)))
            chosen.append("".join(line))
        chosen.append(f"{'notice ' * 2}{i % 7}")
        docs[i] = "\n".join([*chosen, "short", "".join(rng.choice(letters, 45))])
    return docs | {100: None, 101: "", 102: "\n\n", 103: "x" * 100_000, 104: "x" * 100_001}


@pytest.mark.parametrize("batch", [10_000, 7])
def test_classes_equal_a_comparison_of_all_pairs(spark, batch):
    docs = _documents()
    places = {(i, n): line for i, t in docs.items() for n, line in enumerate((t or "").split("\n")) if line}
    small = {k: v for k, v in places.items() if len(v) < 1000}
    linked = [(a, b) for a in small for b in small if a < b and (places[a] == places[b] or (
        min(len(places[a]), len(places[b])) >= 20 and abs(len(places[a]) - len(places[b])) < 3 and _distance(places[a], places[b]) <= 2))]
    label = _components(places, linked + [((103, 0), (104, 0))])
    groups = {}
    for place, name in label.items():
        groups.setdefault(name, set()).add(place)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        df = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, line string").repartition(3)
        got = repeated_lines(df).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    found = {}
    for r in got:
        found.setdefault(r.class_id, set()).add((r.doc_id, r.line))
        assert r.kept == ((r.doc_id, r.line) == min(groups[label[r.doc_id, r.line]]))
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_only_boilerplate_leaves_a_text(spark):
    notice = "All of this text is made up for a test of lines."
    own = [f"Line number {i} of its own, {'abcdefghij'[i] * 40} and so on." for i in range(4)]
    rows = [(1, f"{own[0]}\n{notice}"), (2, f"{notice}\n{own[1]}"), (3, f"{own[2]}\n\nshort\n{notice}x"), (4, own[0]), (5, None), (5, ""), (None, own[3])]
    docs = spark.createDataFrame([(*r, 7, 8) for r in rows], "doc_id long, text string, row int, lines int")
    out = without_repeated_lines(docs)
    assert out.columns == docs.columns
    want = [(1, rows[0][1]), (2, own[1]), (3, f"{own[2]}\n\nshort"), *rows[4:]]  # nothing is left of 4
    assert sorted(map(str, ((r.doc_id, r.text) for r in out.collect()))) == sorted(map(str, want))
    assert without_repeated_lines(docs.limit(0)).count() == 0
