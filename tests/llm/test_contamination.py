import re

import numpy as np

from retailcast.llm.contamination import SPAN, find_contamination


def _words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def _by_hand(docs, items):
    """Hits of every document, from a comparison of all runs."""
    runs = {}
    for item, text in items:
        words = _words(text)
        size = min(SPAN, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            runs.setdefault(tuple(words[i:i + size]), set()).add(item)
    sizes = {len(r) for r in runs}
    found = []
    for key, text in docs:
        words, hit, names = _words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (run := tuple(words[i:i + size])) in runs:
                    hit.update(range(i, i + size))
                    names |= runs[run]
        found.append((key, len(words), len(hit), sorted(str(n) for n in names if n is not None)))
    return sorted(found, key=repr)


def _check(spark, docs, items):
    left = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, row int").repartition(3)
    right = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, run string")
    got = find_contamination(left, right)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _by_hand(docs, items)


def test_hits_equal_a_comparison_of_all_runs(spark):
    rng = np.random.default_rng(3)
    # Few distinct words, so that runs repeat and overlap by chance.
    text = lambda n, kinds: " ".join(f"w{x}" for x in rng.integers(0, kinds, n))
    items = [(i, text(int(rng.integers(8, 40)), 300)) for i in range(30)] + [(40, "a " * 25), (41, None), (42, " .,"), (None, "null id " * 6)]
    docs = [(i, text(200, 300)) for i in range(20)]
    for i in range(20, 50):  # a passage of an item inside other text, cut at any place
        words = items[i % 30][1].split()
        start = int(rng.integers(0, len(words)))
        docs.append((i, f"{text(30, 300)}, {' '.join(words[start:start + int(rng.integers(5, 30))]).upper()}! {text(9, 300)}"))
    docs += [(60, None), (61, ""), (62, "a A a. " * 700), (63, "null-id;" * 6), (64, items[3][1]), (64, items[3][1]), (None, items[4][1])]
    docs.append((65, text(3000, 300) + " " + items[5][1] + " " + text(50, 300)))
    _check(spark, docs, items)


def test_short_items_are_found_whole(spark):
    items = [(1, "Yes"), (2, "the red fox"), (3, "one two three four five six seven"), (4, "the red fox"), (5, "an item of ten words or more is cut in runs")]
    docs = [
        (1, "yes"), (2, "Yes, the red fox; the RED fox."), (3, "one two three four five six"), (4, "zero one two three four five six seven"),
        (5, "the red  fôx"), (6, "here an item of ten words or more is cut"), (7, "eyes"), (8, "the red"),
    ]
    _check(spark, docs, items)


def test_empty_tables(spark):
    docs, items = [(1, "some words")], [(1, "other words")]
    _check(spark, [], items)
    _check(spark, docs, [])
