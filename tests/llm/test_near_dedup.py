import re

import numpy as np
import pytest

from retailcast.llm import clusters
from retailcast.llm.clusters import confirmed_links, connected_components
from retailcast.llm.near_dedup import near_duplicates, super_min_hash
from retailcast.llm.shingles import jaccard_links


def _components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 40)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _components({x for a, b in links if a != b for x in (a, b)}, links[:-1])
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    errors = []
    for n in (8, 60, 900):
        for _ in range(60):
            common, a, b = (rng.integers(0, 2**64, k, dtype=np.uint64) for k in (n, n // 4, n // 4))
            sets = [np.concatenate([common, a]), np.concatenate([common, b])]
            one, two = super_min_hash(np.concatenate(sets), np.array([0, len(sets[0]), len(sets[0]) + len(sets[1])]))
            errors.append((one == two).mean() - n / (n + 2 * (n // 4)))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05


def _documents():
    """Invented texts: a base with many edited copies, exact copies, short and empty ones."""
    rng = np.random.default_rng(3)
    words = [f"W{i}" for i in range(400)]
    base = list(rng.choice(words, 120))
    texts = [" ".join(base)] * 5
    for _ in range(60):
        copy = base.copy()
        for i in rng.integers(0, 120, rng.integers(1, 9)):
            copy[i] = str(rng.choice(words))
        texts.append("\t".join(copy))
    texts += [" ".join(rng.choice(words, 40)) for _ in range(30)]
    return texts + [None, "", " \n ", "one", "ONE ", "é one", "w " * 30_000, "one two", "one\x0btwo"]


@pytest.mark.parametrize("width,block", [(2, 512), (5, 10)])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, width, block):
    monkeypatch.setattr(clusters, "BLOCK_NODES", block)
    texts = dict(enumerate(_documents()))
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + width]) for j in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _components(sets, linked)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(3, texts[3], 1)], "doc_id long, text string, node int").repartition(4)
    got = near_duplicates(docs, width).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_pairs_are_found_among_documents_of_common_passages(spark):
    """Invented texts of passages from a common pool; every two neighbours are near copies."""
    rng = np.random.default_rng(8)
    texts = []
    for i in range(2000):
        words = [f"own{i}w{j}" for j in range(20)] + [f"p{p}w{j}" for p in np.sort(rng.choice(30, 20, replace=False)) for j in range(20)]
        texts += [" ".join(words + [f"end{i}{side}w{j}" for j in range(45)]) for side in "ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert sum(got[i] != i // 2 * 2 for i in got) == 0


def test_odd_keys_and_no_documents(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "x y"), (None, "z")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicates(docs, 2).collect())
    assert got == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "4"), ("None", "None")]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_blocks_find_links_across_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BLOCK_NODES", 4)
    rows = [(1, i, np.arange(i // 2 * 100, i // 2 * 100 + 10, dtype=np.uint64).tobytes()) for i in range(40)]
    links = confirmed_links(spark.createDataFrame(rows, "group long, node long, payload binary"), lambda p: jaccard_links(p, 80)).collect()
    assert {(min(r), max(r)) for r in links} == {(i, i + 1) for i in range(0, 40, 2)}
