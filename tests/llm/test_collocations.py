import re
from collections import Counter

import numpy as np
import pytest

from retailcast.llm.collocations import PhraseTrie, find_collocations


def _by_hand(docs, least, top):
    counts, totals = {}, Counter()
    for lang, text in docs:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[i:i + size])] += 1
    rows = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in found.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("options", [{}, {"most_phrases": 500, "burst_phrases": 40, "prefix_words": 300}])
def test_phrases_equal_counts_by_hand(spark, options):
    rng = np.random.default_rng(5)
    # A few frequent words and many rare ones, with marks between some of them.
    words = lambda n: "".join(f"W{int(x)}{rng.choice([' ', ' ', ' ', '  ', ', ', chr(10), chr(9)])}" for x in rng.zipf(1.5, n) % 60)
    docs = [(lang, words(150)) for lang in ["en", "de", None, "und"] for _ in range(12)]
    docs += [("en", None), ("en", ""), ("en", " . "), (None, "é New York city"), ("en", "new york city! " * 30), ("en", "new york city! " * 30), ("fr", "one")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int").repartition(4)
    got = find_collocations(table, least=3, top=50, **options).collect()
    assert sorted(tuple(r) for r in got) == _by_hand(docs, 3, 50)


def test_no_rows_without_phrases(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert find_collocations(spark.createDataFrame([("en", "word"), ("en", None)], "lang string, text string")).collect() == []


def test_trie_counts_through_bursts_and_spills():
    rng = np.random.default_rng(2)
    trie, kept, spilled = PhraseTrie(burst=50), Counter(), Counter()
    for _ in range(20):
        one, two, three = rng.zipf(1.3, (3, 300)) % 1000
        phrases = one << 42 | two << 21 | three
        trie.add(phrases)
        kept.update(phrases.tolist())
        spilled.update(dict(zip(*(x.tolist() for x in trie.spill(400)))))
        assert len(trie) <= 400 and max(map(len, trie.containers)) <= 350
    spilled.update(dict(zip(*(x.tolist() for x in trie.spill(0)))))
    assert spilled == kept and len(trie.containers) > 1 and trie.starts == sorted(trie.starts)
