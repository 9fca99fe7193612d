import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retailcast.llm.alignment import align_tokens, common_ends
from retailcast.llm.tokens import byte_alphabet

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def _tokens(text):
    """Ids and bytes of both tokenizers, straight from their libraries."""
    one, two = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    one.encode_special_tokens = True
    letters = byte_alphabet()
    a = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode())
         for i in two.encode(text)]
    whole = (" " + text).encode()
    return (a, b) if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole else ([], [])


def _by_hand(texts):
    """Rows of all texts, from one comparison of all ends of each."""
    found = []
    for text in texts:
        a, b = _tokens(text or "")
        ends_a, ends_b = ([sum(len(x) for _, x in t[:i + 1]) for i in range(len(t))] for t in (a, b))
        links = [(i, j) for i, x in enumerate(ends_a) for j, y in enumerate(ends_b) if x == y]
        groups, i, j = [], 0, 0
        for x, y in links:
            groups.append(",".join(str(t) for t, _ in a[i:x + 1]) + "|" + ",".join(str(t) for t, _ in b[j:y + 1]))
            i, j = x + 1, y + 1
        found.append((len(a), len(b), groups, [(a[x][0], b[y][0]) for x, y in links]))
    counts = Counter(p for *_, pairs in found for p in pairs)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    return [(n_a, n_b, len(groups), len(pairs), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
             sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs)) for n_a, n_b, groups, pairs in found]


def test_alignment_equals_a_comparison_of_all_ends(spark):
    texts = [
        None, "", " ", "a", "The cat sat on the unbelievable mat.", "The cat sat on the unbelievable mat.",
        "two  spaces, a\ttab \n and a line \n", "<s> is text </s>, so is <|endoftext|>!", "naïve café 😀 straße  x 　y \u0085 z",
        "▁ is no space", "x" * 3000, "日本語のテキスト", "\x00 0x41 <0x41>",
        "One long text of many ordinary and extraordinary words, numbers like 12345 and marks. " * 40,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    rows = sorted(align_tokens(docs, A, B).collect())
    assert [tuple(r)[1:] for r in rows] == _by_hand(texts)
    assert rows[4][1:] == rows[5][1:] and rows[9].n_a == 0 < rows[7].n_links


def test_an_empty_table_gives_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), A, B).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 30)), st.sets(st.integers(1, 30))), min_size=1, max_size=5))
def test_lockstep_walk_finds_every_common_end(lanes):
    a = np.concatenate([np.array(sorted(x | {31})) + 31 * i for i, (x, _) in enumerate(lanes)])
    b = np.concatenate([np.array(sorted(x | {31})) + 31 * i for i, (_, x) in enumerate(lanes)])
    i, j = common_ends(a, b, 31 * (np.arange(len(lanes)) + 1))
    both = np.intersect1d(a, b)
    assert (a[i] == both).all() and (b[j] == both).all()
