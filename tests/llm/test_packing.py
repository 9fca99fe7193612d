import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retailcast.llm.packing import Packer, pack_documents
from retailcast.llm.tokens import ByteLevelEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.json")
ENCODER, TOKENIZER = ByteLevelEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
CHARS = [*"aB é1,'s\n\t\r\x0b\x1c\x85\xa0 　 à😀-<|>", "<|endoftext|>"]


def _ids(text):
    return TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(CHARS)).map("".join), max_size=4))
def test_ids_equal_the_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    assert [list(ids[a:b]) for a, b in zip(offsets, offsets[1:])] == [_ids(t) for t in texts]


def test_a_piece_goes_where_the_sum_of_squares_stays_smallest():
    rng = np.random.default_rng(1)
    packer = Packer(12)
    for n in rng.integers(1, 12, 400):
        def after(level):
            counts = packer.counts.copy()
            counts[level] -= level > 0
            counts[level + n] += level + n < 12
            return (counts[1:12] ** 2).sum()
        levels = [0, *(i for i in range(1, 13 - n) if packer.counts[i])]
        assert after(packer.level_for(n)) == min(map(after, levels))
        packer.add(0, np.zeros(n, np.uint32))


def test_every_id_is_in_one_place_and_sequences_are_full(spark):
    texts = {i: "the cat sat. " * (i * 7 % 90) for i in range(200)} | {500: None, 501: "", 502: "long words here " * 3000}
    docs = spark.createDataFrame([(i, t, b"") for i, t in texts.items()] + [(3, texts[3], b"")], "doc_id long, text string, ids binary").coalesce(2)
    rows = pack_documents(docs, VOCABULARY, 256).collect()
    sequences, pieces = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, list(np.frombuffer(r.ids, "<u4")), r.doc_tokens))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(r.length for r in rows)
    assert len(sequences) <= total / 256 + 2
    for i, t in texts.items():
        want = _ids(t or "") + [1]
        got = [x for _, ids, n in sorted(pieces[i]) for x in ids]
        assert all(n == len(want) for *_, n in pieces[i])
        assert got == want if i != 3 else sorted(got) == sorted(want * 2)
