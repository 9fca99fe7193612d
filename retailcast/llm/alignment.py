"""Align the tokens that two tokenizers cut the same texts into.

Both token sequences of a text cover the same bytes.  Where a token of
each ends at the same byte, the two are linked and the text can be cut;
between cuts lies a smallest group of tokens that covers the same bytes in
both.  All texts of a batch are walked in lockstep: one array holds a
pointer into each sequence for every text, and each step moves those that
are behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.staging import in_small_batches, staged
from retailcast.llm.tokens import ByteLevelEncoder, Encoder, SpacedPieceEncoder, encoder_for
from retailcast.llm.words import ByteHashes, in_parts, text_bytes

LANE_BYTES = 512
COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
ALIGNED = f"{COUNTS}, pairs array<long>, times array<int>"


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of A and of B that end at the same byte, in order.

    ``ends_a`` and ``ends_b`` are the byte ends of all tokens in a row.
    ``lanes`` holds the bytes, ascending and up to the last, at which both
    sequences end and where the walk is dealt to lanes of its own.
    """
    stop = np.searchsorted(ends_a, lanes, "right")
    i = np.append(0, stop[:-1])
    j = np.append(0, np.searchsorted(ends_b, lanes[:-1], "right"))
    found_a, found_b = [], []
    i, j, stop = (x[i < stop] for x in (i, j, stop))
    while len(i):
        a, b = ends_a[i], ends_b[j]
        met = a == b
        found_a.append(i[met])
        found_b.append(j[met])
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


class TokenBytes:
    """Lengths and bytes of a vocabulary's tokens."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self.length = np.array([len(x) for x in encoder.tokens])
        self.at = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(encoder.tokens), np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids, where each text's begin, and the byte at which each token ends."""
        ids, first = self.encoder.encode(texts)
        return ids, first, np.cumsum(self.length[ids])

    def spell(self, ids: np.ndarray, first: np.ndarray, ends: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, whether its tokens' bytes are the text."""
        length = self.length[ids]
        joined = self.data[np.repeat(self.at[ids] - (ends - length), length) + np.arange(len(length) and ends[-1])]
        at = np.append(0, ends)[first]
        return ByteHashes(joined).of(at[:-1], at[1:]) == ByteHashes(data).of(offsets[:-1], offsets[1:])


def _written(ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decimal ``ids``, each followed by its mark, as one row of characters, and the length of each."""
    digits = np.full((len(ids), 11), ord("0"), np.uint8)
    size = np.ones(len(ids), np.int64)
    rest = ids.astype(np.int64)
    for column in range(9, -1, -1):
        digits[:, column] += (rest % 10).astype(np.uint8)
        rest = rest // 10
        size[rest > 0] += 1
    digits[:, 10] = marks
    return digits[np.arange(11) >= 10 - size[:, None]], size + 1


def _digests(a: np.ndarray, b: np.ndarray, link_a: np.ndarray, link_b: np.ndarray, first: np.ndarray) -> list[str]:
    """A hash of each text's groups, written as ``a1,a2|b1;a3|b2,b3``.

    ``first`` counts the tokens of both kinds before each text.
    """
    next_a, next_b = np.append(0, link_a + 1), np.append(0, link_b + 1)  # first tokens of each group
    group_a, group_b = (np.repeat(np.arange(len(n) - 1), np.diff(n)) for n in (next_a, next_b))
    place_a, place_b = np.arange(len(a)) + next_b[group_a], np.arange(len(b)) + next_a[group_b + 1]
    ids, marks = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    marks[place_a[link_a]], marks[place_b[link_b]] = ord("|"), ord(";")
    chars, size = _written(ids, marks)
    text, ends = chars.tobytes(), np.append(0, np.cumsum(size))[first]
    return [hashlib.sha256(text[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(ends.tolist(), ends[1:].tolist())]


def _align(vocabulary_a: str, vocabulary_b: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    one = TokenBytes(encoder_for(ByteLevelEncoder, vocabulary_a, False))
    two = TokenBytes(encoder_for(SpacedPieceEncoder, vocabulary_b))
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    for part in in_parts(batches, "text"):
        texts = pc.fill_null(part.column("text").cast(pa.large_string()), "")
        texts = pc.if_else(pc.equal(texts, ""), empty, pc.binary_join_element_wise(empty, texts, space))
        while True:
            data, offsets = text_bytes(texts)
            (a, first_a, ends_a), (b, first_b, ends_b) = one.encode(texts), two.encode(texts)
            same = one.spell(a, first_a, ends_a, data, offsets) & two.spell(b, first_b, ends_b, data, offsets)
            if same.all():
                break
            texts = pc.if_else(pa.array(same), texts, empty)
        # Both tokenizers start anew at a space behind a visible character, and at each text.
        cuts = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)) + 1
        cuts = cuts[np.diff(cuts // LANE_BYTES, prepend=-1) > 0]
        link_a, link_b = common_ends(ends_a, ends_b, np.union1d(cuts, offsets[1:]))

        text = np.searchsorted(first_a, link_a, "right") - 1
        links = np.bincount(text, minlength=part.num_rows)
        # Distinct pairs of ids in each text, and how often they are linked.
        pair = a[link_a].astype(np.int64) << 32 | b[link_b].astype(np.int64)
        order = np.lexsort((pair, text))
        text, pair = text[order], pair[order]
        opens = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[:len(pair)])
        lists = pa.array(np.searchsorted(text[opens], np.arange(part.num_rows + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays([
            part.column("key"), *(pa.array(x) for x in (np.diff(first_a), np.diff(first_b), links, links)),
            pa.array(_digests(a, b, link_a, link_b, first_a + first_b), pa.string()),
            pa.ListArray.from_arrays(lists, pa.array(pair[opens])),
            pa.ListArray.from_arrays(lists, pa.array(np.diff(opens, append=len(pair)), pa.int32())),
        ], ["key", *(x.split()[0] for x in ALIGNED.split(", "))])


def _judge(counted: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text's pairs by what their counts over all texts say."""
    pairs, counts, best = counted.value
    for batch in batches:
        lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
        place = np.searchsorted(pairs, lists.flatten().to_numpy())
        first = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        sums = [np.append(0, np.cumsum(times * values[place]))[first] for values in (best, counts)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], *(pa.array(np.diff(x)) for x in sums)], [*batch.schema.names[:-2], "n_best", "count_sum"])


def align_tokens(docs: DataFrame, vocabulary_a: str, vocabulary_b: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document on how the tokens of two vocabularies match in it.

    ``vocabulary_a`` is a byte-level JSON file, ``vocabulary_b`` a
    sentencepiece model; both read the text behind one space.  Tokens that
    end at the same byte are linked.  ``n_links`` counts links, ``n_groups``
    the groups between cuts, ``groups_sha256`` hashes their ids.  A pair of
    ids counts as often as it is linked in all documents: ``count_sum`` adds
    that up over the document's links, and ``n_best`` counts the links whose
    pair is the most frequent one of its B id, ties included.

    Strings of special tokens are ordinary text.  A null or empty text, and
    one that a tokenizer does not give back byte by byte, has zeros and an
    empty hash.  Every row is aligned by itself, repeated ones too; other
    columns are ignored.

    Of two linked tokens one ends with the other, so a token has no more
    partners than bytes, besides longer ones that count it among theirs.
    The table of pairs is thus bounded by the bytes of both vocabularies,
    whatever the corpus, and is sent to all tasks.
    """
    rows = in_small_batches(docs).select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    aligned = staged(rows.mapInArrow(partial(_align, vocabulary_a, vocabulary_b), f"key {kind}, {ALIGNED}"))
    linked = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("x"))
    table = linked.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("n")).toArrow().sort_by("pair")
    pairs, counts = (table.column(x).to_numpy() for x in ("pair", "n"))
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, counts)
    counted = docs.sparkSession.sparkContext.broadcast((pairs, counts, (counts == highest[pairs & 0xFFFFFFFF]).astype(np.int64)))
    judged = aligned.mapInArrow(partial(_judge, counted), f"key {kind}, {COUNTS}, n_best long, count_sum long")
    return judged.withColumnRenamed("key", key)
