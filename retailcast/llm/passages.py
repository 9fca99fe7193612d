"""Passages that repeat across documents, wherever they stand in a text.

A paragraph is any run of 50 words.  Its signature is the MinHash of its
six-word runs under each of two hash functions, and each is a band of its
own.  Two paragraphs of which one word differs agree on a run with
probability 0.76, so a band misses them in 24 and both in 6 of 100 cases;
equal ones always meet.  Neighbouring paragraphs mostly share their
MinHashes, so a text has about 90 keys per 1,000 words.

Where keys meet, the Jaccard similarity of the five-word shingles of the
paragraphs around them decides.  Linked places form components, and one place
of each stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailcast.llm.clusters import confirmed_links, connected_components
from retailcast.llm.shingles import shingle_hashes
from retailcast.llm.staging import in_small_batches, staged
from retailcast.llm.words import WHITE_SPACE, ByteHashes, find_words, in_parts, mix

PARAGRAPH, WIDTH, RUN = 50, 5, 6
SHINGLES, RUNS = PARAGRAPH - WIDTH + 1, PARAGRAPH - RUN + 1
BEFORE = PARAGRAPH - RUN  # words of the first paragraph that holds a run, before the run
AROUND = RUNS + SHINGLES - 1  # shingles of all paragraphs that hold a run
SALTS = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344))  # one for each hash function
BLOCK_NODES = 4096  # contexts compared in one task, 180 bytes each
LEAST = -(-SHINGLES * 2 * 80 // 180)  # common shingles at a similarity of 0.8
PIECE = 4  # shingles in a row, 64 bits, that contexts compared first have in common
SMALL_GROUP = 32


def _running(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``size`` values, in a logarithmic number of passes."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def paragraph_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, key, shingles) of every run of words that is a MinHash of a paragraph.

    ``word`` counts from the start of the batch.  The last array holds the
    shingles that start at each word, 0 where one would leave its text.
    """
    words = find_words(texts, WHITE_SPACE)
    none = np.zeros(0, np.int64)
    if len(words.hash) < PARAGRAPH:
        return none, none, none, np.zeros(0, np.uint16)
    text, runs = words.text, shingle_hashes(words.hash, RUN)
    whole = text[:1 - PARAGRAPH] == text[PARAGRAPH - 1:]  # a paragraph lies in one text
    edge = np.zeros(RUNS - 1, np.uint64)
    chosen = np.zeros(len(runs), bool)
    for salt in SALTS:
        rank = mix(runs + salt) | np.uint64(1)
        lowest = np.where(whole, _running(rank, RUNS, np.minimum), np.uint64(0))
        chosen |= _running(np.concatenate([edge, lowest, edge]), RUNS, np.maximum) == rank
    at = np.flatnonzero(chosen)
    shingles = (shingle_hashes(words.hash, WIDTH) >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    shingles[text[:1 - WIDTH] != text[WIDTH - 1:]] = 0
    return text[at], at, runs[at].view(np.int64), shingles


def _contexts(owner: np.ndarray, at: np.ndarray, shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The shingles of all paragraphs around each run, 0 beyond its text."""
    place = at[:, None] - BEFORE + np.arange(AROUND)
    known = (place >= first[owner][:, None]) & (place < np.minimum(first[owner + 1], len(shingles))[:, None])
    return np.where(known, shingles[np.where(known, place, 0)], np.uint16(0))


def _common(ones: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each shingle of a row stands in the row's partner in ``ones`` (-1: nowhere), and the common ones by paragraph.

    Paragraphs are compared at the same distance from the key.  A shingle
    that repeats within a paragraph counts each time.
    """
    place, pair = np.arange(AROUND), np.arange(len(rows))[:, None] << 32
    known = np.sort((pair | ones.astype(np.int64) << 16 | place).ravel())
    wanted = pair | rows.astype(np.int64) << 16
    found = known[np.minimum(np.searchsorted(known, wanted.ravel()), len(known) - 1)].reshape(rows.shape)
    there = np.where((found >> 16 == wanted >> 16) & (rows > 0), found & 0xFFFF, -1)
    there = np.where((rows == ones) & (rows > 0), place, there)
    row, here = np.nonzero(there >= 0)
    other = there[row, here]
    opens = np.maximum(np.maximum(here, other) - SHINGLES + 1, 0)
    closes = np.minimum(np.minimum(here, other) + 1, RUNS)
    near = opens < closes
    cells = len(rows) * (RUNS + 1)
    change = np.bincount((row * (RUNS + 1) + opens)[near], minlength=cells) - np.bincount((row * (RUNS + 1) + closes)[near], minlength=cells)
    return there, np.cumsum(change.reshape(len(rows), RUNS + 1), axis=1)[:, :-1]


def _near_key(ones: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether a paragraph of each row has enough shingles at the same places as its partner; cheap, but blind to shifted words."""
    same = np.zeros((len(rows), AROUND + 1), np.uint8)
    np.cumsum((ones == rows) & (rows > 0), axis=1, dtype=np.uint8, out=same[:, 1:])
    return (same[:, SHINGLES:] - same[:, :-SHINGLES]).max(axis=1) >= LEAST


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the sets of each a and b are joined; a set is named by its first item."""
    while len(a):
        one, other = label[a], label[b]
        apart = one != other
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        least = np.arange(len(label))
        np.minimum.at(least, np.maximum(one, other), np.minimum(one, other))
        label = least[label]
    return label


def _components(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first context of each context's component; groups begin at ``starts``.

    Contexts with a few equal shingles in a row at the same distance from the
    key are compared first, which joins most of them.  Then every two contexts
    of a group that are still apart are compared in full.
    """
    # One bit for each shingle's hash rules out most unlike pairs; repeats and collisions lower what is asked.
    bits = np.zeros((len(rows), 1024), bool)
    bits[np.arange(len(rows))[:, None], rows >> 6] = rows > 0
    sketch = np.packbits(bits, axis=1).view(np.uint64)
    asked = LEAST - (np.count_nonzero(rows, axis=1) - np.count_nonzero(bits, axis=1))
    sizes = np.diff(np.append(starts, len(rows)))
    begin, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return _common(rows[np.minimum(a, b)], rows[np.maximum(a, b)])[1].max(axis=1) >= LEAST

    label = np.arange(len(rows))
    for at in range(BEFORE - 22, BEFORE + 22, PIECE):
        piece = np.ascontiguousarray(rows[:, at:at + PIECE]).view(np.uint64)[:, 0]
        first, which = np.unique(mix(piece + mix(begin.astype(np.uint64))), return_index=True, return_inverse=True)[1:]
        node = np.flatnonzero(label != label[first[which]])
        centre = first[which[node]]
        near = (begin[centre] == begin[node]) & _near_key(rows[centre], rows[node])
        label = _merged(label, centre[near], node[near])

    # Small groups together: in round k every context is compared with the k-th of its group.
    later, k = np.flatnonzero(size <= SMALL_GROUP), 0
    while len(later := later[begin[later] + k < later]):
        centre = begin[later] + k
        maybe = label[later] != label[centre]
        node, centre = later[maybe], centre[maybe]
        maybe = np.bitwise_count(sketch[node] & sketch[centre]).sum(axis=1) >= asked[node]
        node, centre = node[maybe], centre[maybe]
        if len(node):
            hit = linked(centre, node)
            label = _merged(label, centre[hit], node[hit])
        k += 1

    # Large ones: of two contexts that stay apart, one is outside the largest component.  The likeliest partners come first.
    for start, count in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        group = slice(start, start + count)
        own = label[group] - start
        largest = np.flatnonzero(own == np.bincount(own).argmax())[0]
        waiting = np.ones(count, bool)
        for i in np.flatnonzero(own != own[largest]):
            if own[i] == own[largest]:
                continue
            waiting[i] = False
            others = np.flatnonzero((own != own[i]) & waiting)
            shared = np.bitwise_count(sketch[group][others] & sketch[start + i]).sum(axis=1)
            maybe = shared >= asked[start + np.maximum(others, i)]
            others = others[maybe][np.argsort(-shared[maybe].astype(np.int64), kind="stable")]
            while len(others):
                some, others = others[:SMALL_GROUP], others[SMALL_GROUP:]
                hit = some[linked(np.full(len(some), start + i), start + some)]
                if len(hit):
                    own = _merged(own, np.full(len(hit), i), hit)
                    others = others[own[others] != own[i]]
        label[group] = own + start
    return label


def paragraph_links(payloads: list[bytes], starts: list[int]) -> list[tuple[int, int, int, int]]:
    """(i, first of its component, first and last common shingle) of each linked context.

    Contexts of a group are linked if they hold paragraphs with a Jaccard similarity of 0.8.
    """
    rows = np.frombuffer(b"".join(payloads), np.uint16).reshape(len(payloads), AROUND)
    root = _components(rows, np.array(starts))
    members = np.flatnonzero(root != np.arange(len(rows)))
    if not len(members):
        return []
    root = root[members]
    there, counts = _common(rows[root], rows[members])
    # Links over a third context may share less with the root: then the best paragraph counts.
    enough = counts >= np.minimum(counts.max(axis=1), LEAST)[:, None]
    low, high = enough.argmax(axis=1), RUNS - 1 - enough[:, ::-1].argmax(axis=1) + SHINGLES - 1
    # Two neighbours in a row are no accident of their short hashes; the key's own are always common.
    inside = np.zeros(there.shape, bool)
    pair = (there[:, :-1] >= 0) & (there[:, 1:] == there[:, :-1] + 1)
    inside[:, :-1] |= pair
    inside[:, 1:] |= pair
    place = np.arange(AROUND)
    inside &= (place >= low[:, None]) & (place <= high[:, None])
    inside[:, BEFORE:BEFORE + 2] = True
    first, last = inside.argmax(axis=1), AROUND - 1 - inside[:, ::-1].argmax(axis=1)
    own_first, own_last = np.full(len(rows), BEFORE), np.full(len(rows), BEFORE)
    np.minimum.at(own_first, root, np.where(inside & (there >= 0), there, BEFORE).min(axis=1))
    np.maximum.at(own_last, root, np.where(inside, there, BEFORE).max(axis=1))
    roots = np.unique(root)
    columns = [members, roots], [root, roots], [first, own_first[roots]], [last, own_last[roots]]
    return list(zip(*(np.concatenate(c).tolist() for c in columns)))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each text."""
    for part in in_parts(batches, "text"):
        owner, _, key, _ = paragraph_keys(part.column("text"))
        once = np.unique(mix(key.view(np.uint64) + owner.astype(np.uint64)), return_index=True)[1]
        once.sort()
        yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(owner[once])), pa.array(key[once])], ["row", "group"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of a text whose keys are wanted, with their contexts."""
    for part in in_parts(batches, "text"):
        owner, at, key, shingles = paragraph_keys(part.column("text"))
        first = find_words(part.column("text"), WHITE_SPACE).first
        wanted = part.column("groups")
        groups, lists = wanted.flatten().to_numpy(), np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
        hit = np.isin(mix(key.view(np.uint64) + owner.astype(np.uint64)), mix(groups.view(np.uint64) + lists.astype(np.uint64)))
        owner, at, key = owner[hit], at[hit], key[hit]
        context = _contexts(owner, at, shingles, first)
        ends = np.arange(len(key) + 1) * AROUND
        node = mix(ByteHashes(context.ravel()).of(ends[:-1], ends[1:]) + key.view(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [part.column("key").take(pa.array(owner)), part.column("row").take(pa.array(owner)),
             pa.array((at - BEFORE - first[owner]).astype(np.int32)), pa.array((first[owner + 1] - first[owner]).astype(np.int32)),
             pa.array(key), pa.array(node.view(np.int64)), pa.array([c.tobytes() for c in context], pa.binary())],
            ["key", "row", "at", "words", "group", "node", "payload"])


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per stretch of a document that also stands in another one.

    Every run of 50 words (split at white space, A-Z in lower case) that two
    documents share is found, and more than nine in ten of those whose
    shingles have a similarity of 0.8.  ``start_word`` and ``end_word`` bound
    what the stretch has in common with the document that keeps it.
    ``class_id`` names the set of documents that share the stretch, and
    ``kept`` marks the one with the smallest key.  Stretches shared with
    different documents are rows of their own and may overlap, so what only
    some of them hold keeps a copy.  Shorter, null and empty texts give no
    rows, and equal rows count as one.
    """
    rows = in_small_batches(docs).select(
        docs[key].alias("key"), F.xxhash64(docs[key], docs[text].cast("string")).alias("row"), docs[text].cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    keys = staged(rows.select("row", "text").mapInArrow(_keys, "row long, group long"))
    shared = keys.groupBy("group").count().where("count > 1").select("group")
    wanted = staged(keys.join(shared, "group").groupBy("row").agg(F.collect_set("group").alias("groups")))
    places = staged(rows.join(wanted, "row").select("key", "row", "text", "groups").mapInArrow(
        _places, f"key {kind}, row long, at int, words int, group long, node long, payload binary"))

    # A block's contexts come in the order of their keys, so each is measured against the one that stays.
    members = staged(places.groupBy("group", "node").agg(F.first("payload").alias("payload"), F.min("key").alias("key")))
    links = staged(confirmed_links(members, paragraph_links, BLOCK_NODES, F.asc_nulls_last("key"), ("first", "last"), together=True))
    common = links.groupBy(F.col("a").alias("node")).agg(F.max("first").alias("first"), F.min("last").alias("last"))
    classes = staged(connected_components(links.select("a", "b")).join(common, "node"))
    start = F.greatest(F.lit(0), F.col("at") + F.coalesce("first", F.lit(0)))
    end = F.least(F.col("words"), F.col("at") + F.coalesce("last", F.lit(AROUND - 1)) + WIDTH)
    placed = places.drop("payload", "group").join(classes, "node", "left").select(
        F.coalesce("component", "node").alias("class_id"), "row", "key", start.cast("int").alias("start"), end.cast("int").alias("end"))
    held = placed.select("class_id", "row", "key").distinct()
    across = staged(held.groupBy("class_id").agg(
        F.min("row").alias("low"), F.max("row").alias("high"), F.min("key").alias("first"), F.expr("bit_xor(xxhash64(row))").alias("holders"),
    ).where("low < high").select("class_id", "first", "holders"))
    marked = placed.where("start < end").join(across, "class_id").select("key", "row", "start", "end", "holders", "first").distinct()

    # Join touching places that the same documents hold; a document's places are few enough for one task.
    order = Window.partitionBy("row", "holders").orderBy("start", "end")
    gap = F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = marked.withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("stretch", F.sum("gap").over(order))
    return stretches.groupBy("row", "holders", "stretch").agg(
        F.min("key").alias(key), F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("first").alias("first"),
    ).select(key, "start_word", "end_word", F.col("holders").alias("class_id"), F.col(key).eqNullSafe(F.col("first")).alias("kept"))
