"""Lines that repeat across a corpus, up to a few edits.

Of two lines within k edits, cut one into k + 1 segments: at least one
segment stands unchanged in the other, near its old place.  So every line
files its segments, and looks up its substrings where a segment of a line
as long or slightly shorter may stand.  Lines that meet are compared by a
bit-parallel edit distance inside a band of 2k + 1 diagonals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.clusters import confirmed_links, connected_components, spanning_links
from retailcast.llm.exact_dedup import bloom_filters, possibly_in, unpacked
from retailcast.llm.staging import in_small_batches, staged
from retailcast.llm.words import ByteHashes, in_parts, mix, text_bytes

EDITS = 2
MIN_CHARS = 20  # in shorter lines two edits are over a tenth of the text, so only exact repeats count


def within(a: Sequence[int], b: Sequence[int], edits: int = EDITS) -> bool:
    """Whether ``b`` is at most ``edits`` insertions, deletions or substitutions away from ``a``.

    State d holds a bit for each diagonal of the band that is reached with at most d edits.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    head, stop = 0, min(len(a), len(b))
    while head < stop and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < stop - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    band = (1 << 2 * edits + 1) - 1
    reached = [((1 << d + 1) - 1) << edits & band for d in range(edits + 1)]
    for j, char in enumerate(b, 1):
        match = 0
        for t in range(2 * edits + 1):
            i = j - edits + t
            if 1 <= i <= len(a) and a[i - 1] == char:
                match |= 1 << t
        new = [reached[0] & match]
        for d in range(1, edits + 1):
            new.append((reached[d] & match | reached[d - 1] | reached[d - 1] >> 1 | new[d - 1] << 1) & band)
        if not new[-1]:
            return False
        reached = new
    return bool(reached[-1] >> len(a) - len(b) + edits & 1)


class LineTable:
    """Lines as rows of two matrices, one flush left and one flush right, to compare one line with many."""

    def __init__(self, lines: list[np.ndarray]):
        self.lines = lines
        self.lengths = np.array([len(x) for x in lines])
        width = self.lengths.max()
        self.left = np.zeros((len(lines), width), np.uint32)
        self.right = np.zeros((len(lines), width), np.uint32)
        for i, line in enumerate(lines):
            self.left[i, :len(line)] = line
            self.right[i, width - len(line):] = line

    def within(self, i: int, others: np.ndarray, edits: int = EDITS) -> np.ndarray:
        """``within`` of line i and each of ``others``, all columns at once, until none can match."""
        band = np.uint32((1 << 2 * edits + 1) - 1)
        line, size = self.left[i], self.lengths[i]
        found = np.zeros(len(others), bool)
        alive = np.flatnonzero(np.abs(self.lengths[others] - size) <= edits)
        rows = others[alive]
        common = np.minimum(self.lengths[rows], size)
        # Skip what both begin and end with.
        same = np.cumprod(self.left[rows] == line, axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
        head = np.minimum(same, common)
        same = np.cumprod((self.right[rows] == self.right[i])[:, ::-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
        tail = np.minimum(same, common - head)
        own, other = size - head - tail, self.lengths[rows] - head - tail
        reached = [np.full(len(alive), ((1 << d + 1) - 1) << edits & int(band), np.uint32) for d in range(edits + 1)]
        j = 0
        while len(alive):
            ended = other == j
            last = (own - other + edits)[ended].astype(np.uint32)
            found[alive[ended]] = reached[-1][ended] >> last & 1 > 0
            going = ~ended & (reached[-1] > 0)
            alive, rows, head, own, other = (x[going] for x in (alive, rows, head, own, other))
            reached = [r[going] for r in reached]
            char = self.left[rows, head + j]
            match = np.zeros(len(alive), np.uint32)
            for t in range(2 * edits + 1):
                at = j - edits + t
                inside = (at >= 0) & (at < own)
                match |= (inside & (line[np.where(inside, head + at, 0)] == char)).astype(np.uint32) << np.uint32(t)
            new = [reached[0] & match]
            for d in range(1, edits + 1):
                new.append((reached[d] & match | reached[d - 1] | reached[d - 1] >> np.uint32(1) | new[d - 1] << np.uint32(1)) & band)
            reached = new
            j += 1
        return found


def edit_links(payloads: list[bytes]) -> list[tuple[int, int]]:
    """Link lines, given as UTF-8 bytes, that are within the allowed edits."""
    lines = [np.frombuffer(p.decode("utf-8", "replace").encode("utf-32-le"), np.uint32) for p in payloads]
    if len(lines) <= 4:
        plain = [x.tolist() for x in lines]
        return spanning_links(len(lines), lambda i, others: np.array([within(plain[i], plain[j]) for j in others]))
    return spanning_links(len(lines), LineTable(lines).within)


class Lines:
    """The lines of a batch of texts that have ``least`` characters, as ranges of one array of code points."""

    def __init__(self, texts: pa.Array, least: int = 1):
        data, offsets = text_bytes(texts)
        self.chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        offsets = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        breaks = np.flatnonzero(self.chars == 10)
        counts = np.diff(np.searchsorted(breaks, offsets)) + 1
        self.start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        self.end = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.number = np.arange(len(self.text)) - np.repeat(np.cumsum(counts) - counts, counts)
        long = self.end - self.start >= least
        self.start, self.end, self.text, self.number = (x[long] for x in (self.start, self.end, self.text, self.number))
        self.hashes = ByteHashes(self.chars)
        self.node = self.hashes.of(self.start, self.end).view(np.int64)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in in_parts(batches, "text"):
        lines = Lines(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [part.column("key").take(pa.array(lines.text)), part.column("row").take(pa.array(lines.text)),
             pa.array(lines.number.astype(np.int32)), pa.array(lines.node), pa.array((lines.end - lines.start).astype(np.int32))],
            ["key", "row", "line", "node", "chars"])


def _texts(wanted: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the lines that a filter of wanted nodes may hold."""
    known = unpacked(wanted.value)
    for part in in_parts(batches, "text"):
        lines = Lines(part.column("text"), MIN_CHARS)
        _, first = np.unique(lines.node, return_index=True)
        first = first[possibly_in(lines.node[first], known)]
        texts = [lines.chars[a:b].tobytes().decode("utf-32-le") for a, b in zip(lines.start[first], lines.end[first])]
        yield pa.RecordBatch.from_arrays([pa.array(lines.node[first]), pa.array(texts, pa.string())], ["node", "line"])


def _segment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each segment that a line files (place 0) and each substring that it looks up (place 1)."""
    parts = EDITS + 1
    for part in in_parts(batches, "text"):
        lines = Lines(part.column("text"), MIN_CHARS)
        _, first = np.unique(lines.node, return_index=True)
        start, length, node = lines.start[first], (lines.end - lines.start)[first], lines.node[first]
        keys, nodes, places = [], [], []
        for shorter in range(EDITS + 1):
            filed = length - shorter
            for i in range(parts):
                size = filed // parts + (i >= parts - filed % parts)
                begin = i * (filed // parts) + np.maximum(0, i - (parts - filed % parts))
                for shift in range(max(-i, shorter - (EDITS - i)), min(i, shorter + EDITS - i) + 1):
                    at = begin + shift
                    fits = (filed >= MIN_CHARS) & (at >= 0) & (at + size <= length)
                    content = lines.hashes.of((start + at)[fits], (start + at + size)[fits])
                    keys.append(mix(content + (filed[fits] * parts + i).astype(np.uint64)))
                    nodes.append(node[fits])
                    places.append(np.full(len(content), int(shorter > 0 or shift != 0), np.int8))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x)) for x in ([k.view(np.int64) for k in keys], places, nodes)], ["group", "place", "node"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (group, place, node), those of groups where a filed line meets another line."""
    group, head, told = None, None, True
    for batch in batches:
        groups, places, nodes = (c.to_numpy() for c in batch.columns)
        if not len(groups):
            continue
        opens = np.append(True, groups[1:] != groups[:-1])
        opens[0] = groups[0] != group
        heads = np.flatnonzero(opens)
        number = np.cumsum(opens)  # 0 for rows that go on with the last batch's group
        filed = np.append(head is not None, places[heads] == 0)
        first = np.append(0 if head is None else head, nodes[heads])
        meets = filed[number] & (nodes != first[number])
        meets[1:] &= (nodes[1:] != nodes[:-1]) | opens[1:]
        met = np.unique(number[meets])
        if told:
            met = met[met > 0]
        names = np.append(0 if group is None else group, groups[heads])
        out_groups, out_nodes = np.concatenate([names[met], groups[meets]]), np.concatenate([first[met], nodes[meets]])
        if len(heads):
            told = bool(len(met)) and met[-1] == len(heads)
            group, head = int(groups[-1]), int(first[-1]) if filed[-1] else None
        else:
            told = told or bool(len(met))
        yield pa.RecordBatch.from_arrays([pa.array(out_groups), pa.array(out_nodes)], ["group", "node"])


def _row(docs: DataFrame, text: str, key: str):
    return F.xxhash64(docs[key], docs[text].cast("string"))


def repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per line that occurs more than once, within two edits, in other documents or its own.

    ``line`` counts from 0, ``class_id`` names lines linked by edits,
    ``class_size`` counts their occurrences, and ``kept`` marks the first
    one: smallest key, then line.  ``row`` tells rows of one key apart.
    Lines end at a line feed.  Those of fewer than 20 characters repeat only
    if they are equal.  Empty lines, null and empty texts give no rows.
    Equal rows keep the same lines.
    """
    rows = in_small_batches(docs).select(docs[key].alias("key"), _row(docs, text, key).alias("row"), docs[text].cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    occurrences = staged(rows.mapInArrow(_occurrences, f"key {kind}, row long, line int, node long, chars int"))
    keys = rows.select("text").mapInArrow(_segment_keys, "group long, place byte, node long")
    sorted_keys = keys.repartition("group").sortWithinPartitions("group", "place", "node")
    meetings = staged(sorted_keys.mapInArrow(_meetings, "group long, node long"))
    wanted = docs.sparkSession.sparkContext.broadcast(bloom_filters(meetings, "node")[0])
    lines = rows.select("text").mapInArrow(partial(_texts, wanted), "node long, line string")
    lines = lines.groupBy("node").agg(F.first("line").alias("line"))
    members = meetings.distinct().join(lines, "node").select("group", "node", F.col("line").cast("binary").alias("payload"))
    classes = staged(connected_components(confirmed_links(staged(members), edit_links)))

    placed = occurrences.join(classes, "node", "left").withColumn("class_id", F.coalesce("component", "node"))
    first = F.min(F.struct("key", "row", "line")).alias("first")
    shared = staged(placed.groupBy("class_id").agg(F.count("*").alias("class_size"), first).where("class_size > 1"))
    found = placed.join(shared, "class_id")
    kept = F.struct("key", "row", "line").eqNullSafe(F.col("first"))
    return found.select(F.col("key").alias(key), "row", "line", "chars", "class_id", "class_size", kept.alias("kept"))


def without_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that stand earlier in the same or another document.

    The first occurrence of a line stays: smallest key, then line.  A
    document of which nothing but blank lines would be left goes as a whole.
    Null, empty and blank texts stay as they are.  All columns are kept.
    """
    again = staged(repeated_lines(docs, text, key).where("not kept").groupBy("row").agg(F.collect_set("line").alias("lines")))
    found = docs.join(again, _row(docs, text, key) == again["row"], "left")
    rest = F.array_join(F.filter(F.split(docs[text], "\n"), lambda line, i: ~F.array_contains(again["lines"], i)), "\n")
    rest = F.when(again["row"].isNull(), docs[text]).otherwise(rest)
    found = found.where(again["row"].isNull() | rest.rlike(r"\S") | ~docs[text].rlike(r"\S"))
    return found.select(*[rest.alias(c) if c == text else docs[c] for c in docs.columns])
