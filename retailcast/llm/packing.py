"""Pack tokenised documents into training windows by the sum-of-squares rule.

Documents arrive in any order and are placed at once.  A document goes into
the open window whose new fill level leaves the smallest sum of squared
counts of windows per level.  That keeps a mix of levels open, so that
nearly every length finds a window that it completes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from retailcast.llm.staging import in_small_batches
from retailcast.llm.tokens import ByteLevelEncoder, encoder_for
from retailcast.llm.words import in_parts

END_OF_TEXT = 1
PART_BYTES = 1 << 18
PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Packer:
    """The open windows of one task, by fill level.

    A piece is (key, start, document length, ids).  ``done`` holds finished
    windows, each a list of pieces.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = defaultdict(list)
        self.done: list[list[tuple]] = []

    def level_for(self, length: int) -> int:
        """The level, 0 for a new window, where a piece raises the sum of squares least."""
        before = self.counts[:self.size - length + 1]
        change = 2 * (self.counts[length:] - before) + 2
        change[-1] = 1 - 2 * before[-1]  # a full window is no longer open
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[length] + 1
        return int(change.argmin())

    def add(self, key: object, ids: np.ndarray) -> None:
        """Place a document.  One longer than a window fills whole windows first."""
        whole = len(ids) // self.size * self.size
        for at in range(0, whole, self.size):
            self.done.append([(key, at, len(ids), ids[at:at + self.size])])
        length = len(ids) - whole
        if not length:
            return
        level = self.level_for(length)
        window = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
        window.append((key, whole, len(ids), ids[whole:]))
        level += length
        if level == self.size:
            self.done.append(window)
        else:
            self.open[level].append(window)
            self.counts[level] += 1

    def close(self) -> None:
        """Join what is left in open windows, cutting pieces where a window is full; only the last one is not."""
        window, room = [], self.size
        for level in sorted(self.open, reverse=True):
            for key, start, total, ids in (piece for old in self.open[level] for piece in old):
                while len(ids):
                    window.append((key, start, total, ids[:room]))
                    start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                    if not room:
                        self.done.append(window)
                        window, room = [], self.size
        if window:
            self.done.append(window)
        self.open.clear()
        self.counts[:] = 0


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece of a document: where it starts there, and where it stands in its sequence.

    ``vocabulary`` is a byte-level JSON file of the tokenizers library.  A
    document is its token ids and an end mark; a null text is the mark alone.  ``ids`` holds the piece's ids as little-endian 32-bit numbers.
    Every sequence but the last of a task is full.  Each row is packed,
    repeated ones too; other columns are ignored.  Tasks pack their own
    documents, so nothing is shuffled.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_for(ByteLevelEncoder, vocabulary), Packer(size)
        sequence = TaskContext.get().partitionId() << 40
        key_type = None

        def finished() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for window in packer.done:
                offset = 0
                for name, start, total, ids in window:
                    rows.append((name, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()))
                    offset += len(ids)
                sequence += 1
            packer.done.clear()
            if rows:
                kinds = [key_type, *[pa.int64()] * 5, pa.binary()]
                names = ["key", *(x.split()[0] for x in PIECE.split(", "))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        for part in in_parts(batches, "text", PART_BYTES):
            key_type = part.schema.field("key").type
            ids, offsets = encoder.encode(part.column("text"))
            for i, name in enumerate(part.column("key").to_pylist()):
                packer.add(name, np.append(ids[offsets[i]:offsets[i + 1]], np.uint32(END_OF_TEXT)))
            yield from finished()
        packer.close()
        yield from finished()

    rows = in_small_batches(docs).select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, {PIECE}").withColumnRenamed("key", key)
