"""Word boundaries and 64-bit word hashes of a whole Arrow text column at once.

A text column is one byte buffer.  Finding words and hashing them with
numpy over that buffer costs a few nanoseconds a byte, with no Python
object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 16
BATCH_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but digits and letters.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    x = 1
    for i in range(n):
        out[i] = x
        x = x * base & 0xFFFFFFFFFFFFFFFF
    return out


_LOW, _LOW_INVERSE = _powers(_BASE, BLOCK), _powers(_INVERSE, BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class ByteHashes:
    """Hashes of any substrings of a byte buffer, each found in constant time.

    Keeps prefix sums of byte x power of an odd base, modulo 2^64.  The
    difference of two sums, divided by the power at its start, depends on
    the substring alone.
    """

    def __init__(self, data: np.ndarray):
        blocks = -(-len(data) // BLOCK) or 1
        self.high = _powers(pow(_BASE, BLOCK, 1 << 64), blocks + 1)
        self.high_inverse = _powers(pow(_INVERSE, BLOCK, 1 << 64), blocks + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        for i in range(blocks):
            part = data[i * BLOCK:(i + 1) * BLOCK]
            terms = (part.astype(np.uint64) + np.uint64(1)) * _LOW[:len(part)] * self.high[i]
            self.sums[i * BLOCK + 1:i * BLOCK + len(part) + 1] = terms
        np.cumsum(self.sums, out=self.sums)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _LOW_INVERSE[start & (BLOCK - 1)] * self.high_inverse[start >> 16]
        return mix((self.sums[end] - self.sums[start]) * shift + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of a batch of texts: byte ranges, hashes, and where each text's words begin."""

    data: np.ndarray
    bytes: ByteHashes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # of each text, and the total at the end

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte array of all texts and the offsets of each; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8, offsets[-1] - offsets[0], offsets[0])
    return data, offsets - offsets[0]


def find_words(column: pa.Array, separators: np.ndarray) -> Words:
    """Lower-case A-Z and cut every text at runs of ``separators``, a table of 256 flags."""
    raw, offsets = text_bytes(column)
    data = LOWER[raw]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # a word never runs on into the next text
    opens[cuts] = inside[cuts + 1]
    closes[cuts - 1] = inside[cuts]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = ByteHashes(data)
    return Words(data, hashes, start, end, hashes.of(start, end), np.searchsorted(start, offsets))


def slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of texts with about ``limit`` bytes, or one longer text."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, to - at
        at = to


def give_back_memory() -> None:
    """Return free memory to the system: a worker process lives on between tasks, beside others."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # part of the GNU C library
        trim(0)


def in_parts(batches: Iterator[pa.RecordBatch], text: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that the arrays made from a part stay small."""
    for batch in batches:
        for start, length in slices(batch.column(text), limit):
            yield batch.slice(start, length)
        give_back_memory()
