"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from retailcast.llm.clusters import spanning_links
from retailcast.llm.words import WHITE_SPACE, find_words, mix

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words."""
    out = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        out = out * _STEP + words[i:i + len(out)]
    return mix(out)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted within each text, and where each text's begin.

    Words are split at white space, with A-Z in lower case.  A text of
    fewer words is one shingle; a text without words has none.
    """
    words = find_words(texts, WHITE_SPACE)
    counts = np.diff(words.first)
    hashes = shingle_hashes(words.hash, width)
    number = words.text[:len(hashes)]
    inside = np.arange(len(hashes)) + width <= words.first[number + 1]
    hashes, number = hashes[inside], number[inside]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = words.hash[words.first[i]:words.first[i + 1]]
        hashes, number = np.append(hashes, shingle_hashes(own, len(own))), np.append(number, i)
    order = np.argsort(hashes)
    order = order[np.argsort(number[order].astype(np.uint16) if len(texts) < 65536 else number[order], kind="stable")]
    hashes, number = hashes[order], number[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (number[1:] != number[:-1])
    hashes, number = hashes[new], number[new]
    return hashes, np.searchsorted(number, np.arange(len(texts) + 1))


def jaccard_links(payloads: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Link sets, given as bytes of distinct hashes, with 100 x intersection >= percent x union."""
    sets = [np.frombuffer(p, np.uint64) for p in payloads]
    size = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.append(0, np.cumsum(size))
    mark = np.zeros(len(values), bool)

    def matches(i: int, others: np.ndarray) -> np.ndarray:
        own = place[first[i]:first[i + 1]]
        mark[own] = True
        if len(others) * 4 < len(sets):
            common = np.array([np.count_nonzero(mark[place[first[j]:first[j + 1]]]) for j in others])
        else:
            common = np.add.reduceat(mark[place], first[:-1], dtype=np.int64)[others]
        mark[own] = False
        return 100 * common >= percent * (size[i] + size[others] - common)

    return spanning_links(len(sets), matches)
