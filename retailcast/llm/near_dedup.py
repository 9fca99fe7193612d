"""Near-duplicate documents by SuperMinHash signatures.

In a SuperMinHash signature an element meets every position once, in a
permuted order, and offers it its rank plus a fraction.  The ranks of one
element are distinct, which lowers the variance of the estimate.  As ranks
only grow, a text is done once all positions hold smaller ones: after one
round for most texts.

Texts whose signatures agree on a band are candidates.  Every two of them
are compared by signature, so unlike texts in a band hide no pair.  Similar
ones are gathered to groups, links are confirmed there on the full sets, and
confirmed links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.clusters import confirmed_links, connected_components, spanning_links
from retailcast.llm.exact_dedup import bloom_filters, possibly_in, unpacked
from retailcast.llm.shingles import jaccard_links, shingle_sets
from retailcast.llm.staging import in_small_batches, staged
from retailcast.llm.words import in_parts, mix, slices

POSITIONS = 128
# 25 bands of 5 miss a pair of similarity 0.8 once in 20,000 times.
BANDS, ROWS = 25, 5
# Signatures of a pair that agrees on 0.8 of its elements agree on fewer positions than this about once in 10^7 times.
SURELY_LESS = 0.2
FRACTION_BITS = 25
BLOCK_NODES = 4096  # signatures compared in one task, 128 bytes each


def super_min_hash(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Signatures (texts x positions) of sets that lie one after the other in ``hashes``."""
    texts = len(first) - 1
    out = np.full(texts * POSITIONS, np.iinfo(np.uint32).max, np.uint32)
    owner = np.repeat(np.arange(texts), np.diff(first))
    # An odd step and a start make an order of the positions, own to each element.
    start = (hashes >> np.uint64(1)).astype(np.int64) & (POSITIONS - 1)
    step = (hashes >> np.uint64(9)).astype(np.int64) & (POSITIONS - 1) | 1
    for rank in range(POSITIONS):
        salt = np.uint64((rank + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        fraction = mix(hashes + salt) >> np.uint64(64 - FRACTION_BITS)
        value = fraction.astype(np.uint32) | np.uint32(rank << FRACTION_BITS)
        np.minimum.at(out, owner * POSITIONS + ((start + rank * step) & (POSITIONS - 1)), value)
        highest = out.reshape(texts, POSITIONS).max(axis=1)
        still = highest[owner] >= (rank + 1) << FRACTION_BITS
        if not still.any():
            break
        hashes, owner, start, step = hashes[still], owner[still], start[still], step[still]
    return out.reshape(texts, POSITIONS)


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sketches(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in in_parts(batches, "text"):
        hashes, first = shingle_sets(part.column("text"), width)
        signature = super_min_hash(hashes, first)
        band = np.zeros((part.num_rows, BANDS), np.uint64)
        for i in range(ROWS):
            band = band * np.uint64(0xD6E8FEB86659FD93) + signature[:, i * BANDS:(i + 1) * BANDS]
        band = mix(band + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        short = (signature * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([
            part.column("key"), pa.array(np.diff(first)), pa.array(_set_ids(hashes, first)),
            pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * BANDS, pa.int32()), pa.array(band.view(np.int64).ravel())),
            pa.array([x.tobytes() for x in short], pa.binary()),
        ], ["key", "n_shingles", "node", "bands", "signature"])


def signature_links(payloads: list[bytes], least: int) -> list[tuple[int, int]]:
    """Link signatures that agree on at least ``least`` positions."""
    rows = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), POSITIONS)
    return spanning_links(len(rows), lambda i, others: np.count_nonzero(rows[others] == rows[i], axis=1) >= least)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document with its number of shingles and its component.

    Documents are linked if ``percent`` of the distinct ``width``-word
    shingles of both are common to both.  ``component_id`` is the smallest
    ``key`` reachable over links; ``kept`` marks it.  Null, empty and blank
    texts have no shingles and no links.  Equal sets count as one node, so
    copies are never compared.  Rows that repeat a kept key are kept too.
    A null key is the component's id only if there is no other.
    """
    rows = in_small_batches(docs).select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    sketches = staged(rows.mapInArrow(
        partial(_sketches, width), f"key {kind}, n_shingles long, node long, bands array<long>, signature binary"))
    nodes = staged(sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("key").alias("key"), F.first("bands").alias("bands"), F.first("signature").alias("signature")))

    # Candidates: all nodes of a band are compared by signature.  Bands of the same nodes make one group.
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.expr("bit_xor(xxhash64(node))").alias("group"), F.count("*").alias("nodes")).where("nodes > 1")
    members = bands.join(shared, "band").select("group", "node").distinct()
    members = staged(members.join(nodes.select("node", F.col("signature").alias("payload")), "node"))
    least = int(POSITIONS * (percent / 100 - SURELY_LESS))
    groups = connected_components(confirmed_links(members, partial(signature_links, least=least), BLOCK_NODES))

    # Confirm on the full sets, one text for each node.
    def full_sets(texts: pa.Array) -> pa.Array:
        ids, sets = [], []
        for start, length in slices(texts):
            hashes, first = shingle_sets(texts.slice(start, length), width)
            ids.extend(_set_ids(hashes, first))
            sets.extend(hashes[a:b].tobytes() for a, b in zip(first, first[1:]))
        return pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["id", "payload"])

    wanted = staged(groups.join(nodes.select("node", F.col("key").alias("node_key")), "node"))
    # A filter of the wanted keys spares most texts the shuffle of this join.
    bloom = docs.sparkSession.sparkContext.broadcast(bloom_filters(wanted.select(F.xxhash64("node_key").alias("hash")), "hash")[0])

    def is_wanted(hashes: pa.Array) -> pa.Array:
        return pa.array(possibly_in(hashes.to_numpy(zero_copy_only=False), unpacked(bloom.value)))

    found = rows.where(F.arrow_udf(is_wanted, "boolean")(F.xxhash64("key")))
    texts = found.join(wanted, F.col("key").eqNullSafe(F.col("node_key")))
    members = texts.withColumn("set", F.arrow_udf(full_sets, "id long, payload binary")("text")).where("set.id = node")
    members = members.select(F.col("component").alias("group"), "node", F.col("set.payload").alias("payload"))
    links = confirmed_links(staged(members), partial(jaccard_links, percent=percent))
    components = staged(connected_components(links))

    placed = sketches.select("key", "n_shingles", "node").join(components, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    smallest = staged(placed.where("n_shingles > 0").groupBy("component").agg(F.min("key").alias("component_id")))
    alone = F.col("n_shingles") == 0
    found = placed.join(smallest, "component", "left").withColumn("component_id", F.when(alone, F.col("key")).otherwise(F.col("component_id")))
    return found.select(
        F.col("key").alias(key), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns as they are.

    Documents without words, and those with a null key, stay.
    """
    dropped = staged(near_duplicates(docs, width, percent, text, key).where("not kept").select(key).distinct())
    return docs.join(dropped, docs[key] == dropped[key], "left_anti")
