"""Exact deduplication in which only possibly repeated texts are shuffled.

A first pass over the text hashes fills two Bloom filters: what was seen,
and what was seen before.  A hash absent from the second is certainly
unique, and its row passes straight through.  The others are grouped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.staging import staged

# 8 MiB a filter.  Beyond some ten million texts more unique rows pass for
# repeated ones and are grouped too, which costs time and changes no result.
FILTER_BITS = 1 << 26


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two positions of each hash, one in each half of the filter."""
    h, half = hashes.view(np.uint64), np.uint64(bits // 2)
    return np.stack([h % half, half + (h >> np.uint64(32)) % half]).astype(np.int64)


def _merge(a: tuple[bytes, bytes] | None, b: tuple[bytes, bytes] | None) -> tuple[bytes, bytes] | None:
    """Filters of two sets of rows as one: what both have seen was seen before.  None stands for no rows."""
    if a is None or b is None:
        return a or b
    seen_a, twice_a, seen_b, twice_b = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (*a, *b))
    merged = seen_a | seen_b, twice_a | twice_b | (seen_a & seen_b)
    return zlib.compress(merged[0].tobytes(), 1), zlib.compress(merged[1].tobytes(), 1)


def bloom_filters(rows: DataFrame, column: str, bits: int = FILTER_BITS) -> tuple[bytes, bytes]:
    """Two compressed Bloom filters: of all values of a long column, and of those that occur twice."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            slots, counts = np.unique(_slots(batch.column(0).to_numpy(), bits), return_counts=True)
            byte, bit = slots >> 3, np.left_shift(1, slots & 7).astype(np.uint8)
            again = (counts > 1) | (seen[byte] & bit > 0)
            np.bitwise_or.at(twice, byte[again], bit[again])
            np.bitwise_or.at(seen, byte, bit)
        if seen.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([zlib.compress(x.tobytes(), 1)], pa.binary()) for x in (seen, twice)], ["seen", "twice"])

    filters = rows.select(column).mapInArrow(fill, "seen binary, twice binary").rdd.map(lambda r: (bytes(r[0]), bytes(r[1])))
    return filters.treeAggregate(None, _merge, _merge, depth=3) or (zlib.compress(bytes(bits // 8), 1),) * 2


def possibly_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values an unpacked filter may hold; it never misses one."""
    slots = _slots(values, len(known) * 8)
    return (known[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).all(axis=0)


def unpacked(bloom: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(bloom), np.uint8)


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: the row that stays for its text, and how many rows share the text.

    Texts are equal when identical; a null text counts as empty.  The row
    with the largest ``key`` stays.  Of rows that repeat that key, one
    stays.  A null key is the smallest.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = staged(docs.select(
        docs[key].alias("id"),
        F.sha2(F.coalesce(docs[text].cast("string"), F.lit("")), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row"),
    )).withColumn("hash", F.xxhash64("text_sha256"))
    twice = spark.sparkContext.broadcast(bloom_filters(rows, "hash", bits)[1])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unpacked(twice.value)
        for batch in batches:
            hit = possibly_in(batch.column("hash").to_numpy(), known)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hit)], [*batch.schema.names, "maybe"])

    kind = rows.schema["id"].dataType.simpleString()
    probed = rows.mapInArrow(probe, f"id {kind}, text_sha256 string, row long, hash long, maybe boolean")
    alone, maybe = probed.where("not maybe"), probed.where("maybe")
    groups = staged(
        maybe.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("keep"))
        .where("group_size > 1")
    )
    grouped = maybe.join(groups, "text_sha256", "left")
    unique = alone.withColumns({"group_size": F.lit(1), "keep": F.struct("id", "row")})
    columns = ["id", "text_sha256", "row", "group_size", "keep"]
    single = F.col("group_size").isNull()
    return unique.select(columns).unionByName(grouped.select(columns)).select(
        F.col("id").alias(key),
        F.when(single, F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("keep.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )
