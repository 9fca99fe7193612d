"""Exact top-k search by inner product, with MaxScore pruning.

The dimensions are the terms of a query.  Those with the largest score
bounds are essential: all vectors of a shard are scored on them.  The
others are looked up only for vectors that can still reach the query's
k-th best score.  Each shard gives its best vectors, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailcast.llm.staging import staged

SHARD, QUERIES = 4096, 1024
ESSENTIAL = 0.75  # of the summed bounds


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones padded with zeros."""
    first = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
    length = np.diff(first)
    out = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), length)
    out[row, np.arange(first[-1]) - first[row]] = vectors.flatten().to_numpy()
    return out


def best_in_shard(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, reached: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, positions, scores) of each query's best ``k`` vectors among those not below ``reached``.

    ``own`` marks the (query, vector) pairs that are the same row.  Equal
    scores go to the smaller id.  ``reached`` is raised to the k-th score.
    """
    top = lambda m: np.abs(m).max(axis=0, initial=0).astype(float)
    bound = top(queries) * top(vectors)
    exact = np.float64 if bound.sum() < 2**52 else np.int64
    order = np.argsort(-bound)
    split = int(np.searchsorted(np.cumsum(bound[order]), ESSENTIAL * bound.sum())) + 1
    queries, vectors = queries[:, order].astype(exact), vectors[:, order].astype(exact)
    partial = queries[:, :split] @ vectors[:, :split].T
    length = lambda m: np.sqrt((m[:, split:].astype(float) ** 2).sum(axis=1))
    rest = np.ceil(np.outer(length(queries), length(vectors)) * (1 + 1e-9)).astype(exact)
    lowest = np.where(own, np.iinfo(np.int64).min // 2, partial - rest)
    if len(vectors) >= k:
        reached[:] = np.maximum(reached, np.partition(lowest, -k, axis=1)[:, -k])
    competitive = ~own & (partial + rest >= reached[:, None])
    for q in np.flatnonzero(competitive.any(axis=1)):
        at = np.flatnonzero(competitive[q])
        score = (partial[q, at] + vectors[at, split:] @ queries[q, split:]).astype(np.int64)
        chosen = np.lexsort((ids[at], -score))[:k]
        if len(chosen) == k:
            reached[q] = max(reached[q], score[chosen[-1]])
        yield int(q), at[chosen], score[chosen]


def top_vectors(vectors: DataFrame, is_query, k: int = 5, scale: float = 256.0, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` best rows by inner product: query_id, rank from 1, the key and the score.

    Components are scaled and rounded down first.  ``is_query`` is a column
    that marks the queries; every row but the query's own is a candidate.
    Vectors that are null or hold a null or non-finite component take no
    part.  A shorter vector counts as padded with zeros.  Rows that repeat
    a key each count as a row of their own.
    """
    valid = vectors.where(vectors[vector].isNotNull()).where(
        ~F.exists(vectors[vector], lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = staged(valid.select(
        F.monotonically_increasing_id().alias("row"), valid[key].cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.transform(valid[vector], lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))
    sizes = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asks"), F.max(F.size("vector")).alias("width")).first()
    width, shards, blocks = sizes["width"] or 0, -(-sizes["all"] // SHARD) or 1, -(-sizes["asks"] // QUERIES) or 1

    def dealt(df: DataFrame, parts: int, prefix: str) -> DataFrame:
        part = F.pmod(F.xxhash64("row"), F.lit(parts)).alias(f"{prefix}part")
        return df.groupBy(part).agg(F.collect_list(F.struct("row", "id", "vector")).alias(f"{prefix}rows"))

    asked = dealt(rows.where("asks"), blocks, "q").withColumnRenamed("qpart", "block")
    searched = dealt(rows, shards, "v").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    pairs = searched.join(asked, "block").select("block", "vpart", "qrows", "vrows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, np.ndarray] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                q, v = (batch.column(c).slice(i, 1).flatten() for c in ("qrows", "vrows"))
                (q_row, q_id, q_vector), (v_row, v_id, v_vector) = q.flatten(), v.flatten()
                q_row, v_row = q_row.to_numpy(), v_row.to_numpy()
                ids = v_id.fill_null(np.iinfo(np.int64).min).to_numpy()
                block = reached.setdefault(batch.column("block")[i].as_py(), np.full(len(q), np.iinfo(np.int64).min // 2))
                found = list(best_in_shard(
                    _matrix(q_vector, width), _matrix(v_vector, width), q_row[:, None] == v_row, ids, k, block))
                if found:
                    asks = np.repeat([x[0] for x in found], [len(x[1]) for x in found])
                    at, score = (np.concatenate([x[n] for x in found]) for n in (1, 2))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(q_row[asks]), q_id.take(pa.array(asks)), v_id.take(pa.array(at)), pa.array(score)],
                        ["query", "query_id", "id", "score"])

    found = pairs.repartition(shards * blocks, "block", "vpart").mapInArrow(
        run, "query long, query_id long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
