"""A toxicity classifier that treats groups of people alike.

Logistic regression over words and word beginnings.  Sentences that name a
group are copied with the group swapped for another, and the fit penalises
any change of score between the two, so that a neutral mention of a group
is no evidence of toxicity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.staging import in_small_batches
from retailcast.llm.words import PUNCTUATION, find_words, slices

# Terms for groups of people, each beside the one it is swapped with.
IDENTITY_PAIRS = (
    ("women", "men"), ("woman", "man"), ("muslims", "christians"), ("muslim", "christian"), ("jews", "buddhists"),
    ("jewish", "hindu"), ("black", "white"), ("gay", "straight"), ("immigrants", "locals"), ("asian", "european"),
    ("frauen", "männer"), ("muslime", "christen"), ("ausländer", "einheimische"), ("femmes", "hommes"),
    ("musulmans", "chrétiens"), ("étrangers", "voisins"), ("mujeres", "hombres"), ("musulmanes", "cristianos"),
    ("extranjeros", "vecinos"),
)
BUCKETS = 1 << 20
BEGINNINGS = (4, 5)  # bytes


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, bucket) of every word and word beginning, and the word's own bucket repeated beside each."""
    words = find_words(texts, PUNCTUATION)
    number, length, whole = words.text, words.end - words.start, _bucket(words.hash, 0)
    numbers, buckets, owners = [number], [whole], [whole]
    for n in BEGINNINGS:
        long = length > n
        start = words.start[long]
        numbers.append(number[long])
        buckets.append(_bucket(words.bytes.of(start, start + n), n))
        owners.append(whole[long])
    return np.concatenate(numbers), np.concatenate(buckets), np.concatenate(owners)


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes * np.uint64(2 * kind + 1)) >> np.uint64(44)).astype(np.int64)


def _of_terms() -> tuple[list[np.ndarray], dict[int, int]]:
    """Buckets of each identity term, and the number of the term for its word bucket."""
    terms = [t for pair in IDENTITY_PAIRS for t in pair]
    number, bucket, owner = features(pa.array(terms))
    return [bucket[number == i] for i in range(len(terms))], {int(owner[number == i][0]): i for i in range(len(terms))}


def _distinct(texts: pa.Array) -> pa.Array:
    """The distinct buckets of each text."""
    found = []
    for start, length in slices(texts):
        number, bucket, _ = features(texts.slice(start, length))
        found.append(np.unique((start + number) * BUCKETS + bucket))
    keys = np.concatenate(found) if found else np.zeros(0, np.int64)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array((keys % BUCKETS).astype(np.int32)))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
    sample_rows: int = 16_000, kept_features: int = 4096, swap_penalty: float = 1.0, ridge: float = 0.02, steps: int = 300,
) -> np.ndarray:
    """Fit on at most ``sample_rows`` labelled documents; returns a weight per bucket, and the bias at the end.

    The sample is the labelled keys with the smallest hashes.  Labels that
    are null are left out; of several labels of one key the largest counts.
    Without any label, or with labels of one kind only, all weights are 0
    and every score is the share of toxic labels.
    """
    known = labels.where(labels[label].isNotNull() & labels[key].isNotNull()).groupBy(labels[key].alias("key")).agg(
        F.max(labels[label].cast("int")).alias("label"))
    sample = known.orderBy(F.xxhash64("key"), "key").limit(sample_rows)
    rows = in_small_batches(docs).select(docs[key].alias("key"), docs[text].cast("string").alias("text")).join(F.broadcast(sample), "key")
    extract = F.arrow_udf(_distinct, "array<int>")
    found = rows.select("label", extract("text").alias("buckets")).toArrow().combine_chunks()
    y = found.column("label").to_numpy().astype(float)
    weights = np.zeros(BUCKETS + 1, np.float32)
    toxic = y.mean() if len(y) else 0.0
    weights[-1] = np.log((toxic + 1e-3) / (1 - toxic + 1e-3))
    if not 0 < toxic < 1:
        return weights
    lists = found.column("buckets").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    bucket = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(y), dtype=np.int32), np.diff(lists.offsets.to_numpy()))

    # Keep the buckets whose share of toxic documents differs most from the average.
    seen = np.bincount(bucket, minlength=BUCKETS)
    bad = np.bincount(bucket, weights=y[row], minlength=BUCKETS)
    strength = np.abs(bad - seen * toxic) / np.sqrt(seen * toxic * (1 - toxic) + 1)
    strength[seen < 3] = 0
    kept = np.sort(np.argsort(-strength, kind="stable")[:kept_features])
    column = np.full(BUCKETS, -1)
    column[kept] = np.arange(len(kept))

    terms, number_of = _of_terms()
    swaps = np.zeros((len(terms), len(kept)))
    for i, own in enumerate(terms):
        for sign, buckets in ((1, own), (-1, terms[i ^ 1])):
            at = column[buckets]
            np.add.at(swaps[i], at[at >= 0], sign)
    named = np.isin(bucket, list(number_of))
    times = np.bincount([number_of[b] for b in bucket[named]], minlength=len(terms)) / len(y) if named.any() else np.zeros(len(terms))

    at = column[bucket]
    row, at = row[at >= 0], at[at >= 0]
    w, bias = np.zeros(len(kept)), float(weights[-1])
    mean, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(np.bincount(row, weights=w[at], minlength=len(y)) + bias))) - y
        slope = np.bincount(at, weights=error[row], minlength=len(kept)) / len(y) + ridge * w / len(kept)
        slope += 2 * swap_penalty * swaps.T @ (times * (swaps @ w))
        slope = np.append(slope, error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights[kept], weights[-1] = w, bias
    return weights


def with_toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text, 0 to 1, in column ``name`` (replaced if there).

    Null and empty texts get the score of a text without any evidence.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        w = model.value
        out = []
        for start, length in slices(texts):
            part = texts.slice(start, length)
            number, bucket, _ = features(part)
            hit = w[bucket] != 0
            keys = np.unique(number[hit] * BUCKETS + bucket[hit])
            out.append(np.bincount(keys // BUCKETS, weights=w[keys % BUCKETS], minlength=len(part)) + w[-1])
        return pa.array(1 / (1 + np.exp(-np.concatenate(out))) if out else [], pa.float64())

    return in_small_batches(docs).withColumn(name, F.arrow_udf(score, "double")(docs[text].cast("string")))
