"""Boosted regression trees of many segments, grown side by side.

The rows of each segment are turned into bin numbers once and kept in
blocks.  A level of one tree of every segment is then one Spark job: tasks
sum the residuals of their blocks per node and bin, a shuffle adds up the
sums of each segment, and only the chosen splits reach the driver.  Rows
stay where they are, and no task needs a whole segment.  A segment so small
that it lies in one partition gets all levels of a tree in the first job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Rank error of the bin borders, as one part in this many.
BORDER_ACCURACY = 1000
# Rows of one partition of blocks, and trees grown before the residuals are worked out anew.
PARTITION_ROWS, TREES_KEPT_ASIDE = 1_000_000, 5


@dataclass(frozen=True)
class Encoding:
    """How the inputs of one segment become bin numbers.

    A split takes the bins ``lo`` to ``hi`` of one input to the left.  For
    ``single`` inputs that is one level against all others.  The last bin of
    a category is for levels unseen in training.
    """

    single: tuple[str, ...]
    ordered: str
    numeric: tuple[str, ...]
    levels: dict[str, pd.Index]
    borders: dict[str, np.ndarray]
    start: float

    @property
    def widths(self) -> np.ndarray:
        return np.array([*[len(self.levels[c]) + 1 for c in (*self.single, self.ordered)], *[len(self.borders[c]) + 1 for c in self.numeric]])

    def bins(self, rows: pd.DataFrame) -> np.ndarray:
        """Bin numbers, one line per input."""
        out = np.empty((len(self.widths), len(rows)), np.uint8 if self.widths.max() <= 256 else np.uint32)
        for i, c in enumerate((*self.single, self.ordered)):
            found = self.levels[c].get_indexer(rows[c])
            out[i] = np.where(found < 0, len(self.levels[c]), found)
        for i, c in enumerate(self.numeric, len(self.single) + 1):
            out[i] = np.searchsorted(self.borders[c], rows[c].to_numpy(float))
        return out


@dataclass(frozen=True)
class Trees:
    """The fitted trees of one segment: their splits from the root down, and the sales that each leaf adds."""

    encoding: Encoding
    splits: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        bins = self.encoding.bins(rows)
        return self.encoding.start + sum(leaves[_leaf(bins, splits)] for splits, leaves in zip(self.splits, self.leaves))


def _leaf(bins: np.ndarray, splits: np.ndarray, levels: int | None = None) -> np.ndarray:
    """The node that each row reaches after ``levels`` splits (all by default), counted from the left."""
    levels = len(splits).bit_length() if levels is None else levels
    node, rows = np.zeros(bins.shape[1], np.intp), np.arange(bins.shape[1])
    for _ in range(levels):
        column, lo, hi = splits[node].T
        found = bins[column, rows]
        node = 2 * node + 2 - ((found >= lo) & (found <= hi))
    return node - (2**levels - 1)


def describe(train: DataFrame, seg: tuple[str, ...], single: tuple[str, ...], ordered: str, numeric: tuple[str, ...], label: str, bins: int) -> list[Row]:
    """One row per segment: its size, the levels of its categories and the bin borders of its numbers.

    The levels of ``ordered`` go from the lowest mean ``label`` to the highest.
    """
    fit = F.when(~F.col("_is_valid"), F.col(label))
    steps = [i / bins for i in range(1, bins)]
    found = train.groupBy(*seg).agg(
        F.count("*").alias("n_rows"), F.count(fit).alias("fit_rows"), F.avg(fit).alias("start"), F.count_distinct(ordered).alias("n_levels"),
        *[F.array_sort(F.collect_set(c)).alias(c) for c in single], *[F.percentile_approx(c, steps, BORDER_ACCURACY).alias(c) for c in numeric])
    means = train.where(~F.col("_is_valid")).groupBy(*seg, ordered).agg(F.avg(label).alias("_mean"))
    order = means.groupBy(*seg).agg(F.array_sort(F.collect_list(F.struct("_mean", ordered)))[ordered].alias(ordered))
    return found.join(order, list(seg), "left").collect()


def encoding(segment: Row, single: tuple[str, ...], ordered: str, numeric: tuple[str, ...]) -> Encoding:
    """The encoding that a row of ``describe`` stands for."""
    return Encoding(
        single, ordered, numeric, {c: pd.Index(segment[c], dtype=object) for c in (*single, ordered)},
        {c: np.unique(np.array(segment[c], float)) for c in numeric}, segment["start"])


def _blocks(batches: Iterator[pd.DataFrame], seg: tuple[str, ...], label: str, encodings: dict[tuple, Encoding]) -> Iterator[pd.DataFrame]:
    """Rows of one segment each, as bin numbers and residuals."""
    numbers = {key: i for i, key in enumerate(encodings)}
    for batch in batches:
        for key, rows in batch.groupby(list(seg), sort=False):
            if key in encodings:
                bins = encodings[key].bins(rows)
                residuals = rows[label].to_numpy(float) - encodings[key].start
                yield pd.DataFrame({
                    "segment": [numbers[key]], "bins": [bins.tobytes()], "wide": [bins.itemsize > 1],
                    "residuals": [residuals.astype(np.float32).tobytes()], "judge": [rows["_is_valid"].to_numpy(bool).tobytes()]})


def _arrays(block: Row) -> tuple:
    residuals = np.frombuffer(block.residuals, np.float32)
    bins = np.frombuffer(block.bins, np.uint32 if block.wide else np.uint8).reshape(-1, len(residuals))
    return block.segment, bins, residuals, np.frombuffer(block.judge, bool)


def _learned(blocks: Iterator[tuple], active: frozenset[int], trees: list[tuple]) -> Iterator[tuple]:
    """Blocks of the active segments with what ``trees`` predict taken off their residuals."""
    for segment, bins, residuals, judge in blocks:
        if segment in active:
            for splits, leaves in trees:
                residuals = residuals - leaves[segment][_leaf(bins, splits[segment])]
            yield segment, bins, residuals, judge


def _sums(bins: np.ndarray, residuals: np.ndarray, node: np.ndarray, nodes: int, widths: np.ndarray) -> np.ndarray:
    """Sum of residuals and number of rows per node and bin, the bins of all inputs side by side."""
    out = np.empty((2, nodes, widths.sum()))
    at = 0
    for line, width in zip(bins, widths):
        place = node * width + line
        out[0, :, at : at + width] = np.bincount(place, residuals, nodes * width).reshape(nodes, width)
        out[1, :, at : at + width] = np.bincount(place, minlength=nodes * width).reshape(nodes, width)
        at += width
    return out


def _best_splits(sums: np.ndarray, widths: np.ndarray, n_single: int, least_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node the split that lowers the squared error most, and the mean residual on both of its sides.

    A node without a split sends all its rows to the left.
    """
    first = np.repeat(np.cumsum(widths) - widths, widths)
    column = np.repeat(np.arange(len(widths)), widths)
    one = column < n_single
    before = np.concatenate([np.zeros((*sums.shape[:2], 1)), np.cumsum(sums, axis=2)], axis=2)
    left = np.where(one, sums, before[:, :, 1:] - before[:, :, first])
    total = before[:, :, widths[0]][:, :, None]
    right = total - left
    allowed = (left[1] >= least_rows) & (right[1] >= least_rows)
    gain = np.where(allowed, left[0] ** 2 / np.maximum(left[1], 1) + right[0] ** 2 / np.maximum(right[1], 1), -1.0)
    best, nodes = gain.argmax(axis=1), np.arange(len(gain))
    split = gain[nodes, best] > (total[0] ** 2 / np.maximum(total[1], 1))[:, 0] * (1 + 1e-9)
    hi = best - first[best]
    splits = np.stack([column[best], np.where(one[best], hi, 0), hi], axis=1)
    splits[~split] = 0, 0, np.iinfo(np.int32).max
    sides = np.stack([np.where(split, side[:, nodes, best], total[:, :, 0]) for side in (left, right)], axis=2)
    return splits, sides[0] / np.maximum(sides[1], 1)


def _level(
    blocks: Iterator[tuple], active: frozenset[int], trees: list[tuple], splits: np.ndarray, level: int, depth: int, widths: list[np.ndarray],
    spread: frozenset[int], choose: Callable,
) -> Iterator[tuple]:
    """Per segment the squared errors of its validation and other rows, and the sums of its nodes.

    A segment that lies in this partition only gets its whole tree at once.
    """
    found = {}
    for segment, *block in _learned(blocks, active, trees):
        found.setdefault(segment, []).append(block)

    def summed(segment: int, known: np.ndarray, at: int) -> tuple:
        total = None
        for bins, residuals, judge in found[segment]:
            fit = ~judge
            sums = _sums(bins[:, fit], residuals[fit], _leaf(bins[:, fit], known, at), 2**at, widths[segment])
            value = np.array([np.sum(residuals[judge] ** 2.0), np.sum(residuals[fit] ** 2.0)]), sums
            total = value if total is None else _added(total, value)
        return total

    for segment in found:
        if segment in spread:
            yield segment, summed(segment, splits[segment], level)
        else:
            tree = np.zeros_like(splits[segment])
            for at in range(depth):
                errors, tree[2**at - 1 : 2 ** (at + 1) - 1], sides = choose(segment, summed(segment, tree, at))
            yield segment, (errors, tree, sides)


def _added(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


def boost(
    train: DataFrame, seg: tuple[str, ...], label: str, encodings: dict[tuple, Encoding], judged: dict[tuple, bool], n_rows: int, rounds: int, depth: int,
    rate: float, least_rows: int, stop: Callable[[list[float]], int | None],
) -> dict[tuple, Trees]:
    """Fit the trees of every segment in ``encodings``.

    Each tree learns what those before it left over.  A segment is done when
    ``stop`` finds an end in its validation errors so far, and keeps the trees
    up to the lowest.  One that is not ``judged`` by validation rows goes by
    the rows it learns from.
    """
    if not encodings:
        return {}
    context = train.sparkSession.sparkContext
    keys, some = list(encodings), next(iter(encodings.values()))
    widths = [e.widths for e in encodings.values()]
    columns = [*seg, *some.single, some.ordered, *some.numeric, label, "_is_valid"]
    blocks = train.select(*columns).mapInPandas(
        partial(_blocks, seg=seg, label=label, encodings=encodings), "segment int, bins binary, wide boolean, residuals binary, judge binary")
    partitions = max(context.defaultParallelism, n_rows // PARTITION_ROWS)
    # Blocks of a segment lie together, so that most segments need no shuffle later.
    state = blocks.repartitionByRange(partitions, "segment", F.xxhash64("residuals")).rdd.map(_arrays).persist(StorageLevel.MEMORY_AND_DISK)
    places = state.mapPartitionsWithIndex(lambda i, found: {(block[0], i) for block in found}).countByKey()
    spread = frozenset(k for k, n in places.items() if n > 1)

    def choose(segment: int, value: tuple) -> tuple:
        return value[0], *_best_splits(value[1], widths[segment], len(some.single), least_rows)

    errors: dict[int, list[float]] = {k: [] for k in places}
    active, aside, grown = frozenset(places), [], []
    for number in range(rounds + 1):
        splits = np.zeros((len(keys), 2**depth - 1, 3), np.int32)
        leaves = np.zeros((len(keys), 2**depth), np.float32)
        for level in range(depth):
            growing = active & spread if level else active
            if not growing:
                break
            found = state.mapPartitions(partial(
                _level, active=growing, trees=aside, splits=splits, level=level, depth=depth, widths=widths, spread=spread, choose=choose))
            if growing & spread:
                found = found.reduceByKey(_added, context.defaultParallelism).map(lambda x: (x[0], x[1] if x[0] not in spread else choose(*x)))
            done = set()
            for k, (error, best, sides) in found.collect():
                splits[k, 2**level - 1 : 2**level - 1 + len(best)] = best
                if level == depth - 1 or k not in spread:
                    leaves[k] = rate * sides.ravel()
                if level == 0 and number:
                    errors[k].append(float(error[0] if judged[keys[k]] else error[1]))
                    if number == rounds or stop(errors[k]):
                        done.add(k)
            active -= done
        if not active:
            break
        grown.append((splits, leaves))
        aside = [*aside, (splits, leaves)]
        if len(aside) == TREES_KEPT_ASIDE:
            old, state = state, state.mapPartitions(partial(_learned, active=active, trees=aside)).persist(StorageLevel.MEMORY_AND_DISK)
            state.count()
            old.unpersist()
            aside = []
    state.unpersist()
    kept = {k: int(np.argmin(e)) + 1 for k, e in errors.items()}
    return {
        keys[k]: Trees(encodings[keys[k]], np.stack([s[k] for s, _ in grown[:n]]), np.stack([v[k] for _, v in grown[:n]])) for k, n in kept.items()}


def predict(models: dict[tuple, Trees], rows: DataFrame, seg: tuple[str, ...]) -> DataFrame:
    """Add ``prediction`` to the rows of segments with a model; others are dropped."""
    spark = rows.sparkSession
    some = next(iter(models.values())).encoding
    inputs = [*seg, *some.single, some.ordered, *some.numeric]
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def predicted(found: pd.DataFrame) -> pd.Series:
        out = pd.Series(np.nan, index=found.index)
        for key, part in found.groupby(list(seg), sort=False):
            out[part.index] = shared.value[key].predict(part)
        return out

    known = F.broadcast(spark.createDataFrame(list(models), ", ".join(f"{c} string" for c in seg)))
    return rows.join(known, list(seg), "left_semi").withColumn("prediction", predicted(F.struct(*inputs)))
