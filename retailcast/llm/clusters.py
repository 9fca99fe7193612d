"""Confirm candidate links in bounded blocks, and join links to components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.staging import checkpointed

BLOCK_NODES, BLOCK_BYTES = 512, 8 << 20

# Takes a group's payloads; returns the pairs of positions that link it as far as it is linked, each with its measures.
Linker = Callable[[list[bytes]], list[tuple[int, ...]]]


def confirmed_links(
    members: DataFrame, link: Linker, block_nodes: int = BLOCK_NODES, order: Column | None = None, measures: tuple[str, ...] = (),
    together: bool = False,
) -> DataFrame:
    """Links (a, b) among the nodes of each group that ``link`` confirms.

    ``members`` has group, node (both long) and payload (binary).  Every
    two nodes of a group meet in one task.  A large group is dealt into
    blocks, and each pair of blocks is a task's work of its own, so no task
    needs a whole group.  A block gives at most one link per node, never
    all pairs.  Each node goes to as many tasks as its group has blocks, so
    raise ``block_nodes`` where payloads are small and quick to compare.

    ``link`` gets the payloads sorted by ``order``, if given.  ``measures``
    names further whole numbers that it returns with each pair.  With
    ``together`` it takes many small groups at once, and where each starts.
    """
    columns = ["a", "b", *measures]
    sizes = members.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / block_nodes, F.sum(F.length("payload")) / BLOCK_BYTES)).cast("int").alias("blocks"),
        F.count("*").alias("nodes"),
    ).where("nodes > 1")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(sizes, "group").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "node", "payload",
        *[c for c in members.columns if c not in ("group", "node", "payload")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nodes, payloads, starts, found = None, [], [], [], []

        def finish() -> None:
            if len(nodes) > 1:
                found.extend((nodes[i], nodes[j], *rest) for i, j, *rest in (link(payloads, starts) if together else link(payloads)))

        for batch in batches:
            for p, node, payload in zip(*(c.to_pylist() for c in batch.columns[:3])):
                if p != part:
                    part = p
                    if not together or len(nodes) >= block_nodes:
                        finish()
                        nodes, payloads, starts = [], [], []
                    starts.append(len(nodes))
                nodes.append(node)
                payloads.append(payload)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], columns)
                found.clear()
        finish()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], columns)

    sorting = ["part"] if order is None else ["part", order]
    return dealt.repartition("part").sortWithinPartitions(*sorting).mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def spanning_links(n: int, matches: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all of ``n`` items that ``matches`` joins, without comparing items already joined.

    ``matches(i, others)`` says which of the later items ``others`` link with item i.
    """
    label = np.arange(n)
    links = []
    for i in range(n - 1):
        others = i + 1 + np.flatnonzero(label[i + 1:] != label[i])
        if len(others):
            for j in others[matches(i, others)]:
                if label[j] != label[i]:
                    links.append((i, int(j)))
                    label[label == label[j]] = label[i]
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    below the smallest node around it, until only stars are left.  The
    number of rounds grows with the logarithm of the largest component.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        count = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"), F.sum(F.xxhash64("low", "high") % 1000003)).first()
        if count == state or not count[0]:
            break
        state = count
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("next")))
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("root"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("root").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(least, "high").select(
            F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("root").alias("low"))
        edges = checkpointed(small.distinct())
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
