"""Mix sources to target weights along a domain - language - source tree.

The token budget flows down the tree in proportion to the weights.  A node
never gets more than its documents can give over the allowed epochs.  What
it cannot use goes to its siblings, and leaves their parent only when the
whole subtree is used up.  Each leaf then gives whole epochs, plus a prefix
of one more epoch in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.llm.staging import staged

CELL_BITS = 10  # an epoch's order is searched in steps of 1,024 cells
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


def tokens(text: Column) -> Column:
    """Words and single marks of a text; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(TOKEN)), F.lit(0)).cast("long")


def _path(levels: Sequence[str], depth: int) -> Column:
    return F.concat_ws("/", *levels[:depth])


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], share: float, epochs: int) -> DataFrame:
    """Add ``budget``, in tokens, to a table with one row and its ``tokens`` per leaf.

    Water is filled to one height among siblings: a node gets weight x
    height, or its capacity if that is less.  Sorted by capacity / weight,
    the full nodes come first, so a running sum finds the height.
    """
    lookup = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else None
    nodes = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(epochs)))
    for depth in range(1, len(levels) + 1):
        weight = F.coalesce(lookup[_path(levels, depth)], F.lit(1.0)) if weights else F.lit(1.0)
        nodes = nodes.withColumn(f"weight{depth}", weight)
        nodes = nodes.withColumn("capacity", F.when(F.col(f"weight{depth}") > 0, F.col("capacity")).otherwise(0.0))
    total = nodes.agg((F.sum("tokens") * F.lit(share)).alias("wanted"), F.sum("capacity").alias("most")).first()
    out = nodes.withColumn("budget", F.lit(float(min(total["wanted"] or 0, total["most"] or 0))))
    for depth in range(1, len(levels) + 1):
        parent, node = list(levels[:depth - 1]), list(levels[:depth])
        level = out.groupBy(*node).agg(
            F.sum("capacity").alias("holds"), F.first(f"weight{depth}").alias("weight"), F.first("budget").alias("given"))
        level = level.where("holds > 0")
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        order = siblings.orderBy(F.col("holds") / F.col("weight"), *node)
        below = F.coalesce(F.sum("holds").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = level.withColumn("height", (F.col("given") - below) / open_weight)
        level = level.withColumn("height", F.max("height").over(siblings))
        level = level.select(*node, F.least("holds", F.col("weight") * F.col("height")).alias("share"))
        out = out.drop("budget").join(level, node, "left").withColumnRenamed("share", "budget").fillna(0.0, ["budget"])
    return out.select(*levels, "tokens", "budget")


def _cut(sums: DataFrame, levels: Sequence[str], cell: str) -> DataFrame:
    """Of each leaf's cells in order, the one in which its missing tokens are reached."""
    order = Window.partitionBy(*levels).orderBy(cell)
    before = F.sum("tokens").over(order) - F.col("tokens")
    return sums.withColumn("before", before).where(
        (F.col("before") < F.col("missing")) & (F.col("before") + F.col("tokens") >= F.col("missing"))
    ).select(*levels, "copies", cell, (F.col("missing") - F.col("before")).alias("missing"))


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, float],
    share: float = 1.0,
    epochs: int = 4,
    seed: int = 7,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Documents with ``copies``: how often the mixture takes each one, 0 included.

    ``levels`` names the tree's levels from the top and how to read them
    from a document; ``weights`` maps a node's path, such as
    ``web/en``, to its weight among its siblings (1 if absent, 0 excludes
    it).  ``share`` is the wanted size in proportion to the input's tokens.

    Null levels form a node ``unknown``.  A leaf's last document may go over
    its budget.  Rows alike in key and text share a place in the order, so
    they are taken together.  Texts without tokens come with whole epochs.
    The new columns are ``mix_*`` and ``copies``; others stay as they are.
    """
    names = [f"mix_{x}" for x in levels]
    placed = docs.withColumns({f"mix_{x}": F.coalesce(c.cast("string"), F.lit("unknown")) for x, c in levels.items()})
    placed = placed.withColumn("mix_key", F.xxhash64(F.lit(seed), docs[key], F.coalesce(docs[text].cast("string"), F.lit(""))))
    sizes = staged(placed.select(*names, "mix_key", tokens(docs[text]).alias("tokens")))
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    plan = budgets(leaves, names, weights, share, epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    plan = staged(plan.withColumn("copies", whole.cast("int")).withColumn(
        "missing", F.greatest(F.lit(0.0), F.col("budget") - F.col("copies") * F.col("tokens"))))

    # The place of a document in its leaf's unfinished epoch: 62 seeded bits.
    place = F.shiftrightunsigned(F.xxhash64("mix_key", "copies"), 2)
    cell = lambda step: F.shiftright(F.col("place"), 62 - CELL_BITS * step)
    wanted = plan.where("missing >= 1").drop("tokens", "budget")
    rows = sizes.join(wanted, names).withColumn("place", place)
    first = staged(_cut(
        rows.groupBy(*names, "copies", "missing", cell(1).alias("cell1")).agg(F.sum("tokens").alias("tokens")), names, "cell1"))
    rows = sizes.join(first, names).withColumn("place", place).where(cell(1) == F.col("cell1"))
    second = staged(_cut(
        rows.groupBy(*names, "copies", "missing", cell(2).alias("cell2")).agg(F.sum("tokens").alias("tokens")), names, "cell2"))
    rows = sizes.join(second, names).withColumn("place", place).where(cell(2) == F.col("cell2"))
    last = _cut(rows.groupBy(*names, "copies", "missing", "place").agg(F.sum("tokens").alias("tokens")), names, "place")

    cuts = staged(plan.select(*names, F.col("copies").alias("mix_copies")).join(
        last.select(*names, F.col("place").alias("mix_last")), names, "left"))
    place = F.shiftrightunsigned(F.xxhash64("mix_key", "mix_copies"), 2)
    extra = F.when(place <= F.col("mix_last"), 1).otherwise(0)
    taken = placed.drop("mix_copies", "mix_last").join(cuts, names, "left")
    return taken.withColumn("copies", F.col("mix_copies") + extra).drop("mix_copies", "mix_last", "mix_key")


def repeated(mixed: DataFrame) -> DataFrame:
    """One row for each time that a document is taken, without the columns of the mixture."""
    rows = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.drop("copy", "copies", *[c for c in mixed.columns if c.startswith("mix_")])
