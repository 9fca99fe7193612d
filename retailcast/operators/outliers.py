"""Per-store sales fences and the outlier filter.

The q-quantile of n sorted values is the value at zero-based position
``floor((n - 1)·q + 0.5)`` ("nearest"), so [1, 2, 3, 4] has quartiles 2
and 3.  Spark's ``percentile`` interpolates and ``percentile_disc`` rounds
the other way, so the exact fences rank values themselves.

Ranking never puts a whole group in one task: values are range
partitioned on (group, value), so a hot store's values spread over many
tasks.  Each task numbers its own rows, and a small table of per-task
group counts turns those numbers into ranks within the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailcast.session import broadcast_if_small, ensure_checkpoint_dir, stored

# Fence width in interquartile ranges used by the sales model.
IQR_MULTIPLIER = 3.5

FENCE_COLUMNS = ("n_values", "q1", "q3", "iqr", "lower_bound", "upper_bound")


def _position(n, q: float):
    return F.floor((n - 1) * F.lit(q) + F.lit(0.5)).cast("bigint")


def _with_bounds(df: DataFrame, group: list[str], k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return df.select(
        *group,
        F.col("n_values").cast("bigint"),
        "q1", "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_bound"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_bound"),
    )


def _values(df: DataFrame, group: list[str], field: str) -> DataFrame:
    rows = df
    for c in (*group, field):
        rows = rows.where(F.col(c).isNotNull())
    return rows.select(*group, F.col(field).cast("double").alias("_v"))


def exact_quantiles(
    df: DataFrame,
    group: list[str],
    field: str,
    quantiles: dict[str, float],
    partitions: int | None = None,
) -> DataFrame:
    """Exact "nearest" quantiles of ``field`` per group, plus ``n_values``.

    The ranked values are stored, so both passes over them see the same
    partitioning and row numbers.  The wanted ranks, a few per group, are
    sent to the values, which are not shuffled again.
    """
    spark = df.sparkSession
    vals = _values(df, group, field)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        vals.repartitionByRange(parts, *group, "_v")
        .sortWithinPartitions(*group, "_v")
        .select(*group, "_v", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    )
    ensure_checkpoint_dir(spark)
    ranked = stored(ranked, "ranked_values")
    chunks = ranked.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first")
    )
    w_before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group)
    chunks = chunks.select(
        "_pid", *group, "_c", "_first",
        F.coalesce(F.sum("_c").over(w_before), F.lit(0)).alias("_off"),
        F.sum("_c").over(w_all).alias("n_values"),
    )
    targets = chunks.select(
        *group, "_c", "_first", "_off", "n_values",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("_q"), _position(F.col("n_values"), q).alias("_pos"))
                      for name, q in quantiles.items()])
        ).alias("_t"),
    ).where((F.col("_t._pos") >= F.col("_off")) & (F.col("_t._pos") < F.col("_off") + F.col("_c")))
    targets = targets.select(
        *group, "n_values", F.col("_t._q").alias("_q"),
        (F.col("_first") + F.col("_t._pos") - F.col("_off")).alias("_mid"),
    )
    picked = ranked.select("_mid", "_v").join(broadcast_if_small(targets.checkpoint()), "_mid")
    return picked.groupBy(*group, "n_values").agg(
        *[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in quantiles]
    ).checkpoint()


def store_sales_fences(
    grain: DataFrame,
    seg: tuple[str, ...] = ("subgroup",),
    field: str = "total_sales",
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Quartiles of ``field`` per segment and store, and fences k IQRs outside them."""
    group = [*seg, "store_id"]
    q = exact_quantiles(grain, group, field, {"q1": 0.25, "q3": 0.75})
    return _with_bounds(q, group, k)


# Even steps at which one sketch reads a group's distribution, and the sketch's accuracy.
SKETCH_STEPS = 400
SKETCH_ACCURACY = 10_000


def approx_store_sales_fences(
    grain: DataFrame,
    seg: tuple[str, ...] = ("subgroup",),
    field: str = "total_sales",
    k: float = IQR_MULTIPLIER,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Fences whose quartiles are within a rank error of 1 % of the group size.

    One ``percentile_approx`` per group, whatever its size, gives the values
    at even steps; the step in the middle of the wanted position is taken.
    Aggregation is partial, so no group is ever gathered.
    """
    group = [*seg, "store_id"]
    steps = F.array(*[F.lit(i / SKETCH_STEPS) for i in range(SKETCH_STEPS + 1)])
    sketch = _values(grain, group, field).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_values"), F.percentile_approx("_v", steps, accuracy).alias("_at"))

    def quartile(q: float) -> F.Column:
        middle = (_position(F.col("n_values"), q) + 0.5) / F.col("n_values")
        return F.get("_at", F.round(middle * SKETCH_STEPS).cast("int"))

    return _with_bounds(sketch.select(*group, "n_values", quartile(0.25).alias("q1"), quartile(0.75).alias("q3")), group, k)


def filter_outliers(
    grain: DataFrame,
    fences: DataFrame,
    seg: tuple[str, ...] = ("subgroup",),
    field: str = "total_sales",
) -> DataFrame:
    """Rows whose ``field`` lies inside their store's fences, bounds included.

    Rows with a null segment, store or value are removed.
    """
    group = [*seg, "store_id"]
    f = broadcast_if_small(fences.select(*group, "lower_bound", "upper_bound"))
    kept = grain.join(f, group).where(F.col(field).between(F.col("lower_bound"), F.col("upper_bound")))
    return kept.select(*grain.columns)


def outlier_report(
    grain: DataFrame,
    filtered: DataFrame,
    seg: tuple[str, ...] = ("subgroup",),
) -> DataFrame:
    """Rows before and removed per segment, and the share removed in percent."""
    before = grain
    for c in seg:
        before = before.where(F.col(c).isNotNull())
    b = before.groupBy(*seg).agg(F.count(F.lit(1)).alias("rows_before"))
    a = filtered.groupBy(*seg).agg(F.count(F.lit(1)).alias("_after"))
    out = b.join(a, list(seg), "left")
    removed = F.col("rows_before") - F.coalesce(F.col("_after"), F.lit(0))
    return out.select(
        *seg,
        F.col("rows_before").cast("bigint"),
        removed.cast("bigint").alias("rows_removed"),
        F.when(F.col("rows_before") > 0, 100.0 * removed / F.col("rows_before"))
        .otherwise(F.lit(0.0))
        .alias("pct_removed"),
    )


def sku_price_bounds(txn: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Quartiles of each article's prices, and bounds k interquartile ranges outside them.  NaN is no price."""
    priced = txn.where(~F.isnan("PRICE"))
    return _with_bounds(exact_quantiles(priced, ["SKU"], "PRICE", {"q1": 0.25, "q3": 0.75}), ["SKU"], k)


def judge_prices(txn: DataFrame, bounds: DataFrame) -> DataFrame:
    """Sale lines with ``_side``: -1 below their article's price bounds, 1 above, else 0.

    A price on a bound is inside, and a line without a price is no outlier.
    """
    b = bounds.select(F.col("SKU").alias("_sku"), "lower_bound", "upper_bound")
    side = F.when(F.isnan("PRICE"), 0).when(F.col("PRICE") < F.col("lower_bound"), -1).when(F.col("PRICE") > F.col("upper_bound"), 1)
    return txn.join(b, F.col("SKU") == F.col("_sku"), "left").select(*txn.columns, F.coalesce(side, F.lit(0)).alias("_side"))


def sku_price_report(judged: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each article's bounds with its lines outside them and their sales."""
    found = judged.where("_side <> 0").groupBy("SKU").agg(
        F.count_if(F.col("_side") < 0).alias("low_lines"), F.count_if(F.col("_side") > 0).alias("high_lines"),
        F.sum("TOTAL_SALES").alias("outlier_sales"))
    return bounds.join(found, "SKU", "left").select(
        "SKU", F.col("n_values").alias("n_prices"), "q1", "q3", "lower_bound", "upper_bound",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("low_lines", "high_lines")],
        F.coalesce("outlier_sales", F.lit(0.0)).alias("outlier_sales"))
