"""Aggregations of the wide table to model and report grains.

All of them are plain ``groupBy`` aggregations: Spark aggregates each
task's rows before the shuffle, so a hot store (one store can hold a
large share of all lines) is reduced to one row per group and task
before any data moves.  Null keys form groups of their own.

Day parts, season and cyclic encodings follow from the date.  They are
worked out after grouping, so that only the date is grouped and shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.functions.calendar import CALENDAR_COLUMNS, ORIGIN_DATE, calendar_columns
from retailcast.functions.prices import ratio
from retailcast.session import stored

# Cut-off of the price backtest and the last day of its holdout window.
BACKTEST_CUTOFF, HOLDOUT_END = "2023-01-01", "2023-01-08"

GRAIN_KEYS: tuple[str, ...] = (
    "subgroup", "region", "store_id", "cluster", "store_type", "estacion", "day",
    "days_since_start", "weekday", "month", "year", "brand_house",
)
CYCLIC: tuple[str, ...] = (
    "day_sin", "day_cos", "weekday_sin", "weekday_cos", "month_sin", "month_cos",
)
GRAIN_MEASURES: tuple[str, ...] = (
    "price", "total_sales", *CYCLIC, "loyalty_count", "non_loyalty_count", "base_price", "costos",
)


def total(c: str) -> Column:
    """Sum of non-null values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def mean(c: str) -> Column:
    return F.avg(F.col(c).cast("double"))


def average_ratios() -> dict[str, Column]:
    """Price over list price and over cost, taken on the means of a grain."""
    return {"avg_price_ratio": ratio(F.col("price"), F.col("base_price")), "avg_profit_ratio": ratio(F.col("price"), F.col("costos"))}


def _grain(wide: DataFrame, keys: list[str], with_ratios: bool, sum_quantity: bool) -> DataFrame:
    averaged = ("loyalty_count", "non_loyalty_count", "base_price", "costos")
    measures = ["price", "total_sales", *(["quantity"] if sum_quantity else [])]
    # The day index stays a key, as its origin is the wide table's own.
    dated = [c for c in CALENDAR_COLUMNS if c != "days_since_start"]
    grouped = list(dict.fromkeys([*[c for c in keys if c not in dated], "date"]))
    out = wide.groupBy(*grouped).agg(
        mean("price").alias("price"), *[total(c).alias(c) for c in measures[1:]], *[mean(c).alias(c) for c in averaged])
    calendar = calendar_columns(F.col("date"))
    out = out.withColumns({c: calendar[c] for c in dated}).select(*keys, *measures, *CYCLIC, *averaged)
    if with_ratios:
        out = out.withColumns(average_ratios())
    return out


def stored_grain(grain: DataFrame, name: str) -> DataFrame:
    """``grain`` read back from files without the columns that follow from others.

    Those are worked out by the readers that need them.  The day index must
    count from ``ORIGIN_DATE``.
    """
    date = F.date_add(F.to_date(F.lit(ORIGIN_DATE)), F.col("days_since_start").cast("int"))
    follow = {c: v for c, v in (calendar_columns(date) | average_ratios()).items() if c != "days_since_start" and c in grain.columns}
    return stored(grain.drop(*follow), name).withColumns(follow).select(*grain.columns)


def training_grain(wide: DataFrame, seg_extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the sales model: one per store, calendar day and line quantity.

    Sales are summed; price, list price, cost, loyalty counts and cyclic
    features are averaged; the two ratios are taken on the means.
    """
    keys = [*GRAIN_KEYS, *seg_extra, "quantity"]
    return _grain(wide, keys, with_ratios=True, sum_quantity=False)


def backtest_grain(wide: DataFrame, cutoff: str = BACKTEST_CUTOFF) -> DataFrame:
    """``training_grain`` over history before ``cutoff``, keyed also by date and id."""
    keys = [*GRAIN_KEYS, "quantity", "date", "store_subgroup_date_id"]
    hist = wide.where(F.col("date") < F.to_date(F.lit(cutoff)))
    return _grain(hist, keys, with_ratios=True, sum_quantity=False)


def daily_actuals(wide: DataFrame) -> DataFrame:
    """True store-subgroup-day totals: sales and units summed, the rest averaged."""
    keys = [*GRAIN_KEYS, "date", "store_subgroup_date_id"]
    out = _grain(wide, keys, with_ratios=False, sum_quantity=True)
    return out.select(
        *keys, "price", "total_sales", "quantity", *CYCLIC,
        "loyalty_count", "non_loyalty_count", "base_price", "costos",
    )


def holdout_window(df: DataFrame, start: str = BACKTEST_CUTOFF, end: str = HOLDOUT_END) -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included."""
    return df.where(F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def daily_sales(wide: DataFrame, keys: tuple[str, ...] = ("date", "store_id", "subgroup")) -> DataFrame:
    """Total sales per date and any list of dimensions."""
    return wide.groupBy(*keys).agg(total("total_sales").alias("total_sales"))


def daily_region_subgroup_sales(wide: DataFrame) -> DataFrame:
    """Sales and units per date, region and subgroup (unknown stores under a null region)."""
    return wide.groupBy("date", "region", "subgroup").agg(
        total("total_sales").alias("total_sales"), total("quantity").alias("quantity")
    )


def segment_daily_series(wide: DataFrame, seg: tuple[str, ...] = ("subgroup",)) -> DataFrame:
    """Mean price, units and sales per segment and date, stores pooled.

    ``days_from_first`` counts days from the segment's first sale date,
    the origin of its seasonal price curve.
    """
    rows = wide
    for c in (*seg, "date"):
        rows = rows.where(F.col(c).isNotNull())
    daily = rows.groupBy(*seg, "date").agg(
        mean("price").alias("price"),
        total("quantity").alias("quantity"),
        total("total_sales").alias("total_sales"),
    )
    # A window over the days, as a join with their minimum would read all sale lines again.
    return daily.withColumn("first_date", F.min("date").over(Window.partitionBy(*seg))).select(
        *seg, "date", "price", "quantity", "total_sales", "first_date",
        F.date_diff("date", "first_date").cast("int").alias("days_from_first"),
    )


def daily_price_profile(series: DataFrame, seg: tuple[str, ...] = ("subgroup",)) -> DataFrame:
    """Half range, mean and first-to-last slope of each segment's daily price."""
    priced = series.where(F.col("price").isNotNull())
    out = priced.groupBy(*seg).agg(
        F.count(F.lit(1)).alias("n_days"),
        ((F.max("price") - F.min("price")) / 2.0).alias("half_range"),
        F.avg("price").alias("mean_price"),
        F.max_by("price", "days_from_first").alias("_last_p"),
        F.min_by("price", "days_from_first").alias("_first_p"),
        F.max("days_from_first").alias("_last_x"),
        F.min("days_from_first").alias("_first_x"),
    )
    slope = F.when(
        F.col("_last_x") > F.col("_first_x"),
        (F.col("_last_p") - F.col("_first_p")) / (F.col("_last_x") - F.col("_first_x")),
    ).otherwise(F.lit(0.0))
    return out.select(*seg, F.col("n_days").cast("bigint"), "half_range", "mean_price", slope.alias("slope"))


def dimension_levels(wide: DataFrame, dims: tuple[str, ...] = ("store_id", "subgroup")) -> DataFrame:
    """Every non-null level of each dimension in the whole table, with its row count."""
    stacked = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("level")) for d in dims])
        ).alias("x")
    ).select("x.dimension", "x.level")
    return (
        stacked.where(F.col("level").isNotNull())
        .groupBy("dimension", "level")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )


def daily_training_grain(wide: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Store-subgroup-day totals as model rows, with the two average ratios.

    The alternative to ``training_grain``: units are summed per day
    instead of being a key, so the model learns true daily sales.
    """
    rows = wide if cutoff is None else wide.where(F.col("date") < F.to_date(F.lit(cutoff)))
    return daily_actuals(rows).withColumns(average_ratios())
