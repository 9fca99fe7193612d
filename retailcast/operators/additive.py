"""Additive baseline over any list of dimensions.

On the grid of every date and every combination of levels, zeros included,
weekday and dimensions have proportional cell counts.  Least squares with an
intercept then needs no solver: a cell's fitted value is the sum of its
levels' means less the overall mean for every factor beyond the first, and
each mean is one sum of the observed sales over a known number of cells.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Sequence
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.functions.calendar import iso_weekday
from retailcast.operators.dimensions import date_range


def _complete(cells: DataFrame, dims: Sequence[str]) -> DataFrame:
    return cells.dropna(subset=list(dims))


def level_grid(cells: DataFrame, dims: Sequence[str], start: str, end: str) -> DataFrame:
    """Every date from ``start`` to ``end`` with every combination of the dimensions' levels.

    A level is any non-null value in ``cells``.  The result is a product by
    definition; its size follows the numbers of levels, not the sales.
    """
    grid = date_range(cells.sparkSession, start, end)
    for dim in dims:
        grid = grid.crossJoin(cells.select(dim).where(F.col(dim).isNotNull()).distinct())
    return grid


def fitted_grid(cells: DataFrame, dims: Sequence[str], fit: tuple[str, str], predict: tuple[str, str]) -> DataFrame:
    """Fitted values of the baseline on the grid of the ``predict`` dates.

    ``cells`` has ``date``, ``total_sales`` and the dimensions, with any
    number of rows a cell; those with a null dimension only lend their
    other levels.  A weekday without a day in ``fit`` gets null.  The order
    of ``dims`` changes no value.
    """
    sizes = cells.agg(*[F.count_distinct(dim).alias(dim) for dim in dims]).first()
    first, last = (dt.date.fromisoformat(d) for d in fit)
    days = Counter((first + dt.timedelta(n)).isoweekday() for n in range((last - first).days + 1))
    combinations = prod(sizes)

    sold = _complete(cells, dims).where(F.col("date").between(*(F.to_date(F.lit(d)) for d in fit)))
    factors = F.array(
        F.struct(F.lit("").alias("factor"), iso_weekday(F.col("date")).cast("string").alias("level")),
        *[F.struct(F.lit(dim).alias("factor"), F.col(dim).alias("level")) for dim in dims])
    sums = sold.select(F.explode(factors).alias("x"), "total_sales").groupBy("x.factor", "x.level").agg(F.sum("total_sales").alias("sales"))
    sums = sums.checkpoint()
    overall = sums.where("factor = ''").agg(F.coalesce(F.sum("sales"), F.lit(0.0))).first()[0]

    grid = level_grid(cells, dims, *predict)
    cells_of_day = F.create_map(*[F.lit(x) for day, n in days.items() for x in (day, float(n * combinations))])
    value = F.lit(0.0)
    for dim in ("", *dims):
        level = F.col(dim) if dim else iso_weekday(F.col("date")).cast("string")
        count = F.lit(float(days.total() * combinations / sizes[dim])) if dim and sizes[dim] else cells_of_day[iso_weekday(F.col("date")).cast("int")]
        effect = sums.where(F.col("factor") == dim).select(F.col("level").alias(f"_level_{dim}"), F.col("sales").alias(f"_sales_{dim}"))
        grid = grid.join(effect, level == F.col(f"_level_{dim}"), "left")
        value = value + F.coalesce(F.col(f"_sales_{dim}"), F.lit(0.0)) / count
    surplus = len(dims) * overall / (days.total() * combinations) if combinations else 0.0
    return grid.select("date", *dims, (value - F.lit(surplus)).alias("prediction"))


def grid_r2(cells: DataFrame, dims: Sequence[str], fit: tuple[str, str], score: tuple[str, str]) -> float | None:
    """R² of the baseline on the zero-filled grid of the ``score`` dates; None if all its cells are equal."""
    sold = _complete(cells, dims).groupBy("date", *dims).agg(F.sum("total_sales").alias("sales"))
    both = fitted_grid(cells, dims, fit, score).join(sold, ["date", *dims], "left").select(
        "prediction", F.coalesce("sales", F.lit(0.0)).alias("sales"))
    total = F.var_pop("sales") * F.count(F.lit(1))
    spread = total > 1e-12 * F.greatest(F.sum(F.col("sales") ** 2), F.lit(1.0))
    return both.agg(F.when(spread, 1 - F.sum((F.col("sales") - F.col("prediction")) ** 2) / total)).first()[0]
