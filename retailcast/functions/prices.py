"""Price, margin and seasonal-curve expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den``; a null or zero divisor gives null instead of an error."""
    return F.try_divide(num, den)


def price_features(price: Column, base: Column, cost: Column) -> dict[str, Column]:
    """Differences and ratios of the paid price against list price and cost."""
    return {
        "price_diff": price - base,
        "price_ratio": ratio(price, base),
        "profit_diff": price - cost,
        "profit_ratio": ratio(price, cost),
    }


def sinusoid(x: Column, a: Column, b: Column, c: Column, d: Column, s: Column) -> Column:
    """Seasonal curve ``A·sin(B·x + C) + D + S·x``."""
    return a * F.sin(b * x + c) + d + s * x


def curve_price(x: Column, a: Column, b: Column, c: Column, d: Column, s: Column) -> Column:
    """The curve as a price, floored at zero; null without a curve.

    ``greatest`` skips nulls, so the floor is applied only to a value.
    """
    v = sinusoid(x, a, b, c, d, s)
    return F.when(v.isNotNull(), F.greatest(F.lit(0.0), v))
