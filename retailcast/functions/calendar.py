"""Calendar features of a date column."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day index origin of the feature tables.
ORIGIN_DATE = "2021-01-01"

# Season names, as they appear in the feature tables (winter, spring,
# summer, autumn), and their ordinal codes for the models.
WINTER, SPRING, SUMMER, AUTUMN = "Invierno", "Primavera", "Verano", "Otoño"
SEASON_ORDER: tuple[str, ...] = (SPRING, SUMMER, AUTUMN, WINTER)

# Periods of the cyclic encodings: day of month, ISO weekday, month.
DAY_PERIOD, WEEKDAY_PERIOD, MONTH_PERIOD = 31, 7, 12


def iso_weekday(d: Column) -> Column:
    """Monday 1 ... Sunday 7."""
    return F.weekday(d) + 1


def season(d: Column) -> Column:
    """Winter 21 Dec-19 Mar, spring 20 Mar-20 Jun, summer 21 Jun-21 Sep, else autumn.

    A null date gives a null season.
    """
    md = F.month(d) * 100 + F.dayofmonth(d)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when((md >= 1221) | (md <= 319), WINTER)
        .when(md <= 620, SPRING)
        .when(md <= 921, SUMMER)
        .otherwise(AUTUMN)
    )


def days_since(d: Column, origin: str = ORIGIN_DATE) -> Column:
    """Whole days from ``origin`` to ``d`` (negative before it), as bigint."""
    return F.date_diff(d, F.to_date(F.lit(origin))).cast("bigint")


def years_since(d: Column, opened: Column) -> Column:
    """floor(days from ``opened`` to ``d`` / 365); negative before opening."""
    return F.floor(F.date_diff(d, opened) / F.lit(365.0)).cast("bigint")


def _cyc(v: Column, period: int, fn) -> Column:
    return fn(F.lit(2.0 * math.pi) * v / F.lit(float(period)))


def calendar_columns(d: Column, origin: str = ORIGIN_DATE) -> dict[str, Column]:
    """Day parts, season, cyclic encodings and day index of ``d``, in table order."""
    day, wd, month = F.dayofmonth(d), iso_weekday(d), F.month(d)
    return {
        "day": day.cast("int"),
        "weekday": wd.cast("int"),
        "month": month.cast("int"),
        "year": F.year(d).cast("int"),
        "estacion": season(d),
        "day_sin": _cyc(day, DAY_PERIOD, F.sin),
        "day_cos": _cyc(day, DAY_PERIOD, F.cos),
        "weekday_sin": _cyc(wd, WEEKDAY_PERIOD, F.sin),
        "weekday_cos": _cyc(wd, WEEKDAY_PERIOD, F.cos),
        "month_sin": _cyc(month, MONTH_PERIOD, F.sin),
        "month_cos": _cyc(month, MONTH_PERIOD, F.cos),
        "days_since_start": days_since(d, origin),
    }


CALENDAR_COLUMNS: tuple[str, ...] = (
    "day", "weekday", "month", "year", "estacion", "day_sin", "day_cos",
    "weekday_sin", "weekday_cos", "month_sin", "month_cos", "days_since_start",
)


def season_code(s: Column) -> Column:
    """Spring 0, summer 1, autumn 2, winter 3; other values null."""
    levels = F.array(*[F.lit(x) for x in SEASON_ORDER])
    pos = F.array_position(levels, s)
    return F.when(pos > 0, (pos - 1).cast("double"))
