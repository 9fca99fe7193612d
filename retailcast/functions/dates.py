"""Date text cleaning.

Sale dates arrive as ``YYYY-MM-DD`` text; store opening and closing
dates arrive in mixed formats.  Everything here is a native column
expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Patterns tried in this order by ``flexible_date`` after cleaning, with the
# name reported for each: year-month-day, day-month-year, month-day-year.
FLEXIBLE_FORMATS: tuple[tuple[str, str], ...] = (
    ("ymd", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"),
    ("dmy", r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"),
    ("mdy", r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"),
)


def iso_date(text: Column) -> Column:
    """``YYYY-MM-DD`` text to a date; anything else (or an invalid day) is null.

    Casting text of that form takes half the time of reading it by a pattern.
    """
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def clean_date_text(text: Column) -> Column:
    """Drop a trailing `` 00:00:00`` and turn ``/`` into ``-``."""
    return F.regexp_replace(F.regexp_replace(text, " 00:00:00$", ""), "/", "-")


def _candidates(text: Column) -> dict[str, Column]:
    c = clean_date_text(text)
    ymd_re, dmy_re, mdy_re = (p for _, p in FLEXIBLE_FORMATS)

    def g(pat: str, i: int) -> Column:
        return F.regexp_extract(c, pat, i)

    return {
        "ymd": F.when(c.rlike(ymd_re), _ymd(g(ymd_re, 1), g(ymd_re, 2), g(ymd_re, 3))),
        "dmy": F.when(c.rlike(dmy_re), _ymd(g(dmy_re, 3), g(dmy_re, 2), g(dmy_re, 1))),
        "mdy": F.when(c.rlike(mdy_re), _ymd(g(mdy_re, 3), g(mdy_re, 1), g(mdy_re, 2))),
    }


def flexible_date(text: Column) -> Column:
    """Parse a date written in any of the delivered formats.

    After cleaning, the text is read as year-month-day, else
    day-month-year, else month-day-year, each with a four-digit year and
    a valid calendar day.  Anything else, and null, gives null.
    """
    cand = _candidates(text)
    return F.coalesce(cand["ymd"], cand["dmy"], cand["mdy"])


def flexible_date_format(text: Column) -> Column:
    """Name of the format ``flexible_date`` used: ymd, dmy, mdy or none.

    Null text gives null.
    """
    cand = _candidates(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(cand["ymd"].isNotNull(), "ymd")
        .when(cand["dmy"].isNotNull(), "dmy")
        .when(cand["mdy"].isNotNull(), "mdy")
        .otherwise("none")
    )


def flexible_date_ambiguous(text: Column) -> Column:
    """True when the day-month and month-day readings are valid but differ."""
    cand = _candidates(text)
    both = cand["dmy"].isNotNull() & cand["mdy"].isNotNull() & (cand["dmy"] != cand["mdy"])
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(both, F.lit(False)))
