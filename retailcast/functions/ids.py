"""The composite forecast id ``STORE_SUBGROUP_DATE``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailcast.functions.dates import iso_date


def id_parts(id_col: Column) -> dict[str, Column]:
    """Store, subgroup and date of an id split at every underscore.

    A missing piece gives null, later pieces are ignored, and the date
    must be ``YYYY-MM-DD``.  No trimming or re-casing.
    """
    parts = F.split(id_col, "_", -1)
    return {
        "store_id": F.get(parts, 0),
        "subgroup": F.get(parts, 1),
        "date": iso_date(F.get(parts, 2)),
    }


def make_id(store: Column, subgroup: Column, d: Column) -> Column:
    """Join store, subgroup and date text with underscores (null parts as empty)."""
    return F.concat_ws("_", F.coalesce(store, F.lit("")), F.coalesce(subgroup, F.lit("")), F.coalesce(d, F.lit("")))
