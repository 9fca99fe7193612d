"""The wide sale-line feature table and the horizon feature table.

Both tables get their store, loyalty and calendar columns from the same
expressions, so a store and date have the same features in training and
at forecast time.  Dimensions are joined by broadcast after a size
check; the sale lines themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.functions.calendar import CALENDAR_COLUMNS, ORIGIN_DATE, calendar_columns, years_since
from retailcast.functions.prices import price_features
from retailcast.operators.dimensions import sale_lines_with_id
from retailcast.session import broadcast_if_small

WIDE_COLUMNS: tuple[str, ...] = (
    "store_subgroup_date_id", "date", "store_id", "subgroup", "price", "quantity", "total_sales",
    "store_name", "brand_house", "city", "state", "zip", "store_type", "region", "cluster",
    "opendate", "closedate", "product_name", "category", "group", "brand", "base_price", "costos",
    "price_group_id", "price_group_name", "group_type",
    *CALENDAR_COLUMNS,
    "years_since_open", "loyalty_count", "non_loyalty_count",
    "price_diff", "price_ratio", "profit_diff", "profit_ratio",
)

HORIZON_COLUMNS: tuple[str, ...] = (
    "store_subgroup_date_id", "store_id", "subgroup", "date", "brand_house", "city", "state",
    "store_type", "region", "cluster", "opendate", "closedate",
    *CALENDAR_COLUMNS,
    "years_since_open", "loyalty_count", "non_loyalty_count",
)


def _store_side(store_dim: DataFrame) -> DataFrame:
    return store_dim.withColumnRenamed("store_id", "_sd_store_id")


def _loyalty_side(loyalty: DataFrame) -> DataFrame:
    return loyalty.select(
        F.col("city").alias("_ly_city"), F.col("state").alias("_ly_state"),
        "loyalty_count", "non_loyalty_count",
    )


def _attach_store_and_loyalty(rows: DataFrame, store_dim: DataFrame, loyalty: DataFrame) -> DataFrame:
    sd = broadcast_if_small(_store_side(store_dim))
    ly = broadcast_if_small(_loyalty_side(loyalty))
    out = rows.join(sd, rows["store_id"] == sd["_sd_store_id"], "left").drop("_sd_store_id")
    out = out.join(
        ly, (out["city"] == ly["_ly_city"]) & (out["state"] == ly["_ly_state"]), "left"
    ).drop("_ly_city", "_ly_state")
    return out


def _with_calendar(df: DataFrame, origin: str) -> DataFrame:
    cal = calendar_columns(F.col("date"), origin)
    return df.withColumns(cal).withColumn("years_since_open", years_since(F.col("date"), F.col("opendate")))


def wide_sales_features(
    txn: DataFrame,
    store_dim: DataFrame,
    product_dim: DataFrame,
    loyalty: DataFrame,
    origin: str = ORIGIN_DATE,
) -> DataFrame:
    """One row per readable sale line × matching store row × matching product row.

    Stores match on the exact store id, products on the exact (subgroup,
    sku) of the master side; no match leaves the other side's columns
    null.  Repeats and fan-out stay.  Loyalty counts come from the
    store's exact city and state.
    """
    lines = sale_lines_with_id(txn)
    pd = product_dim.select(
        F.col("sku").alias("_pd_sku"), F.col("subgroup").alias("_pd_subgroup"),
        "product_name", "category", "group", "brand", "base_price", "costos",
        "price_group_id", "price_group_name", "group_type",
    )
    pd = broadcast_if_small(pd)
    out = _attach_store_and_loyalty(lines, store_dim, loyalty)
    out = out.join(
        pd, (out["subgroup"] == pd["_pd_subgroup"]) & (out["sku"] == pd["_pd_sku"]), "left"
    ).drop("_pd_sku", "_pd_subgroup", "sku")
    out = _with_calendar(out, origin)
    out = out.withColumns(price_features(F.col("price"), F.col("base_price"), F.col("costos")))
    return out.select(*WIDE_COLUMNS)


def horizon_features(
    id_parts: DataFrame,
    store_dim: DataFrame,
    loyalty: DataFrame,
    origin: str = ORIGIN_DATE,
) -> DataFrame:
    """Store, loyalty and calendar features of each id to forecast.

    ``id_parts`` is the output of ``horizon_id_parts``.  An id whose store
    is unknown keeps null store columns; an unreadable date keeps null
    calendar columns.
    """
    rows = id_parts.select(
        F.col("STORE_SUBGROUP_DATE_ID").alias("store_subgroup_date_id"),
        "store_id", "subgroup", "date",
    )
    out = _attach_store_and_loyalty(rows, store_dim, loyalty)
    out = _with_calendar(out, origin)
    return out.select(*HORIZON_COLUMNS)
