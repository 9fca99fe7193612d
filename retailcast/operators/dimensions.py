"""Typed sale lines and the store, product, loyalty and calendar dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.functions.calendar import ORIGIN_DATE, calendar_columns
from retailcast.functions.dates import iso_date, flexible_date
from retailcast.functions.ids import id_parts
from retailcast.operators.ordering import with_row_position

# First and last day of the forecast horizon.
HORIZON_START, HORIZON_END = "2024-01-01", "2024-01-07"

TYPED_COLUMNS = (
    "TRANSACTION_ID", "sale_date", "STORE_ID", "SKU", "SUBGROUP", "PRICE", "QUANTITY", "TOTAL_SALES",
)


def split_sale_lines(txn: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed sale lines and the quarantined lines whose DATE cannot be read.

    Typed lines keep keys and measures unchanged, turn DATE into
    ``sale_date`` and drop the composite id; repeats stay repeated.
    Quarantined lines are returned exactly as delivered.
    """
    parsed = txn.withColumn("sale_date", iso_date(F.col("DATE")))
    typed = parsed.where(F.col("sale_date").isNotNull()).select(*TYPED_COLUMNS)
    quarantine = parsed.where(F.col("sale_date").isNull()).select(*txn.columns)
    return typed, quarantine


def sale_lines_with_id(txn: DataFrame) -> DataFrame:
    """Readable sale lines in lower-case names, keeping the composite id.

    This is the fact side of the wide table.
    """
    d = iso_date(F.col("DATE"))
    return txn.where(d.isNotNull()).select(
        F.col("STORE_SUBGROUP_DATE_ID").alias("store_subgroup_date_id"),
        d.alias("date"),
        F.col("STORE_ID").alias("store_id"),
        F.col("SUBGROUP").alias("subgroup"),
        F.col("SKU").alias("sku"),
        F.col("PRICE").alias("price"),
        F.col("QUANTITY").alias("quantity"),
        F.col("TOTAL_SALES").alias("total_sales"),
    )


STORE_DIM_COLUMNS = (
    "store_id", "store_name", "brand_house", "city", "state", "zip", "store_type", "region",
    "cluster", "opendate", "closedate",
)


def store_dimension(stores: DataFrame, clusters: DataFrame) -> DataFrame:
    """Stores left-joined to their cluster rows on the exact store id.

    A store with k cluster rows appears k times; one with none appears
    once with a null cluster.  The cluster table's own name and brand
    are discarded, addresses are dropped, BRAND becomes ``brand_house``
    and the opening and closing dates are parsed from mixed formats.
    """
    cl = clusters.select(F.col("STORE_ID").alias("_cl_store"), F.col("CLUSTER").alias("cluster"))
    return stores.join(cl, stores["STORE_ID"] == cl["_cl_store"], "left").select(
        F.col("STORE_ID").alias("store_id"),
        F.col("STORE_NAME").alias("store_name"),
        F.col("BRAND").alias("brand_house"),
        F.col("CITY").alias("city"),
        F.col("STATE").alias("state"),
        F.col("ZIP").alias("zip"),
        F.col("STORE_TYPE").alias("store_type"),
        F.col("REGION").alias("region"),
        "cluster",
        flexible_date(F.col("OPENDATE")).alias("opendate"),
        flexible_date(F.col("CLOSEDATE")).alias("closedate"),
    )


PRODUCT_DIM_COLUMNS = (
    "sku", "product_name", "subgroup", "category", "group", "brand", "base_price", "costos",
    "groups_sku", "groups_product_name", "price_group_id", "price_group_name", "group_type",
)


def product_dimension(master: DataFrame, groups: DataFrame) -> DataFrame:
    """Product master fully outer-joined to price groups on the exact SKU.

    Keys are kept apart (``sku`` from the master, ``groups_sku`` from the
    groups), null SKUs never match and fan-out is kept: a SKU in two
    price groups gives two rows.
    """
    g = groups.select(
        F.col("sku").alias("groups_sku"),
        F.col("product_name").alias("groups_product_name"),
        "price_group_id", "price_group_name", "group_type",
    )
    m = master.select("sku", "product_name", "subgroup", "category", "group", "brand", "base_price", "costos")
    return m.join(g, m["sku"] == g["groups_sku"], "full").select(*PRODUCT_DIM_COLUMNS)


def city_loyalty_counts(customers: DataFrame) -> DataFrame:
    """Loyalty members and non-members per exact (city, state).

    Null city or state is a group of its own.  The two counts add up to
    the group's row count.
    """
    return customers.groupBy("city", "state").agg(
        F.count("loyalty_number").cast("bigint").alias("loyalty_count"),
        F.count_if(F.col("loyalty_number").isNull()).cast("bigint").alias("non_loyalty_count"),
    )


def date_range(spark, start: str, end: str, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias(name)
    )


def calendar_dimension(
    txn: DataFrame,
    horizon_start: str = HORIZON_START,
    horizon_end: str = HORIZON_END,
    origin: str = ORIGIN_DATE,
) -> DataFrame:
    """Calendar features of every readable sale date plus the horizon days."""
    sale_dates = txn.select(iso_date(F.col("DATE")).alias("date")).where(F.col("date").isNotNull())
    days = sale_dates.union(date_range(txn.sparkSession, horizon_start, horizon_end)).distinct()
    cal = calendar_columns(F.col("date"), origin)
    return days.select("date", *[c.alias(n) for n, c in cal.items()])


def horizon_id_parts(ids: DataFrame) -> DataFrame:
    """Each id to forecast split into store, subgroup and date, with its file position."""
    parts = id_parts(F.col("STORE_SUBGROUP_DATE_ID"))
    return with_row_position(ids, "id_order").select(
        "STORE_SUBGROUP_DATE_ID",
        "id_order",
        parts["store_id"].alias("store_id"),
        parts["subgroup"].alias("subgroup"),
        parts["date"].alias("date"),
    )


def horizon_dates(start: str = HORIZON_START, end: str = HORIZON_END) -> list[dt.date]:
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
