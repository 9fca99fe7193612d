"""Data-quality reports on the raw extracts.

Each report is one pass over the sale lines with size-checked broadcast
joins to the small master tables, then a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.functions.dates import (
    flexible_date,
    flexible_date_ambiguous,
    flexible_date_format,
    iso_date,
)
from retailcast.session import broadcast_if_small, ensure_checkpoint_dir

QUALITY_CHECKS: tuple[str, ...] = (
    "bad_date", "repeated_line", "unknown_store", "unknown_sku", "subgroup_mismatch",
    "null_price", "null_quantity", "null_total_sales", "negative_quantity", "id_mismatch",
)

# A hash takes 8 bytes, so more of them are broadcast than rows of a dimension.
REPEATED_HASHES = 10_000_000


def _flag_known(txn: DataFrame, stores: DataFrame | None, master: DataFrame) -> DataFrame:
    skus = broadcast_if_small(master.select(F.col("sku").alias("_k_sku")).where(F.col("_k_sku").isNotNull()).distinct())
    pairs = broadcast_if_small(
        master.select(F.col("sku").alias("_p_sku"), F.col("subgroup").alias("_p_sub"))
        .where(F.col("_p_sku").isNotNull() & F.col("_p_sub").isNotNull())
        .distinct()
        .withColumn("_pair_known", F.lit(True))
    )
    out = txn
    if stores is not None:
        store_ids = broadcast_if_small(
            stores.select(F.col("STORE_ID").alias("_k_store")).where(F.col("_k_store").isNotNull()).distinct()
        )
        out = out.join(store_ids, out["STORE_ID"] == store_ids["_k_store"], "left")
    else:
        out = out.withColumn("_k_store", F.lit(None).cast("string"))
    out = out.join(skus, out["SKU"] == skus["_k_sku"], "left")
    out = out.join(pairs, (out["SKU"] == pairs["_p_sku"]) & (out["SUBGROUP"] == pairs["_p_sub"]), "left")
    return out.select(
        *txn.columns,
        F.col("_k_store").isNotNull().alias("_store_known"),
        F.col("_k_sku").isNotNull().alias("_sku_known"),
        F.coalesce(F.col("_pair_known"), F.lit(False)).alias("_pair_known"),
    )


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Rows that occur ``_n`` > 1 times, each once; nulls are equal.

    Only hashes of all rows are shuffled.  Whole rows are compared where a
    hash repeats; up to ``REPEATED_HASHES`` of these go to every task, so the
    rows stay where they are.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    twice = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint()
    found = hashed.join(broadcast_if_small(twice, REPEATED_HASHES), "_hash", "left_semi").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return found.where("_n > 1")


def sale_line_quality_report(txn: DataFrame, stores: DataFrame, master: DataFrame) -> DataFrame:
    """Number of sale lines failing each check; a line may fail several.

    ``id_mismatch`` compares the composite id with store, subgroup and
    date text joined by underscores, a null part written as empty text.
    """
    flagged = _flag_known(txn, stores, master)
    expected_id = F.concat_ws(
        "_", F.coalesce("STORE_ID", F.lit("")), F.coalesce("SUBGROUP", F.lit("")), F.coalesce("DATE", F.lit(""))
    )
    checks = {
        "bad_date": iso_date(F.col("DATE")).isNull(),
        "unknown_store": ~F.col("_store_known"),
        "unknown_sku": ~F.col("_sku_known"),
        "subgroup_mismatch": F.col("_sku_known") & ~F.col("_pair_known"),
        "null_price": F.col("PRICE").isNull(),
        "null_quantity": F.col("QUANTITY").isNull(),
        "null_total_sales": F.col("TOTAL_SALES").isNull(),
        "negative_quantity": F.col("QUANTITY") < 0,
        "id_mismatch": ~F.col("STORE_SUBGROUP_DATE_ID").eqNullSafe(expected_id),
    }
    counts = flagged.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("line_count")) for n in checks])
    )
    per_check = counts.select(stacked.alias("x")).select("x.check", "x.line_count")
    repeats = (
        repeated_rows(txn)
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("line_count"))
        .select(F.lit("repeated_line").alias("check"), "line_count")
    )
    return per_check.unionByName(repeats)


def sku_subgroup_mismatches(txn: DataFrame, master: DataFrame) -> DataFrame:
    """Lines of a known SKU whose subgroup is not listed for it in the master."""
    flagged = _flag_known(txn, None, master)
    bad = flagged.where(F.col("_sku_known") & ~F.col("_pair_known"))
    counts = bad.groupBy("SKU", F.col("SUBGROUP").alias("line_subgroup")).agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count")
    )
    listed = master.where(F.col("sku").isNotNull()).groupBy(F.col("sku").alias("_m_sku")).agg(
        F.array_sort(F.collect_set("subgroup")).alias("master_subgroups")
    )
    return counts.join(listed, counts["SKU"] == listed["_m_sku"]).select(
        "SKU", "line_subgroup", "master_subgroups", "line_count"
    )


def sku_multi_price_groups(groups: DataFrame, txn: DataFrame) -> DataFrame:
    """SKUs with two or more price-group rows, and their sale lines."""
    multi = groups.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.array_sort(F.collect_set("price_group_id")).alias("price_group_ids"),
        F.count(F.lit(1)).cast("bigint").alias("group_rows"),
    ).where(F.col("group_rows") >= 2)
    keys = broadcast_if_small(multi.select(F.col("sku").alias("_line_sku")))
    lines = (
        txn.select(F.col("SKU").alias("_line_sku"))
        .join(keys, "_line_sku")
        .groupBy("_line_sku")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    out = multi.join(lines, multi["sku"] == lines["_line_sku"], "left")
    return out.select(
        "sku", "price_group_ids", "group_rows",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("line_count"),
    )


def closed_store_forecast_ids(id_parts: DataFrame, stores: DataFrame) -> DataFrame:
    """Ids whose store closed on or before the id's date."""
    closed = stores.select(
        F.col("STORE_ID").alias("_sid"), flexible_date(F.col("CLOSEDATE")).alias("closedate")
    ).where(F.col("closedate").isNotNull())
    ids = id_parts.where(F.col("date").isNotNull())
    out = ids.join(broadcast_if_small(closed), ids["store_id"] == F.col("_sid"))
    return out.where(F.col("closedate") <= F.col("date")).select(
        "STORE_SUBGROUP_DATE_ID", "store_id", "date", "closedate"
    )


def store_date_parse_report(stores: DataFrame) -> DataFrame:
    """How each store's opening and closing date text was read."""
    o, c = F.col("OPENDATE"), F.col("CLOSEDATE")
    return stores.select(
        "STORE_ID",
        "OPENDATE", flexible_date(o).alias("opendate"),
        flexible_date_format(o).alias("open_format"), flexible_date_ambiguous(o).alias("open_ambiguous"),
        "CLOSEDATE", flexible_date(c).alias("closedate"),
        flexible_date_format(c).alias("close_format"), flexible_date_ambiguous(c).alias("close_ambiguous"),
    )


def _norm(c) -> F.Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def customer_city_mismatches(customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Customer (city, state) spellings that only match a store after trimming and case folding."""
    pairs = customers.where(F.col("city").isNotNull() & F.col("state").isNotNull()).groupBy("city", "state").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count("loyalty_number").cast("bigint").alias("loyal_customers"),
    )
    exact = stores.select(F.col("CITY").alias("_ec"), F.col("STATE").alias("_es")).distinct()
    folded = stores.groupBy(_norm(F.col("CITY")).alias("_nc"), _norm(F.col("STATE")).alias("_ns")).agg(
        F.min("CITY").alias("store_city")
    )
    unmatched = pairs.join(
        broadcast_if_small(exact), (pairs["city"] == F.col("_ec")) & (pairs["state"] == F.col("_es")), "left_anti"
    )
    out = unmatched.join(
        broadcast_if_small(folded),
        (_norm(unmatched["city"]) == F.col("_nc")) & (_norm(unmatched["state"]) == F.col("_ns")),
    )
    return out.select("city", "state", "customers", "loyal_customers", "store_city")
