"""Reports that check the wide table, the models' coverage and the articles' margins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.functions.dates import iso_date
from retailcast.operators.grain import total
from retailcast.operators.quality import repeated_rows
from retailcast.session import broadcast_if_small

# Features of which a model knows only the levels that it has learned.
LEARNED_LEVELS = ("store_id", "region", "store_type", "brand_house", "cluster", "estacion")


def _matches(dimension: DataFrame, keys: dict[str, str], name: str) -> DataFrame:
    """How many rows of a dimension a sale line with these keys is joined to."""
    return dimension.groupBy(*[F.col(own).alias(line) for own, line in keys.items()]).agg(F.count(F.lit(1)).alias(name))


def sales_reconciliation(txn: DataFrame, store_dim: DataFrame, product_dim: DataFrame, wide: DataFrame) -> DataFrame:
    """Sales per subgroup and month in the sale lines and in the wide table, and what sets them apart.

    ``repeated_sales`` comes from lines that repeat another one in every
    column, ``fan_out_sales`` from the second and further wide rows of a
    line, which a store with several clusters or an article with several
    listings causes.  Lines with an unreadable date have a null month, and
    no wide rows.
    """
    month = F.trunc(iso_date(F.col("DATE")), "month").alias("month")
    subgroup = F.col("SUBGROUP").alias("subgroup")
    stores = _matches(store_dim, {"store_id": "STORE_ID"}, "_stores")
    products = _matches(product_dim, {"sku": "SKU", "subgroup": "SUBGROUP"}, "_products")
    lines = txn.join(broadcast_if_small(stores), "STORE_ID", "left").join(broadcast_if_small(products), ["SKU", "SUBGROUP"], "left")
    rows = F.coalesce("_stores", F.lit(1)) * F.coalesce("_products", F.lit(1))
    extra = F.when(iso_date(F.col("DATE")).isNotNull() & (rows > 1), (rows - 1) * F.col("TOTAL_SALES"))
    lines = lines.select(subgroup, month, F.col("TOTAL_SALES").alias("line_sales"), extra.alias("fan_out_sales"))
    repeated = repeated_rows(txn).select(subgroup, month, ((F.col("_n") - 1) * F.col("TOTAL_SALES")).alias("repeated_sales"))
    joined = wide.select("subgroup", F.trunc("date", "month").alias("month"), F.col("total_sales").alias("wide_sales"))
    columns = ["line_sales", "repeated_sales", "wide_sales", "fan_out_sales"]
    parts = [part.groupBy("subgroup", "month").agg(*[F.sum(c).alias(c) for c in part.columns[2:]]) for part in (lines, repeated, joined)]
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return every.groupBy("subgroup", "month").agg(*[total(c).alias(c) for c in columns])


def product_margins(txn: DataFrame, master: DataFrame) -> DataFrame:
    """Lines, units, sales and profit of every pair of article and subgroup sold or listed.

    Each line counts once.  Profit is sales less unit cost times units, over
    the lines for which all three are known.
    """
    known = F.col("TOTAL_SALES").isNotNull() & F.col("QUANTITY").isNotNull()
    sold = txn.groupBy(F.col("SKU").alias("_sku"), F.col("SUBGROUP").alias("_subgroup")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("QUANTITY").alias("units"), F.sum("TOTAL_SALES").alias("sales"),
        F.sum(F.when(known, F.col("TOTAL_SALES"))).alias("_sales"), F.sum(F.when(known, F.col("QUANTITY"))).alias("_units"))
    listed = master.groupBy("sku", "subgroup").agg(F.max("costos").alias("costos")).withColumn("in_master", F.lit(True))
    out = listed.join(sold, F.col("sku").eqNullSafe(F.col("_sku")) & F.col("subgroup").eqNullSafe(F.col("_subgroup")), "full")
    listed_pair = F.coalesce("in_master", F.lit(False))
    return out.select(
        F.when(listed_pair, F.col("sku")).otherwise(F.col("_sku")).alias("sku"),
        F.when(listed_pair, F.col("subgroup")).otherwise(F.col("_subgroup")).alias("subgroup"),
        listed_pair.alias("in_master"), "costos", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("units", "sales")], (F.col("_sales") - F.col("costos") * F.col("_units")).alias("profit"))


def _levels() -> Column:
    return F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in LEARNED_LEVELS])).alias("x")


def model_coverage(horizon: DataFrame, training: DataFrame) -> DataFrame:
    """Per subgroup to forecast and feature, the levels that no training row of the subgroup has."""
    asked = horizon.where("subgroup is not null").select("subgroup", _levels()).groupBy("subgroup", "x.feature", "x.level").agg(
        F.count(F.lit(1)).alias("rows"))
    learned = training.select("subgroup", _levels()).select("subgroup", "x.*").distinct().withColumn("learned", F.lit(True))
    both = asked.join(learned, ["subgroup", "feature", "level"], "left")
    unseen = F.col("level").isNotNull() & F.col("learned").isNull()
    return both.groupBy("subgroup", "feature").agg(
        F.sum("rows").alias("horizon_rows"), F.coalesce(F.sum(F.when(F.col("level").isNull(), F.col("rows"))), F.lit(0)).alias("null_rows"),
        F.sort_array(F.collect_list(F.when(unseen, F.col("level")))).alias("unseen_levels"),
        F.coalesce(F.sum(F.when(unseen, F.col("rows"))), F.lit(0)).alias("unseen_rows"))
