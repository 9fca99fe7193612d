"""Declared schemas of the raw retail extracts and their readers.

The extracts are read with an explicit schema, never an inferred one:
inference scans the data and can change a column's type between
deliveries.  Column names are kept exactly as delivered (upper case in
the sale lines and stores, lower case in the product tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


def _doubles(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.DoubleType(), True) for n in names]


RAW_SCHEMAS: dict[str, T.StructType] = {
    "txn_lines": T.StructType(
        _strings("TRANSACTION_ID", "DATE", "STORE_ID", "SKU", "SUBGROUP", "STORE_SUBGROUP_DATE_ID")
        + _doubles("PRICE", "QUANTITY", "TOTAL_SALES")
    ),
    "store_master": T.StructType(
        _strings(
            "STORE_ID", "STORE_NAME", "BRAND", "ADDRESS1", "ADDRESS2", "CITY", "STATE",
            "ZIP", "STORE_TYPE", "REGION", "OPENDATE", "CLOSEDATE",
        )
    ),
    "store_clusters": T.StructType(_strings("STORE_ID", "STORE_NAME", "BRAND", "CLUSTER")),
    "product_master": T.StructType(
        _strings("sku", "product_name", "subgroup", "category", "group", "brand")
        + _doubles("base_price", "costos")
    ),
    "product_groups": T.StructType(
        _strings("sku", "product_name", "price_group_id", "price_group_name", "group_type")
    ),
    "customer_data": T.StructType(
        _strings("customer_id", "city", "state", "zip", "loyalty_number")
    ),
    "forecast_ids": T.StructType(_strings("STORE_SUBGROUP_DATE_ID")),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with its declared schema.

    ``fmt`` is ``"parquet"`` or ``"csv"`` (header row, no inference).
    """
    schema = RAW_SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return spark.read.csv(path, header=True, schema=schema, mode="PERMISSIVE")
    return spark.read.schema(schema).parquet(path)


def load_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All raw extracts of ``data_dir`` as a name -> DataFrame mapping."""
    return {name: read_raw(spark, data_dir, name, fmt) for name in RAW_TABLES}
