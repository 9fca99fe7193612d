"""Lazily built inputs and shared intermediate tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.operators import dimensions as dims
from retailcast.operators import enrich
from retailcast.session import dataset_dir, in_small_scans, spread_if_narrow
from retailcast.sources.raw import RAW_TABLES, read_raw, table_path


class Inputs:
    """Raw extracts of ``data_dir`` and the dimensions built from them.

    Every attribute is a lazy DataFrame; nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = in_small_scans(spark)
        self.data_dir = data_dir
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name, self.fmt)

    def out(self, *parts: str) -> str:
        """Output path of a derived table of this data folder."""
        return dataset_dir(self.spark, self.data_dir, *parts)

    @cached_property
    def version(self) -> str:
        """A digest of the names, sizes and times of all input files.

        It changes when data in the same folder does, so nothing learned
        from old data is taken for new.
        """
        paths = [table_path(self.data_dir, name, self.fmt) for name in RAW_TABLES]
        files = self.spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
        digest = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns)), F.sum("length")).first()
        return "-".join(map(str, digest))

    @cached_property
    def txn_in_file_order(self) -> DataFrame:
        """Sale lines exactly as scanned, in file (arrival) order."""
        return self.raw("txn_lines")

    @cached_property
    def txn(self) -> DataFrame:
        """Sale lines spread over the cluster's cores (row order not kept)."""
        return spread_if_narrow(self.txn_in_file_order)

    @cached_property
    def stores(self) -> DataFrame:
        return self.raw("store_master")

    @cached_property
    def clusters(self) -> DataFrame:
        return self.raw("store_clusters")

    @cached_property
    def master(self) -> DataFrame:
        return self.raw("product_master")

    @cached_property
    def groups(self) -> DataFrame:
        return self.raw("product_groups")

    @cached_property
    def customers(self) -> DataFrame:
        return self.raw("customer_data")

    @cached_property
    def ids(self) -> DataFrame:
        return self.raw("forecast_ids")

    @cached_property
    def store_dim(self) -> DataFrame:
        return dims.store_dimension(self.stores, self.clusters)

    @cached_property
    def product_dim(self) -> DataFrame:
        return dims.product_dimension(self.master, self.groups)

    @cached_property
    def loyalty(self) -> DataFrame:
        return dims.city_loyalty_counts(self.customers)

    @cached_property
    def wide(self) -> DataFrame:
        return enrich.wide_sales_features(self.txn, self.store_dim, self.product_dim, self.loyalty)

    @cached_property
    def id_parts(self) -> DataFrame:
        return dims.horizon_id_parts(self.ids)

    @cached_property
    def horizon(self) -> DataFrame:
        return enrich.horizon_features(self.id_parts, self.store_dim, self.loyalty)
