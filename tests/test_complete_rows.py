"""Models that learn from complete rows, and how long they are boosted."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from retailcast.operators import forecast as fc
from retailcast.plans.context import Inputs


def test_boosting_survives_a_flat_stretch():
    flat = [5.0, 5.0, 5.1, 4.0, 4.0, 4.0, 4.0]
    assert fc.stopping_round(flat, 3) == 7
    assert fc.stopping_round(flat, 2) == 3
    assert fc.stopping_round(flat, 4) is None
    assert fc.stopping_round([], 1) is None


def _tables(source, target, **changed):
    """A copy of the tables in ``source`` with some of them replaced."""
    os.makedirs(target)
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in changed:
            shutil.copy(os.path.join(source, name), target)
    for name, table in changed.items():
        table.write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


@pytest.fixture(scope="module")
def few_subgroups(spark, sf_small, tmp_path_factory):
    """Two subgroups; one price is missing, and one id asks for a store that nobody knows."""
    inp = Inputs(spark, sf_small)
    kept = [r[0] for r in inp.raw("product_master").groupBy("subgroup").count().orderBy(F.desc("count"), "subgroup").limit(2).collect()]
    lines = inp.raw("txn_lines").where(F.col("SUBGROUP").isin(kept))
    lines = lines.withColumn("PRICE", F.when(F.col("TRANSACTION_ID") != lines.agg(F.min("TRANSACTION_ID")).first()[0], F.col("PRICE")))
    ids = inp.id_parts.where(F.col("subgroup").isin([*kept, "Snow Sleds"])).select("STORE_SUBGROUP_DATE_ID")
    more = spark.createDataFrame([(f"ST999999_{kept[0]}_2024-01-02",), ("unreadable",)], ids.schema)
    return _tables(sf_small, str(tmp_path_factory.mktemp("few") / "data"), txn_lines=lines, forecast_ids=ids.unionByName(more).coalesce(1))
