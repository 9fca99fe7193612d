"""Batch merges equal a single pass over all lines, whatever the split and re-runs."""

import tempfile

from retailcast.operators import dimensions as dims
from retailcast.operators import enrich
from retailcast.sources.raw import RAW_SCHEMAS
from retailcast.streaming.daily_sales import apply_sales_batch, read_daily_totals
from retailcast.streaming.incremental import apply_wide_batch, read_wide_table, with_partition_columns

LINES = [
    ("t1", "2023-01-01", "S1", "K1", "A", "S1_A_2023-01-01", 2.0, 1.0, 2.0),
    ("t1", "2023-01-01", "S1", "K1", "A", "S1_A_2023-01-01", 2.0, 1.0, 2.0),
    ("t2", "2023-01-02", "S1", "K2", None, "S1__2023-01-02", None, -1.0, None),
    ("t3", "2023-02-30", "S2", "K1", "A", "S2_A_2023-02-30", 1.0, 1.0, 1.0),
    ("t4", "2023-01-01", "S2", "K1", "A", "S2_A_2023-01-01", 3.0, 2.0, 6.0),
    ("t5", "2022-11-20", "S1", "K1", "A", "S1_A_2022-11-20", 2.0, 3.0, 6.0),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["txn_lines"])


def _single_pass(spark):
    rows = {}
    for _, d, store, _, sub, _, _, q, s in LINES:
        if d == "2023-02-30":
            continue
        n, qq, ss = rows.get((store, sub, d), (0, 0.0, 0.0))
        rows[(store, sub, d)] = (n + 1, qq + (q or 0.0), ss + (s or 0.0))
    return rows


def test_daily_upsert_equals_single_pass_with_late_lines_and_reruns(spark):
    table = tempfile.mkdtemp(prefix="upsert-")
    # the late line (t5) arrives last; the first batch is applied twice
    batches = [LINES[:2], LINES[2:4], LINES[4:5], LINES[5:]]
    for i, b in enumerate(batches):
        apply_sales_batch(spark, _lines(spark, b), f"b{i}", table)
    apply_sales_batch(spark, _lines(spark, batches[0]), "b0", table)
    got = {(r.store_id, r.subgroup, r.date.isoformat()): (r.line_count, r.quantity, r.total_sales)
           for r in read_daily_totals(spark, table).collect()}
    assert got == _single_pass(spark)


def test_incremental_wide_equals_full_build(spark):
    stores = spark.createDataFrame([("S1", "n", "B", None, None, "C", "X", "1", "Mall", "R", "2020-01-01", None)],
                                   RAW_SCHEMAS["store_master"])
    clusters = spark.createDataFrame([("S1", "n", "B", "CL1")], RAW_SCHEMAS["store_clusters"])
    master = spark.createDataFrame([("K1", "p", "A", "c", "g", "b", 2.0, 1.0)], RAW_SCHEMAS["product_master"])
    groups = spark.createDataFrame([("K1", "p", "PG1", "n1", "core"), ("K1", "p", "PG2", "n2", "core")],
                                   RAW_SCHEMAS["product_groups"])
    customers = spark.createDataFrame([("c1", "C", "X", "1", "L1")], RAW_SCHEMAS["customer_data"])
    sd, pd = dims.store_dimension(stores, clusters), dims.product_dimension(master, groups)
    ly = dims.city_loyalty_counts(customers)
    full = enrich.wide_sales_features(_lines(spark, LINES), sd, pd, ly)
    table = tempfile.mkdtemp(prefix="wide-")
    for i, b in enumerate([LINES[:3], LINES[3:]]):
        apply_wide_batch(spark, _lines(spark, b), f"b{i}", sd, pd, ly, table)
    apply_wide_batch(spark, _lines(spark, LINES[3:]), "b1", sd, pd, ly, table)
    inc = read_wide_table(spark, table, full.columns, with_partition_columns(full.schema))
    assert sorted(map(str, inc.collect())) == sorted(map(str, full.collect()))
