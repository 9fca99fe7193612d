import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from retailcast.operators.ordering import with_row_position
from retailcast.plans.context import Inputs
from retailcast.sources.convert import convert_raw_tables
from retailcast.sources.raw import RAW_SCHEMAS


def test_row_positions_follow_scan_order_over_many_partitions(spark):
    df = spark.range(0, 1000, 1, numPartitions=7).withColumnRenamed("id", "v")
    rows = with_row_position(df, "pos").collect()
    assert sorted(r.pos for r in rows) == list(range(1, 1001))
    assert all(r.pos == r.v + 1 for r in rows)


def test_csv_extracts_convert_unchanged(spark):
    src, out = tempfile.mkdtemp(prefix="csv-src-"), tempfile.mkdtemp(prefix="csv-out-")
    # made-up id file with a header, as the extracts are delivered
    with open(os.path.join(src, "forecast_ids.csv"), "w") as f:
        f.write("STORE_SUBGROUP_DATE_ID\nST1_Tents_2024-01-01\nST1_Tents_2024-01-01\nbad\n")
    report = convert_raw_tables(spark, src, out, fmt="csv", tables=("forecast_ids",)).collect()
    assert [tuple(r) for r in report] == [("forecast_ids", 3, 3, 1)]
    written = spark.read.parquet(os.path.join(out, "forecast_ids"))
    assert written.schema == RAW_SCHEMAS["forecast_ids"]
    assert sorted(r[0] for r in written.collect()) == ["ST1_Tents_2024-01-01", "ST1_Tents_2024-01-01", "bad"]


def test_positions_follow_file_names_over_files_of_unequal_size(spark, tmp_path):
    sizes = {"a": 20, "b": 3000, "c": 70}
    first = 0
    for name, n in sizes.items():
        spark.range(first, first + n).coalesce(1).write.parquet(str(tmp_path / "parts" / f"part={name}"))
        first += n
    df = spark.read.parquet(str(tmp_path / "parts")).select("id")
    assert all(r.pos == r.id + 1 for r in with_row_position(df, "pos").collect())


def test_a_task_reads_a_bounded_share_of_the_sale_lines(spark, tmp_path):
    """Files count with at least 4 MB each, so that a task takes four of them, however many there are."""
    table = tmp_path / "txn_lines.parquet"
    table.mkdir()
    line = pa.table({"TRANSACTION_ID": ["T1"], "DATE": ["2021-01-01"], "STORE_ID": ["S1"]})
    for i in range(8 * spark.sparkContext.defaultParallelism):
        pq.write_table(line, table / f"{i}.parquet")
    lines = Inputs(spark, str(tmp_path)).txn_in_file_order
    assert max(r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()) <= 4
