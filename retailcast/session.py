"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables at most this many rows are broadcast to every task;
# larger ones fall back to a shuffled join that AQE may still convert.
BROADCAST_MAX_ROWS = 2_000_000
# Bytes of column files that one task reads.  Sale lines take about a dozen bytes
# each there, but hundreds once they are grouped in memory.
SCAN_BYTES = 16 << 20


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Written intermediate tables and job outputs live below it, so they
    survive the loss of any executor.  The setting is read from the
    session; callers that run without one must set it first.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running retailcast jobs"
        )
    return path.rstrip("/")


def dataset_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder for tables derived from ``data_dir``.

    Outputs of different inputs never collide: the folder carries the
    input's base name and a short digest of its full path.
    """
    norm = data_dir.rstrip("/")
    tag = os.path.basename(norm) + "-" + hashlib.sha1(norm.encode()).hexdigest()[:8]
    return "/".join([shared_dir(spark), "retailcast", tag, *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small.

    Used for dimension tables.  A dimension that outgrows the bound is
    joined by a shuffle instead; AQE's skew handling covers hot keys.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back.

    This cuts the lineage of long plans (model features, scenario grids)
    so a lost executor only re-runs the read, not the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of its own below the shared folder and read it back.

    For tables that grow with the sales history: column files take a
    fraction of the room of a checkpoint, and readers skip columns.
    """
    return materialize(df, "/".join([shared_dir(df.sparkSession), "retailcast", "stored", name, uuid.uuid4().hex]))


def in_small_scans(spark: SparkSession) -> SparkSession:
    """``spark`` itself, after bounding what each of its tasks reads from files.

    Otherwise a task's share, and with it the memory of what it groups,
    grows with the sales history until it no longer fits and is spilled.
    """
    spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_BYTES)
    return spark


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster when its scan yields fewer partitions than cores.

    A fact table delivered as one file with one row group is read by a
    single task, and everything up to the first shuffle would run there.
    Large inputs already split into many partitions and are left as they
    are, so they pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
