"""Intermediate tables of the corpus operators, written to the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from retailcast.session import ensure_checkpoint_dir, shared_dir

ROW_GROUP_BYTES = 16 << 20  # what each writing task holds in memory


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df`` as it is, after bounding by bytes what its session sends to Python at a time.

    Texts can be long, so a bound in rows alone lets a batch outgrow a worker's memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return df


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on the plan that made it, survives the
    loss of executors, and has a known size, from which Spark chooses joins.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a small table, removed once nothing refers to it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
