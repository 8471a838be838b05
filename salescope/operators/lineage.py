"""Cutting a plan's lineage at a durable copy."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and every executor can reach: the session's
    ``spark.checkpoint.dir`` or, where that is unset, one in its warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    return folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in :func:`shared_folder` and
    read it back: columnar, so later readers load only the columns they use,
    and safe from lost executors."""
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Worth it when several later stages would each recompute the same
    expensive input (for example several range partitionings of one table,
    each of which samples its input first).  After a lost executor, work
    resumes from the checkpoint files instead of the whole upstream plan.
    The folder is :func:`shared_folder`.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)
