"""Folders and intermediate tables of a run, under the session's checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder.

    The checkpoint folder is the shared location the cluster names in
    ``spark.checkpoint.dir``; jobs never fall back to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return f"{root.rstrip('/')}/ledgerline/{job}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but computes the input in a single pass
    and lets later reads prune columns and push filters into the scan.
    """
    path = work_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
