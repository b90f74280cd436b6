"""Output folders for the jobs, under the session's checkpoint directory.

On a cluster the checkpoint directory is a shared file system that every
executor can reach, so intermediate tables, sinks and streaming checkpoints
all go there. Each job run takes a fresh folder, so a run never touches
output of another run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint directory the session names.

    It is read from the running context or from `spark.checkpoint.dir`. Only
    a local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of `job`."""
    return os.path.join(checkpoint_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet at `path` and return the table read back.

    Used where one result feeds several sinks: it is computed once, and the
    written table cuts the lineage, so a lost executor never recomputes the
    job from the raw input.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
