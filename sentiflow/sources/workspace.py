"""Where jobs put the files they write.

Output goes below the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh temporary folder, since a machine-local folder is not shared by
executors of a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local mode if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sentiflow-"))
    return sc.getCheckpointDir()


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder name for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "sentiflow", job, uuid.uuid4().hex)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as parquet below the checkpoint root and read it back.

    This cuts the lineage in one pass (a reliable ``checkpoint()`` computes
    its input twice unless it is cached): later steps, retries and lost
    executors start from the written files, and values such as partition
    ids computed before the write stay fixed.
    """
    path = fresh_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
