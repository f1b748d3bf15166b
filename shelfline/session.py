"""Where jobs keep what they write: a folder under the session's checkpoint directory."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (the cluster's, never a local default).

    When the session has a checkpoint directory already (set by ``setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting) that one is used; otherwise the job cannot run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder to write tables to")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for the tables one job run writes."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
