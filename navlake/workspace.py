"""Shared working folders for job outputs, state and checkpoints.

Jobs that must materialise intermediate results (streaming checkpoints,
rewritten table versions, iteration checkpoints) put them under the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can
reach.  Each call gets a fresh sub-folder, so concurrent jobs never share one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raise when none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a folder on shared storage "
            "(e.g. HDFS or an object store) that all executors can write"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/navlake/{name}-{uuid.uuid4().hex[:12]}"
