"""Where a job may put intermediate tables.

Jobs that materialize layers between stages write them below the shared
folder the cluster names in ``spark.checkpoint.dir``; executors on any machine
can read it back after a failure.  The library never falls back to a
machine-local temporary folder: an unset checkpoint directory is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/stormlake/{label}-{uuid.uuid4().hex}"
