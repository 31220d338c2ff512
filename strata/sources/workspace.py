"""Durable working locations taken from the session: streaming checkpoints and staging."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    A local session without that setting uses its warehouse folder; on a cluster such a folder may
    lie on one machine only, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # a remote (Spark Connect) session has no SparkContext
            root = None
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_checkpoint(spark: SparkSession, name: str) -> str:
    """A checkpoint location of its own for one streaming query."""
    return f"{checkpoint_root(spark)}/strata-{name}-{uuid.uuid4().hex[:12]}"
