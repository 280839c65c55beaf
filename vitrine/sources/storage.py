"""Where jobs keep intermediate and stored data: the cluster's shared checkpoint folder.

The folder is read from the session (``spark.checkpoint.dir`` or the context's
checkpoint directory). Only a local-mode session without one gets a fresh
temporary folder; on a cluster the setting is required, since a machine-local
folder is not visible to the other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed (local mode only)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for ``parts`` (not created here)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return os.path.join(base, "vitrine", *parts)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one run of ``name``."""
    return work_dir(spark, name, uuid.uuid4().hex)
