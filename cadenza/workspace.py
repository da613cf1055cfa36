"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor can read what another wrote and lost executors can be
replaced without losing stored layers. Each job run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for the tables jobs write")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/cadenza/{job}-{uuid.uuid4().hex}"
