"""Session-level helpers shared by every job.

Intermediate and output data always go under the shared folder the cluster
names in ``spark.checkpoint.dir``, never to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The folder comes from the running context, or from the
    ``spark.checkpoint.dir`` setting, which is then applied to the context.
    A job never invents its own folder: on a cluster it must be shared
    storage, which only the deployment knows.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared "
            "folder (or call SparkContext.setCheckpointDir) before running "
            "jobs that materialize intermediate results."
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the shared checkpoint folder.

    Used for job outputs (quarantine tables, saved models, stream state) when
    the caller does not supply a destination.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/watchkit/{name}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
