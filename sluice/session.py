"""Session helpers: the shared scratch location and the session time zone.

Jobs that must cut lineage or hand data between streaming queries write to
folders under the cluster's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster is a shared file system. Only when that setting is absent
and Spark runs in local mode is a private temporary folder used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory the session names, setting one only
    for a local session that has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that stage data"
        )
    local = tempfile.mkdtemp(prefix="sluice-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/sluice/{label}-{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Wall-clock times in the data are UTC; parse and render them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
