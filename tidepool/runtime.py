"""Where a job keeps the files it writes.

Every job stores its tables and folders below one shared storage root. On a
cluster that root is the folder named by the session's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which all
executors can reach. Only when the session names none, as in a local test run,
a fresh local folder is created and registered as the checkpoint directory; on
a cluster that would scatter tables over the workers' disks, so it is refused.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The session's shared folder, creating a local one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp")))
    return sc.getCheckpointDir().rstrip("/")


def run_tag() -> str:
    """A short unique suffix that keeps table and folder names of one run apart."""
    return uuid.uuid4().hex[:10]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder URI below the storage root that no earlier run has used."""
    return f"{storage_root(spark)}/{label}-{run_tag()}"
