"""Session settings the library reads, and where it may write scratch tables.

Intermediate tables go under the folder the cluster names in
``spark.checkpoint.dir``: a shared file system every executor can reach, so a
lost executor never takes written data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Largest number of rows a join side may have to be broadcast.
BROADCAST_ROWS_KEY = "geoweave.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Where none is set, a local session gets a temporary folder; on a cluster that is an error,
    because executors could not see each other's files.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="geoweave-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: name a shared folder for checkpoints and intermediate tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/geoweave-{label}-{uuid.uuid4().hex}"


def broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
