"""Session settings and shared work folders.

Jobs never create their own SparkSession; they receive one.  ``configure``
applies the settings the jobs rely on (AQE with skew-join splitting, UTC
session time, geospatial functions), and ``work_dir`` hands out fresh
folders under the cluster's shared checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_own_folders: set[str] = set()  # made in this process

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.geospatial.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job here relies on."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is only read.  In a
    local session where it is unset, a fresh folder under the system temp
    directory is used and recorded as the SparkContext checkpoint dir.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    folder = f"{checkpoint_root(spark)}/tessera/{name}"
    return claim(folder)


def claim(folder: str) -> str:
    """Note that this run makes ``folder``, whose name must be new, and return it."""
    _own_folders.add(folder)
    return folder


def made_here(folder: str) -> bool:
    return folder in _own_folders


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run made, or one inside it; refuse any other."""
    inside = any(folder == own or folder.startswith(f"{own}/") for own in _own_folders)
    if not inside or ".." in folder.split("/"):
        raise ValueError(f"{folder} was not made by this run")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by resolving the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)

