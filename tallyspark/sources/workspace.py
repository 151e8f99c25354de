"""Where jobs keep checkpoints and intermediate tables.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``. A
local session without that setting (a laptop or a test run) gets a fresh
private folder instead; a cluster session without it is refused, since a
machine-local folder would vanish with the executor that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a private one for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that checkpoint or save intermediate "
            "tables need a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tallyspark-")
    sc.setCheckpointDir(root)
    # setCheckpointDir adds a random sub-folder; use the one Spark reports.
    return (sc.getCheckpointDir() or root).rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def require_new(spark: SparkSession, path: str) -> None:
    """Refuse to write into an output folder that already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
