"""Where jobs keep their files.

Intermediate tables (staged upserts, workspaces of ready-made runs) live in
the shared folder the cluster names in ``spark.checkpoint.dir``, never in a
machine-local temporary folder. Each run takes a fresh sub-folder, so runs
never overwrite one another and nothing needs deleting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared folder for ``purpose``."""
    return f"{shared_dir(spark)}/martlet/{purpose}-{uuid.uuid4().hex[:12]}"


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))


def mark_done(spark: SparkSession, path: str) -> None:
    """Create the empty marker file ``path`` (idempotent)."""
    fs, hpath = fs_path(spark, path)
    fs.create(hpath, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder``; empty when it does not exist."""
    fs, hpath = fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created with :func:`fresh_dir`, once nothing reads it."""
    if "/martlet/" not in path:
        raise ValueError(f"{path} is not a staging folder of this library")
    fs, hpath = fs_path(spark, path)
    fs.delete(hpath, True)
