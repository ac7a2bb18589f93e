"""Shared scratch storage for jobs that must outlive a lost executor.

Long lineages (iterative algorithms, multi-report jobs) are cut by writing
intermediate results to the cluster's shared checkpoint folder, named by
the session setting ``spark.checkpoint.dir``.  Only in local mode, where one
machine runs every task, does an unset folder fall back to a temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from ``spark.checkpoint.dir``.  When it is unset and Spark runs in
    local mode (one machine, so a local folder is shared by every task), a
    fresh temporary folder is used; on a cluster an unset folder fails the
    job instead.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``; none if its folder is missing."""
    fs, p = _fs(spark, pattern)
    return [str(found.getPath()) for found in fs.globStatus(p) or []]


def visible_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Names and sizes of a folder's files that readers see."""
    fs, p = _fs(spark, path)
    found = {f.getPath().getName(): f.getLen() for f in fs.listStatus(p) if f.isFile()}
    return {name: size for name, size in found.items() if name[0] not in "._"}


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; the folder above its new place is made if missing."""
    fs, p = _fs(spark, source)
    to = _fs(spark, target)[1]
    fs.mkdirs(to.getParent())
    if not fs.rename(p, to):
        raise OSError(f"cannot rename {source} to {target}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as a table of its own under the checkpoint root and read it back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
