"""Small file-system helpers over the cluster's Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _located(spark, path)
    return fs.exists(p)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as programs outside Spark open it, or None where it is not on a mounted file system."""
    fs, p = _located(spark, path)
    return p.toUri().getPath() if fs.getScheme() == "file" else None


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose write has ended."""
    fs, p = _located(spark, path)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    return [name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    fs, p = _located(spark, path)
    fs.delete(p, True)
