"""Paths on the cluster's file systems (local, HDFS, object stores) via Hadoop's API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder ([] when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder the calling job created."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def version_of(spark: SparkSession, path: str) -> str:
    """Length and modification time of a file, which change when it is replaced."""
    fs, hpath = _fs_path(spark, path)
    status = fs.getFileStatus(hpath)
    return f"{status.getLen()}-{status.getModificationTime()}"
