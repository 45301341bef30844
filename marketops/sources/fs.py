"""File-system queries through Hadoop's FileSystem API, so they work on any
storage the cluster is configured for (HDFS, object stores, local files)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: a folder as is, a single file as an exact glob."""
    if is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def delete_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder recursively (callers pass only folders they created in the same run)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
