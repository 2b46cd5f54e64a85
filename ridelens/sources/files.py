"""Small file-system queries through Hadoop's FileSystem API.

These run on the driver and touch only metadata (does a folder exist, which
partition folders are there), so they work the same on local disks, HDFS and
object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file holding ``text``.

    Markers are never rewritten: a second call for the same path keeps the
    first file, so recording the same completed step twice is harmless.
    """
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        return
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()

