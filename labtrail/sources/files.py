"""Small file-system helpers over the Hadoop FileSystem of the session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> list[tuple[str, int]]:
    """(path, length) of every file under ``folder``, hidden names included."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    it = fs.listFiles(hpath, recursive)
    out = []
    while it.hasNext():
        status = it.next()
        out.append((status.getPath().toString(), int(status.getLen())))
    return sorted(out)
