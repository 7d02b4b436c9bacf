"""Batch-versioned tables written by streaming sinks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.sources.files import path_exists

_VERSION = re.compile(r"batch=(\d+)$")
#: The most keys that are sent to every task, through the driver.
BROADCAST_KEYS = 200_000


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a complete folder (one holding ``_SUCCESS``) under ``path``."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(hpath):
        m = _VERSION.search(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


class AppendLog:
    """A table growing by one folder per batch: ``<path>/batch=<id>``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def before(self, batch_id: int) -> DataFrame:
        """Rows appended by batches earlier than ``batch_id``."""
        done = [b for b in committed_batches(self.spark, self.path) if b < batch_id]
        if not done:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/batch={b}" for b in done]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def table(self) -> DataFrame:
        return self.before(1 << 62)


class VersionedTable:
    """A table replaced by each batch: version ``batch=<id>`` is the whole table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def before(self, batch_id: int) -> DataFrame:
        done = [b for b in committed_batches(self.spark, self.path) if b < batch_id]
        if not done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={done[-1]}")

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def table(self) -> DataFrame:
        return self.before(1 << 62)


def new_keys_only(batch: DataFrame, stored: DataFrame, key: str | list[str],
                  broadcast_limit: int = BROADCAST_KEYS) -> DataFrame:
    """Rows of ``batch`` whose ``key`` (one column or several) is not yet in ``stored``.

    When the batch has at most ``broadcast_limit`` distinct keys they are
    broadcast and matched against the stored keys where those are read, so
    the stored side (which grows with every batch) is scanned but never
    shuffled; only the few matches meet the batch.  Larger batches use an
    ordinary anti join.
    """
    cols = [key] if isinstance(key, str) else list(key)
    keys = batch.select(*cols).distinct()
    if keys.limit(broadcast_limit + 1).count() > broadcast_limit:
        return batch.join(stored.select(*cols), cols, "left_anti")
    present = stored.select(*cols).join(F.broadcast(keys), cols, "left_semi").distinct()
    return batch.join(F.broadcast(present), cols, "left_anti")


def null_safe_anti_join(new: DataFrame, seen: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``new`` equal to no row of ``seen`` in ``columns`` (null equals null)."""
    s = seen.select(*[F.col(c).alias(f"__seen_{c}") for c in columns])
    cond = [F.col(c).eqNullSafe(F.col(f"__seen_{c}")) for c in columns]
    return new.join(s, cond, "left_anti")
