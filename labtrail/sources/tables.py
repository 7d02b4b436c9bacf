"""Table access by name under a root folder, and replacing writes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.session import use_utc

log = logging.getLogger("labtrail")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root`` (``<root>/<name>.parquet``).

    Jobs read their inputs through here, so this is also where the session
    clock is put on UTC: naive lab times are UTC instants.
    """
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None, row_group_bytes: int | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The row count is observed during the write itself (no second job).
    ``sort_by`` lays rows out in range-partitioned, sorted files so that
    Parquet statistics prune later scans on those columns.  A row group is the
    least that a task can read: ``row_group_bytes`` lets more tasks share a file.
    """
    from pyspark.sql import Observation

    if sort_by:
        df = df.repartitionByRange(*[F.col(c) for c in sort_by]).sortWithinPartitions(*sort_by)
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get.get("rows", 0))
    log.info("wrote %d rows to %s", rows, path)
    return rows


def replace_table(spark: SparkSession, df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the table as read back."""
    write_parquet(df, path, **kwargs)
    return spark.read.parquet(path)
