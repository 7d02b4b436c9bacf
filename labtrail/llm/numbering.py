"""Gapless row numbers within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, the same in every run.

    Each group is cut into SLICES slices by a hash of the ``order`` columns.
    Rows are numbered inside their slice; the counts of the earlier slices, one
    small row per slice, shift them.  Rows equal in all of ``order`` are
    interchangeable.  ``group`` must not be null.
    """
    sliced = rows.withColumn("_slice", _slice(order))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_part")).count()
        .select("_group", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_shift"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    return (
        sliced.withColumn("_inside", inside - 1)
        .join(shifts, (F.col(group) == F.col("_group")) & (F.col("_slice") == F.col("_part")))
        .withColumn(name, F.col("_inside") + F.col("_shift"))
        .drop("_slice", "_inside", "_group", "_part", "_shift")
    )


def _slice(order: list[str]) -> Column:
    return F.pmod(F.xxhash64(*order), F.lit(SLICES)).cast("int")
