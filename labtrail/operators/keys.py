"""Surrogate keys without a single-task window.

A global ``row_number()`` puts every row in one task.  Instead the values are
range-partitioned and sorted, materialised with a reliable checkpoint so the
sampled boundaries stay fixed, and each row's key is its position inside its
partition plus the row count of all earlier partitions.  Only one number per
partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.session import checkpoint_root

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in 33 bits


def natural_order(values: DataFrame, col: str) -> list[Column]:
    """Code-point order of the text, or numeric order when every value is an integer."""
    all_int = values.agg(F.bool_and(F.col(col).rlike(INTEGER_PATTERN))).first()[0]
    if all_int:
        return [F.col(col).try_cast("decimal(38,0)"), F.col(col)]
    return [F.col(col)]


def _partition_offsets(numbered: DataFrame, pos: str) -> Column:
    """Rows in all earlier partitions, looked up by the partition bits of ``pos``."""
    pid = F.shiftright(F.col(pos), _ROW_BITS)
    counts = dict(numbered.groupBy(pid.alias("pid")).count().collect())
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return F.lit(0).cast("bigint")
    table = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    return F.element_at(table, (pid + 1).cast("int"))


def dense_keys(values: DataFrame, key: str, order: Sequence[Column] | None = None,
               start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``key`` = start, start+1, ... over ``values``.

    With ``order`` the keys follow it (ties are broken by the input, so give a
    total order); without, rows are numbered in partition order, which is
    cheaper when the assignment is open.
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    if order:
        # without a number, Spark joins small partitions, so that few values don't become hundreds of files
        number = [] if partitions is None else [partitions]
        laid_out = values.repartitionByRange(*number, *order).sortWithinPartitions(*order)
    else:
        laid_out = values
    pos = "__pos"
    numbered = laid_out.withColumn(pos, F.monotonically_increasing_id()).checkpoint(eager=True)
    offset = _partition_offsets(numbered, pos)
    row_in_part = F.col(pos).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return numbered.withColumn(key, F.lit(start).cast("bigint") + offset + row_in_part).drop(pos)


def dimension_keys(values: DataFrame, col: str, key: str) -> DataFrame:
    """Distinct non-null values of ``col`` with dense keys 1..N in natural order."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    order = natural_order(distinct, col)
    return dense_keys(distinct, key, order).select(col, key)


def append_members(existing: DataFrame, candidates: DataFrame, col: str, key: str,
                   extra: Sequence[str] = ()) -> DataFrame:
    """New rows for values of ``candidates`` not yet in ``existing``.

    Keys continue after the current maximum (0 when empty), in code-point order
    of the new values; existing rows are not touched or returned.
    """
    current_max = existing.agg(F.max(key)).first()[0] or 0
    fresh = candidates.select(col, *extra).where(F.col(col).isNotNull()).dropDuplicates([col])
    fresh = fresh.join(existing.select(col), col, "left_anti")
    return dense_keys(fresh, key, [F.col(col)], start=current_max + 1).select(key, col, *extra)
