"""Order-dependent deduplication: first arrival or latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def keep_first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  few_repeats: bool = False) -> DataFrame:
    """One row per key: the first under ``order``.

    ``row_number() = 1`` lets Catalyst insert a partial group limit before the
    shuffle on the keys, so repeated copies are dropped map-side.  For that
    each task sorts all it has read; with ``few_repeats`` it is left out, by
    counting the rows up to each one instead.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rank = F.count("*").over(w.rowsBetween(Window.unboundedPreceding, 0)) if few_repeats else F.row_number().over(w)
    return df.withColumn(_RANK, rank).where(F.col(_RANK) == 1).drop(_RANK)


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "arrival_seq") -> DataFrame:
    """One row per key: the earliest arrival."""
    return keep_first_by(df, keys, [F.col(order_col).asc()])


def keep_latest(df: DataFrame, keys: Sequence[str], by: str = "completed_time",
                order_col: str = "arrival_seq") -> DataFrame:
    """One row per key: the greatest ``by``; on a tie, the later arrival."""
    return keep_first_by(df, keys, [F.col(by).desc_nulls_last(), F.col(order_col).desc()])
