"""Vectors as whole numbers, for clustering and coding that give the same result on every machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
LIMIT = 1 << 24


def integer_vectors(vectors: DataFrame, others: list[str]) -> DataFrame:
    """The columns ``others`` and ``vector``, floor(SCALE * x) of every component x of ``embedding``.

    Rows whose embedding is null or holds null, NaN or infinity are left out.  A
    result of LIMIT or more is an error, as sums of squares could exceed 64 bits.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("embedding")))
            column = batch.column("embedding")
            values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            parents = pc.list_parent_indices(column).to_numpy()
            keep = np.ones(len(batch), bool)
            keep[parents[~np.isfinite(values)]] = False
            values = np.floor(values[keep[parents]] * SCALE)
            if np.abs(values).max(initial=0) >= LIMIT:
                raise ValueError(f"vector components of {LIMIT // SCALE} or more cannot be compared exactly")
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy()[keep])])
            whole = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.astype(np.int64)))
            yield pa.record_batch([*(batch.column(c).filter(pa.array(keep)) for c in others), whole], names=[*others, "vector"])

    kinds = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others]
    return vectors.select(*others, "embedding").mapInArrow(convert, ", ".join([*kinds, "vector array<long>"]))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of ``column`` as rows; shorter ones end in zeros."""
    sizes = pc.list_value_length(column).to_numpy()
    values = column.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(column), width)
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def add_up(groups: np.ndarray, rows: np.ndarray, totals: np.ndarray) -> None:
    """Add each row to the line of ``totals`` that ``groups`` names, after a 1 for its count."""
    np.add.at(totals[:, 0], groups, 1)
    np.add.at(totals[:, 1:], groups, rows)


def grand_totals(rows: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], lines: int, width: int) -> np.ndarray:
    """What ``add`` sums up in a table of ``lines`` times ``width``, over all ``rows``.

    Each task sends its own table, and Spark adds them up; only their sum, which
    doesn't grow with the rows, reaches the caller.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((lines, width), np.int64)
        for batch in batches:
            add(batch, totals)
        line, place = np.nonzero(totals)
        yield pa.record_batch([pa.array(line), pa.array(place), pa.array(totals[line, place])], names=["line", "place", "total"])

    result = np.zeros((lines, width), np.int64)
    for line, place, total in rows.mapInArrow(sums, "line long, place long, total long").groupBy("line", "place").agg(F.sum("total")).collect():
        result[line, place] = total
    return result


def means(totals: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Each line's sums divided by its count and rounded down; lines without rows stay as ``before``."""
    count = totals[:, :1]
    return np.where(count > 0, totals[:, 1:] // np.maximum(count, 1), before)
