"""Guards that stop a build early: required columns and non-empty input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns an operator needs."""


class EmptyInputError(ValueError):
    """Raised when a table that must have rows has none."""


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """The required column names absent from ``df``, in the order given."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or fail naming the missing columns (no Spark job)."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or fail when it has no row (reads one row at most)."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows")
    return df
