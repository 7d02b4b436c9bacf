"""The drug-inventory API feed: cleaning, typing and the latest stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.functions.parse import parse_number, parse_timestamp
from labtrail.functions.text import null_missing
from labtrail.operators.checks import require_columns, require_rows
from labtrail.operators.dedup import keep_first_by
from labtrail.operators.lab import blank_flag

# The eight data columns of the inventory feed, in header order.
INVENTORY_COLUMNS = (
    "drug_code", "drug_name", "ward", "quantity", "unit", "reorder_level",
    "expiry_date", "updated_at",
)
BIGINT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def inventory_cells(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Inventory lines with missing tokens nulled and blank lines dropped."""
    require_columns(rows, INVENTORY_COLUMNS, "inventory feed")
    cells = rows.select("arrival_seq", "source_file", *carry,
                        *[null_missing(c).alias(c) for c in INVENTORY_COLUMNS])
    return cells.where(~blank_flag(INVENTORY_COLUMNS))


def numeric_columns(cells: DataFrame) -> list[str]:
    """Columns whose non-missing values all parse as numbers (one aggregate job)."""
    checks = [
        F.coalesce(F.bool_and(F.col(c).isNull() | parse_number(c).isNotNull()), F.lit(True)).alias(c)
        for c in INVENTORY_COLUMNS
    ]
    row = cells.agg(*checks).first()
    return [c for c in INVENTORY_COLUMNS if row[c]]


def comparison_key(numeric: list[str]) -> list[Column]:
    """Columns compared numerically where the whole column is numeric, else as text."""
    return [parse_number(c) if c in numeric else F.col(c) for c in INVENTORY_COLUMNS]


def silver_inventory(rows: DataFrame) -> DataFrame:
    """Blank lines and repeats of an earlier line dropped; first arrival kept.

    A repeat equals an earlier line in all eight columns, missing equal to
    missing; wholly numeric columns compare by value, so 12 equals 12.0.
    Fails when the input or the result has no row.
    """
    require_rows(rows, "inventory feed")
    cells = inventory_cells(rows)
    key = comparison_key(numeric_columns(cells))
    kept = keep_first_by(cells, key, [F.col("arrival_seq").asc()])
    out = kept.select("arrival_seq", "source_file", *INVENTORY_COLUMNS)
    return require_rows(out, "Silver inventory")


def inferred_types(silver: DataFrame) -> list[tuple[str, str, int]]:
    """(column, type, non-null count) per data column, from one aggregate job.

    bigint when every value is an integer that fits 64 bits, double when every
    value parses as a number, else string; an all-null column is string.
    """
    aggs = []
    for c in INVENTORY_COLUMNS:
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"{c}__n"),
            F.count_if(col.isNotNull() & ~(col.rlike(BIGINT_PATTERN)
                                           & F.trim(col).try_cast("bigint").isNotNull())).alias(f"{c}__notint"),
            F.count_if(col.isNotNull() & parse_number(col).isNull()).alias(f"{c}__notnum"),
        ]
    row = silver.agg(*aggs).first()
    out = []
    for c in INVENTORY_COLUMNS:
        n = row[f"{c}__n"]
        if n == 0:
            kind = "string"
        elif row[f"{c}__notint"] == 0:
            kind = "bigint"
        elif row[f"{c}__notnum"] == 0:
            kind = "double"
        else:
            kind = "string"
        out.append((c, kind, n))
    return out


def apply_types(silver: DataFrame, types: list[tuple[str, str, int]]) -> DataFrame:
    """Cast each data column to its inferred type; no value turns null."""
    exprs = []
    for c, kind, _ in types:
        if kind == "bigint":
            exprs.append(F.trim(F.col(c)).cast("bigint").alias(c))
        elif kind == "double":
            exprs.append(parse_number(c).alias(c))
        else:
            exprs.append(F.col(c))
    keep = [c for c in silver.columns if c not in INVENTORY_COLUMNS]
    return silver.select(*keep, *exprs)


def latest_stock(silver: DataFrame) -> DataFrame:
    """Per drug and ward: the row with the latest stock count time."""
    parsed = silver.where(F.col("drug_code").isNotNull() & F.col("ward").isNotNull()).select(
        "drug_code", "ward", "drug_name", "arrival_seq",
        parse_number("quantity").alias("quantity"),
        parse_timestamp("updated_at").alias("updated_at"),
    )
    latest = keep_first_by(parsed, ["drug_code", "ward"],
                           [F.col("updated_at").desc_nulls_last(), F.col("arrival_seq").desc()])
    return latest.select("drug_code", "ward", "drug_name", "quantity", "updated_at",
                         "arrival_seq").orderBy("drug_code", "ward")


def preview(silver: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in arrival order; fails on an empty table."""
    require_rows(silver, "Silver inventory")
    return silver.orderBy("arrival_seq").limit(n)



def reorder_alerts(silver: DataFrame) -> DataFrame:
    """Drug and ward pairs whose latest reported stock is at or below the reorder level.

    The latest row per pair is the one from :func:`latest_stock`; both numbers
    must parse, otherwise the pair cannot be judged and is left out.
    """
    latest = latest_stock(silver).select("drug_code", "ward", "drug_name", "quantity",
                                         "updated_at", "arrival_seq")
    levels = silver.select("arrival_seq", parse_number("reorder_level").alias("reorder_level"))
    return (
        latest.join(levels, "arrival_seq")
        .where(F.col("quantity").isNotNull() & F.col("reorder_level").isNotNull()
               & (F.col("quantity") <= F.col("reorder_level")))
        .select("drug_code", "ward", "drug_name", "quantity", "reorder_level",
                (F.col("reorder_level") - F.col("quantity")).alias("shortfall"), "updated_at")
        .orderBy("drug_code", "ward")
    )
