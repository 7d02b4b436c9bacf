"""Reference SQL for DuckDB, used to test the Spark jobs.

Each query file in ``sql/`` is a final SELECT over the raw tables registered
as views under their own names; the shared steps (typing, Silver, the fact,
the date set, landing runs, run-by-run Silver) are common table expressions
prepended in dependency order.  DuckDB evaluates only those referenced.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared steps as (name, file), in dependency order.
COMMON_STEPS = (
    ("typed0", "cte_typed"),
    ("typed", "cte_typed2"),
    ("silver", "cte_silver"),
    ("fact", "cte_fact"),
    ("dim_date", "cte_dim_date"),
    ("landed", "cte_landed"),
    ("upsert", "cte_upsert"),
    ("inventory", "cte_inventory"),
)


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def reference_sql(query: str) -> str:
    """The complete DuckDB statement for ``query``."""
    return with_common_steps(_read(query))


def with_common_steps(body: str) -> str:
    """``body`` (a SELECT, or a WITH list ending in one) after the shared steps."""
    ctes = ",\n".join(f"{name} AS (\n{_read(file)}\n)" for name, file in COMMON_STEPS)
    body = body.strip().rstrip(";")
    if body[:5].upper() == "WITH ":
        # The query's own steps follow the shared ones in the same WITH list.
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("cte_"))
    return {n: reference_sql(n) for n in names}
