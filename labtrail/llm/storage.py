"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labtrail.session import fresh_workspace


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet below the shared checkpoint folder and read them back."""
    spark = rows.sparkSession
    path = f"{fresh_workspace(spark, 'llm')}/{name}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
