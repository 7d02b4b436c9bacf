"""The versions of each lab result, and the landing runs between which each was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtrail.operators.lab import has_keys

COMPARED = ("patient_id", "admission_id", "test_type", "result_value", "unit", "collected_time", "completed_time")


def result_versions(typed: DataFrame) -> DataFrame:
    """One row per version of each result id in ``typed`` lab rows with their ``landed_run``.

    Lines of an id follow each other by run, then arrival.  A line opens a version
    if it differs from the line before it in any compared value; an exact repeat
    adds nothing.  ``valid_to_run`` is the run that brought the next version,
    null for the current one.  Lines without a key are left out.
    """
    in_order = Window.partitionBy("lab_result_id").orderBy("landed_run", "arrival_seq")
    lines = typed.where(has_keys(typed)).select(
        "lab_result_id", "arrival_seq", "landed_run", "result_value", "completed_time", F.struct(*COMPARED).alias("_values"))
    opening = lines.withColumn("_before", F.lag("_values").over(in_order)).where(
        F.col("_before").isNull() | ~F.col("_values").eqNullSafe(F.col("_before")))
    following = F.lead("landed_run").over(in_order)
    return opening.select(
        "lab_result_id", F.row_number().over(in_order).alias("version_no"), "arrival_seq", "result_value", "completed_time",
        F.col("landed_run").alias("valid_from_run"), following.alias("valid_to_run"), following.isNull().alias("is_current"))
