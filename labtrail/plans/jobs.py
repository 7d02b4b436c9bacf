"""Batch jobs of the lab lakehouse, each a function of (spark, tables_root).

``tables_root`` is the folder holding the raw tables as ``<name>.parquet``.
Jobs that publish a table write it under a fresh folder below the session's
checkpoint root and return the table as read back; the others return their
report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.operators import gold, inventory, lab, reports
from labtrail.operators.dedup import keep_latest
from labtrail.session import fresh_workspace
from labtrail.sources.tables import read_table, replace_table


def lab_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw lab feed, one row per CSV data line."""
    return read_table(spark, root, "lab_result_rows")


def inventory_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw drug-inventory feed, one row per CSV data line."""
    return read_table(spark, root, "inventory_rows")


def silver(spark: SparkSession, root: str, carry_raw: tuple[str, ...] = ()) -> DataFrame:
    """Silver lab results built from the raw lab feed (lazy, not written)."""
    raw = lab_rows(spark, root)
    if not carry_raw:
        return lab.silver_lab_results(raw)
    return lab.silver_from_typed(lab.type_lab_rows(raw, carry_raw=carry_raw))


def fact(spark: SparkSession, root: str) -> DataFrame:
    """The turnaround fact built from the raw lab feed (lazy, not written)."""
    return gold.fact_lab_turnaround(silver(spark, root))


def _silver_columns(df: DataFrame) -> DataFrame:
    return df.select(*lab.TYPED_COLUMNS)


# Builders that publish a table -------------------------------------------------

def typed_lab_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw lab line typed: tokens to null, numbers and times parsed, date derived."""
    return lab.type_lab_rows(lab_rows(spark, root))


def silver_lab_results(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw lab feed into Silver and write it as Parquet, replacing it."""
    out = fresh_workspace(spark, "silver_lab_results")
    return replace_table(spark, _silver_columns(silver(spark, root)), out)


def gold_fact_lab_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Build Silver, then the turnaround fact, and publish the fact."""
    ws = fresh_workspace(spark, "gold_fact")
    silver_t = replace_table(spark, _silver_columns(silver(spark, root)), f"{ws}/silver")
    return replace_table(spark, gold.fact_lab_turnaround(silver_t), f"{ws}/fact_lab_turnaround")


def _gold_from_silver(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    ws = fresh_workspace(spark, name)
    silver_t = replace_table(spark, _silver_columns(silver(spark, root)), f"{ws}/silver")
    return replace_table(spark, build(silver_t), f"{ws}/{name}")


def gold_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension over every date seen in Silver."""
    return _gold_from_silver(spark, root, "dim_date", gold.dim_date).orderBy("date")


def gold_dim_patient(spark: SparkSession, root: str) -> DataFrame:
    """Patient dimension with dense keys in id order."""
    return _gold_from_silver(spark, root, "dim_patient", gold.dim_patient).orderBy("patient_key")


def gold_dim_test_type(spark: SparkSession, root: str) -> DataFrame:
    """Test-type dimension with dense keys in name order."""
    return _gold_from_silver(spark, root, "dim_test_type", gold.dim_test_type).orderBy(
        "test_type_key")


def _summary_job(spark: SparkSession, root: str, name: str, build, order: str) -> DataFrame:
    ws = fresh_workspace(spark, name)
    silver_t = replace_table(spark, _silver_columns(silver(spark, root)), f"{ws}/silver")
    if silver_t.isEmpty():
        # Empty Silver writes nothing and keeps any previous output.
        return build(silver_t)
    return replace_table(spark, build(silver_t), f"{ws}/{name}").orderBy(order)


def gold_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per result date summary of Silver, negatives included."""
    return _summary_job(spark, root, "daily_summary", gold.daily_summary, "result_date")


def gold_patient_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per patient summary of Silver."""
    return _summary_job(spark, root, "patient_summary", gold.patient_summary, "patient_id")


def gold_test_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per test name summary of Silver."""
    return _summary_job(spark, root, "test_type_summary", gold.test_type_summary, "test_type")


# Reports -----------------------------------------------------------------------

def monthly_test_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """The test-type summary per calendar month of the result date."""
    return gold.monthly_test_type_summary(silver(spark, root))


def daily_test_type_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Turnaround statistics per result date and test name, from the fact."""
    return reports.daily_test_type_turnaround(fact(spark, root))


def weekday_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Mean turnaround per weekday and test name, the fact joined to the date dimension.

    Silver and the date dimension are written first, so the fact and the
    dimension share one Silver build and the dimension's size is checked on
    the stored table before it is broadcast.
    """
    ws = fresh_workspace(spark, "weekday")
    silver_t = replace_table(spark, _silver_columns(silver(spark, root)), f"{ws}/silver")
    dates = replace_table(spark, gold.dim_date(silver_t), f"{ws}/dim_date")
    return reports.weekday_turnaround(gold.fact_lab_turnaround(silver_t), dates)


def hourly_collection_load(spark: SparkSession, root: str) -> DataFrame:
    """Tests and turnaround per UTC hour of collection and test name."""
    return reports.hourly_collection_load(fact(spark, root))


def ward_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Turnaround per ward and test name, the fact joined to admissions."""
    return reports.ward_turnaround(fact(spark, root), read_table(spark, root, "admissions"))


def slowest_results_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k slowest results of each test name."""
    return reports.slowest_results(fact(spark, root), k)


def rolling_daily_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling, row-weighted mean turnaround per test name."""
    return reports.rolling_daily_turnaround(fact(spark, root))


def turnaround_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile turnaround per test name."""
    return reports.turnaround_percentiles(fact(spark, root))


def approx_daily_unique_patients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients per result date, estimated within 5% (exact when small)."""
    return gold.approx_unique_patients(silver(spark, root), "result_date")


def approx_test_type_patients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients per test name, estimated within 5% (exact when small)."""
    return gold.approx_unique_patients(silver(spark, root), "test_type")


def pending_lab_results(spark: SparkSession, root: str,
                        as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Results collected before ``as_of`` and not yet completed, with minutes waited."""
    return reports.pending_lab_results(silver(spark, root), as_of)


def unparsed_result_values(spark: SparkSession, root: str) -> DataFrame:
    """Result texts that did not parse as numbers, per test name and text."""
    s = silver(spark, root, carry_raw=("result_value",))
    return reports.unparsed_result_values(s)


def test_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Test names differing only in case, spacing or Unicode form."""
    return reports.test_type_variants(silver(spark, root))


def catalog_unmatched_test_types(spark: SparkSession, root: str) -> DataFrame:
    """Received test names missing from the catalog, with the code they fold to."""
    return reports.catalog_unmatched_test_types(
        silver(spark, root), read_table(spark, root, "test_catalog"))


def latest_result_versions(spark: SparkSession, root: str) -> DataFrame:
    """Turnaround fact over every landed copy: the latest completed version per id."""
    typed = lab.type_lab_rows(lab_rows(spark, root))
    measured = (typed.where(lab.has_keys(typed))
                .withColumn("turnaround_minutes", gold.turnaround_minutes())
                .where(F.col("turnaround_minutes") >= 0))
    latest = keep_latest(measured, ["lab_result_id"])
    return latest.select(
        *gold.FACT_COLUMNS[:-1],
        (F.col("turnaround_minutes") / F.lit(60.0)).alias("turnaround_hours"),
        "arrival_seq",
    )


def quarantine_lab_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines Silver drops, with the reason; written beside Silver."""
    ws = fresh_workspace(spark, "quarantine")
    return replace_table(spark, lab.quarantine_lab_rows(lab_rows(spark, root)), f"{ws}/quarantine")


def duplicate_result_ids(spark: SparkSession, root: str) -> DataFrame:
    """Result ids arriving more than once, with copies and distinct versions."""
    return lab.duplicate_result_ids(lab_rows(spark, root))


def feed_file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Data and blank lines per landed file of both feeds."""
    return lab.feed_file_row_counts(lab_rows(spark, root), inventory_rows(spark, root),
                                    inventory.INVENTORY_COLUMNS)


# Inventory ----------------------------------------------------------------------

def silver_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Clean the inventory feed and write Silver inventory, replacing it."""
    ws = fresh_workspace(spark, "silver_inventory")
    return replace_table(spark, inventory.silver_inventory(inventory_rows(spark, root)),
                         f"{ws}/silver_inventory")


def inventory_latest_stock(spark: SparkSession, root: str) -> DataFrame:
    """Latest reported stock per drug and ward."""
    return inventory.latest_stock(inventory.silver_inventory(inventory_rows(spark, root)))


def inventory_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first rows of Silver inventory in arrival order (the feed's smoke check)."""
    return inventory.preview(inventory.silver_inventory(inventory_rows(spark, root)), n)


def inventory_typed_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write Silver inventory with inferred column types; report the types chosen."""
    ws = fresh_workspace(spark, "inventory_typed")
    silver_inv = replace_table(spark, inventory.silver_inventory(inventory_rows(spark, root)),
                               f"{ws}/silver_inventory")
    types = inventory.inferred_types(silver_inv)
    replace_table(spark, inventory.apply_types(silver_inv, types), f"{ws}/silver_inventory_typed")
    rows = [(c, kind, n, i + 1) for i, (c, kind, n) in enumerate(types)]
    return spark.createDataFrame(
        rows, "column_name string, inferred_type string, non_null bigint, column_position int")


# The whole flow ------------------------------------------------------------------

def build_lakehouse(spark: SparkSession, root: str, report_only: bool = False) -> DataFrame:
    """Raw lab lines to Silver, gate, Gold and warehouse in one job; one row per step."""
    from labtrail.plans.lakehouse import build_lakehouse as run

    ws = fresh_workspace(spark, "lakehouse")
    return run(spark, lab_rows(spark, root), ws, report_only).orderBy("step_order")


def build_lakehouse_restart(spark: SparkSession, root: str, report_only: bool = False,
                            stop_after: int = 2) -> DataFrame:
    """Stop the flow after ``stop_after`` steps, start it again, and return the final report."""
    from labtrail.plans.lakehouse import StopRequested
    from labtrail.plans.lakehouse import build_lakehouse as run

    ws = fresh_workspace(spark, "lakehouse_restart")
    raw = lab_rows(spark, root)
    try:
        run(spark, raw, ws, report_only, stop_after=stop_after)
    except StopRequested:
        pass
    return run(spark, raw, ws, report_only).orderBy("step_order")


def inventory_reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Drug and ward pairs whose latest stock is at or below the reorder level."""
    return inventory.reorder_alerts(inventory.silver_inventory(inventory_rows(spark, root)))


def admission_type_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Turnaround per admission type and test name, the fact joined to admissions."""
    return reports.admission_type_turnaround(fact(spark, root),
                                             read_table(spark, root, "admissions"))


def lab_feed_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landed lab file: lines, Silver rows, and lines set aside by reason."""
    return lab.file_quality(lab_rows(spark, root))
