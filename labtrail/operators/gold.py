"""Gold tables: the turnaround fact, three dimensions and three summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.functions.calendar import date_id, day_name, day_of_week, month_name
from labtrail.functions.parse import turnaround_minutes
from labtrail.operators.checks import MissingColumnsError, require_columns, require_rows
from labtrail.operators.dedup import keep_latest
from labtrail.operators.keys import dimension_keys

# Silver columns the fact needs; value and unit are required but not output.
FACT_REQUIRED = (
    "lab_result_id", "patient_id", "admission_id", "test_type", "result_value",
    "unit", "collected_time", "completed_time", "result_date",
)
FACT_COLUMNS = (
    "lab_result_id", "patient_id", "admission_id", "test_type", "result_date",
    "collected_time", "completed_time", "turnaround_minutes", "turnaround_hours",
)
SUMMARY_MEASURES = (
    "total_tests", "unique_patients", "avg_result_value", "min_result_value",
    "max_result_value", "avg_turnaround_minutes",
)
DATE_SOURCES = ("result_date", "collected_time", "completed_time")


def turnaround_micros(collected: str = "collected_time",
                      completed: str = "completed_time") -> Column:
    """Signed completion minus collection in microseconds (null if either is null)."""
    return F.unix_micros(F.col(completed)) - F.unix_micros(F.col(collected))


def mean_minutes(micros: Column) -> Column:
    """Mean of a microsecond column in minutes.

    The microseconds are summed exactly as a decimal and divided once, so the
    mean does not depend on how rows are split across partitions.
    """
    total = F.sum(micros.cast("decimal(38,0)")).cast("double")
    return total / F.count(micros) / F.lit(60_000_000.0)


def fact_lab_turnaround(silver: DataFrame, unique_ids: bool = False) -> DataFrame:
    """One row per result with a valid, non-negative turnaround.

    If several rows share an id (Silver read from overlapping parts), the one
    completed last wins, then the later arrival.  With ``unique_ids`` the
    caller knows that none do, and no rows are shuffled to compare them.
    """
    require_columns(silver, FACT_REQUIRED, "Silver lab results")
    minutes = turnaround_minutes()
    measured = silver.withColumn("turnaround_minutes", minutes).where(
        F.col("turnaround_minutes") >= 0)
    if "arrival_seq" not in measured.columns:
        measured = measured.withColumn("arrival_seq", F.lit(0).cast("bigint"))
    latest = measured if unique_ids else keep_latest(
        measured, ["lab_result_id"], by="completed_time", order_col="arrival_seq")
    return latest.select(
        *FACT_COLUMNS[:-1],
        (F.col("turnaround_minutes") / F.lit(60.0)).alias("turnaround_hours"),
    )


def _date_columns(silver: DataFrame) -> list[Column]:
    present = [c for c in DATE_SOURCES if c in silver.columns]
    if not present:
        raise MissingColumnsError(
            "Silver lab results lack every date column: " + ", ".join(DATE_SOURCES))
    return [F.to_date(F.col(c)) for c in present]


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per date seen in any of the date columns, with calendar parts.

    Gaps stay gaps; the three sources are unpivoted in a single scan.
    """
    dates = (
        silver.select(F.explode(F.array(*_date_columns(silver))).alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    return dates.select(
        "date",
        date_id("date").alias("date_id"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        day_of_week("date").alias("day_of_week"),
        day_name("date").alias("day_name"),
        month_name("date").alias("month_name"),
    ).orderBy("date")


def dim_patient(silver: DataFrame) -> DataFrame:
    """Distinct patient ids with dense keys 1..N in id order."""
    require_columns(silver, ["patient_id"], "Silver lab results")
    return dimension_keys(silver, "patient_id", "patient_key").orderBy("patient_key")


def dim_test_type(silver: DataFrame) -> DataFrame:
    """Distinct test names exactly as received, with dense keys in name order."""
    require_columns(silver, ["test_type"], "Silver lab results")
    return dimension_keys(silver, "test_type", "test_type_key").orderBy("test_type_key")


def _value_measures() -> list[Column]:
    return [
        F.avg("result_value").alias("avg_result_value"),
        F.min("result_value").alias("min_result_value"),
        F.max("result_value").alias("max_result_value"),
    ]


def _summary(silver: DataFrame, keys: list[str | Column]) -> DataFrame:
    micros = turnaround_micros()
    return silver.groupBy(*keys).agg(
        F.count("*").alias("total_tests"),
        F.count_distinct("patient_id").alias("unique_patients"),
        *_value_measures(),
        mean_minutes(micros).alias("avg_turnaround_minutes"),
    )


def daily_summary(silver: DataFrame) -> DataFrame:
    """Per result date: tests, distinct patients, value statistics, mean turnaround.

    Negative turnarounds count; rows without a result date are left out.
    """
    keyed = silver.where(F.col("result_date").isNotNull())
    return _summary(keyed, ["result_date"]).orderBy("result_date")


def test_type_summary(silver: DataFrame) -> DataFrame:
    """Per exact test name: the six measures of the daily summary."""
    keyed = silver.where(F.col("test_type").isNotNull())
    return _summary(keyed, ["test_type"]).orderBy("test_type")


def monthly_test_type_summary(silver: DataFrame) -> DataFrame:
    """Per year, month and exact test name: the six summary measures."""
    keyed = silver.where(F.col("result_date").isNotNull() & F.col("test_type").isNotNull())
    keys = [F.year("result_date").alias("year"), F.month("result_date").alias("month"),
            F.col("test_type")]
    return _summary(keyed, keys).orderBy("year", "month", "test_type")


def patient_summary(silver: DataFrame) -> DataFrame:
    """Per patient: tests, first and last dates, mean value and turnaround, test variety.

    The distinct count of test names is planned as a two-level aggregation,
    so one very busy patient (a quality-control sample) is combined map-side.
    """
    keyed = silver.where(F.col("patient_id").isNotNull())
    micros = turnaround_micros()
    return keyed.groupBy("patient_id").agg(
        F.count("*").alias("total_tests"),
        F.min("result_date").alias("first_test_date"),
        F.max("result_date").alias("last_test_date"),
        F.avg("result_value").alias("avg_result_value"),
        mean_minutes(micros).alias("avg_turnaround_minutes"),
        F.count_distinct("test_type").alias("distinct_test_types"),
    ).orderBy("patient_id")


def approx_unique_patients(silver: DataFrame, key: str, exact_below: int = 200,
                           rsd: float = 0.01) -> DataFrame:
    """Per ``key``: exact row count and an estimate of distinct patients.

    A HyperLogLog++ sketch (relative standard deviation ``rsd``) estimates
    each group; groups whose estimate is at most ``exact_below`` are then
    counted exactly, so small counts are never approximate.  Only the rows of
    those small groups are read a second time.
    """
    keyed = silver.where(F.col(key).isNotNull())
    estimates = keyed.groupBy(key).agg(
        F.count("*").alias("total_tests"),
        F.approx_count_distinct("patient_id", rsd).alias("sketch"),
    )
    small = estimates.where(F.col("sketch") <= exact_below).select(key)
    exact = (keyed.join(small, key, "left_semi")
             .groupBy(key).agg(F.count_distinct("patient_id").alias("exact")))
    return (
        estimates.join(exact, key, "left")
        .select(key, "total_tests",
                F.coalesce("exact", "sketch").cast("bigint").alias("unique_patients_est"))
        .orderBy(key)
    )


def require_silver(silver: DataFrame) -> DataFrame:
    """Fail on an empty Silver table."""
    return require_rows(silver, "Silver lab results")
