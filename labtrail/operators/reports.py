"""Turnaround and data-quality reports over Silver and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtrail.functions.parse import minutes_between
from labtrail.functions.text import fold_text, is_missing
from labtrail.operators.dedup import keep_first_by
from labtrail.operators.gold import mean_minutes, turnaround_micros

# Dimensions smaller than this many rows are broadcast to joins; the count is
# taken before deciding, so a growing dimension falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its row count is at most ``max_rows``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _share_of_type(counts: DataFrame) -> DataFrame:
    """Add tests / all tests of the same test type (over the small aggregate)."""
    w = Window.partitionBy("test_type")
    return counts.withColumn("share", F.col("tests") / F.sum("tests").over(w))


def daily_test_type_turnaround(fact: DataFrame) -> DataFrame:
    """Per result date and exact test name: tests, patients and minute statistics."""
    return fact.groupBy("result_date", "test_type").agg(
        F.count("*").alias("tests"),
        F.count_distinct("patient_id").alias("patients"),
        mean_minutes(turnaround_micros()).alias("avg_minutes"),
        F.min("turnaround_minutes").alias("min_minutes"),
        F.max("turnaround_minutes").alias("max_minutes"),
    ).orderBy("result_date", "test_type")


def weekday_turnaround(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per weekday and test name: tests, mean minutes and share of the test's rows."""
    days = broadcast_if_small(dim_date.select(
        F.col("date").alias("result_date"), "day_of_week", "day_name"))
    counts = fact.join(days, "result_date").groupBy("day_of_week", "day_name", "test_type").agg(
        F.count("*").alias("tests"),
        mean_minutes(turnaround_micros()).alias("avg_minutes"),
    )
    return _share_of_type(counts).select(
        "day_of_week", "day_name", "test_type", "tests", "avg_minutes", "share",
    ).orderBy("day_of_week", "test_type")


def hourly_collection_load(fact: DataFrame) -> DataFrame:
    """Per UTC hour of collection and test name: tests, mean and greatest minutes."""
    counts = fact.groupBy(F.hour("collected_time").alias("hour"), "test_type").agg(
        F.count("*").alias("tests"),
        mean_minutes(turnaround_micros()).alias("avg_minutes"),
        F.max("turnaround_minutes").alias("max_minutes"),
    )
    return _share_of_type(counts).select(
        "hour", "test_type", "tests", "avg_minutes", "max_minutes",
        F.col("share").alias("share_of_type"),
    ).orderBy("hour", "test_type")


def ward_turnaround(fact: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per ward and test name, for fact rows whose admission is known.

    Admissions grow with the data, so this is an ordinary equi-join that
    adaptive execution may still turn into a broadcast at run time.
    """
    adm = admissions.select("admission_id", "ward")
    joined = fact.where(F.col("admission_id").isNotNull()).join(adm, "admission_id")
    return joined.groupBy("ward", "test_type").agg(
        F.count("*").alias("tests"),
        F.count_distinct("admission_id").alias("admissions"),
        mean_minutes(turnaround_micros()).alias("avg_minutes"),
        F.max("turnaround_minutes").alias("max_minutes"),
    ).orderBy("ward", "test_type")


def slowest_results(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k slowest results of each test name (ties by id), with their rank.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so a very common test sends at most k rows per map task.
    """
    w = Window.partitionBy("test_type").orderBy(
        F.col("turnaround_minutes").desc(), F.col("lab_result_id").asc())
    return (
        fact.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("test_type", F.col("rank").cast("int").alias("rank"), "lab_result_id",
                "patient_id", "result_date", "turnaround_minutes")
        .orderBy("test_type", "rank")
    )


def rolling_daily_turnaround(fact: DataFrame, days: int = 7) -> DataFrame:
    """Per test name and date: tests and row-weighted mean minutes over ``days`` days.

    Rows are first reduced to one per (test, date); the range window then
    runs over those daily partials, never over raw rows.
    """
    daily = fact.groupBy("test_type", "result_date").agg(
        F.count("*").alias("n"),
        F.sum(turnaround_micros().cast("decimal(38,0)")).alias("micros"),
    ).withColumn("day", F.unix_date("result_date"))
    w = Window.partitionBy("test_type").orderBy("day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "test_type", "result_date",
        F.sum("n").over(w).alias("tests_7d"),
        (F.sum("micros").over(w).cast("double") / F.sum("n").over(w)
         / F.lit(60_000_000.0)).alias("avg_minutes_7d"),
    ).orderBy("test_type", "result_date")


def turnaround_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 minutes per test name, with exact counts.

    ``percentile_approx`` keeps a mergeable quantile sketch per group whose
    rank error is at most n / accuracy.
    """
    return fact.groupBy("test_type").agg(
        F.count("*").alias("tests"),
        F.percentile_approx("turnaround_minutes", [0.5, 0.9, 0.99], accuracy).alias("p"),
    ).select(
        "test_type", "tests",
        F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"),
    ).orderBy("test_type")


def pending_lab_results(silver: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Results collected before ``as_of`` (UTC) and not completed, with minutes waited."""
    cutoff = F.lit(as_of).cast("timestamp")
    return silver.where(
        F.col("collected_time").isNotNull() & (F.col("collected_time") < cutoff)
        & F.col("completed_time").isNull()
    ).select(
        "lab_result_id", "patient_id", "admission_id", "test_type", "collected_time",
        minutes_between(F.col("collected_time"), cutoff).alias("pending_minutes"),
    ).orderBy("lab_result_id")


def unparsed_result_values(silver_with_raw: DataFrame) -> DataFrame:
    """Per test name and raw text: Silver rows whose value text did not parse.

    Expects Silver carrying the untyped value text as ``raw_result_value``
    (see ``type_lab_rows(carry_raw=...)``), which spares a join back to the
    raw feed.
    """
    raw = F.col("raw_result_value")
    return (
        silver_with_raw.where(F.col("result_value").isNull() & ~is_missing(raw))
        .groupBy("test_type", raw.alias("raw_value"))
        .agg(F.count("*").alias("rows"))
        .orderBy("test_type", "raw_value")
    )


def _name_counts(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("test_type").isNotNull()).groupBy("test_type").agg(
        F.count("*").alias("rows"))


def test_type_variants(silver: DataFrame) -> DataFrame:
    """Folded test names shared by two or more exact spellings.

    Rows are first reduced to one per exact name, so the folding UDF and the
    variant lists only ever see distinct names.
    """
    names = _name_counts(silver).withColumn("folded", fold_text("test_type"))
    return (
        names.groupBy("folded").agg(
            F.sort_array(F.collect_list("test_type")).alias("variants"),
            F.count("*").cast("int").alias("variant_count"),
            F.sum("rows").alias("rows"),
        )
        .where(F.col("variant_count") >= 2)
        .orderBy("folded")
    )


def catalog_unmatched_test_types(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Received names not in the catalog, with the catalog code they fold to."""
    names = _name_counts(silver)
    catalog_names = broadcast_if_small(catalog.select(F.col("test_name").alias("test_type")))
    unmatched = names.join(catalog_names, "test_type", "left_anti")
    folded_catalog = broadcast_if_small(catalog.select(
        fold_text("test_name").alias("folded"), F.col("test_code").alias("folded_code")))
    return (
        unmatched.withColumn("folded", fold_text("test_type"))
        .join(folded_catalog, "folded", "left")
        .select("test_type", "rows", "folded_code")
        .orderBy("test_type")
    )


def latest_by_update(df: DataFrame, keys: list[str], updated: str = "updated_at") -> DataFrame:
    """Per key, the row with the greatest ``updated`` (nulls last), then latest arrival."""
    return keep_first_by(df, keys, [F.col(updated).desc_nulls_last(), F.col("arrival_seq").desc()])


def admission_type_turnaround(fact: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per admission type (emergency, elective, ...) and test name: tests and minutes.

    Fact rows without a known admission are grouped under a null admission
    type only when the admission exists but has no type; unmatched rows are
    left out, as in the ward report.
    """
    adm = admissions.select("admission_id", "admission_type")
    joined = fact.where(F.col("admission_id").isNotNull()).join(adm, "admission_id")
    return joined.groupBy("admission_type", "test_type").agg(
        F.count("*").alias("tests"),
        mean_minutes(turnaround_micros()).alias("avg_minutes"),
        F.percentile_approx("turnaround_minutes", 0.9, 10_000).alias("p90_minutes"),
        F.max("turnaround_minutes").alias("max_minutes"),
    ).orderBy("admission_type", "test_type")
