"""Landing source files into Bronze, decided from listings of the source folders.

A listing row names a file present in a feed's source folder at a landing
run, with its content hash.  Candidates are names ending exactly in '.csv'.
Incremental landing takes a file the first time its name is listed and
never again, even when its content later changes; replace landing rewrites
every listed file at every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtrail.functions.text import normalize_name_column


class EmptyRunError(ValueError):
    """Raised when a landing run of a feed lists no CSV file at all."""


def candidates(listing: DataFrame) -> DataFrame:
    """Listed files whose name ends exactly in '.csv' (case-sensitive)."""
    return listing.where(F.col("file_name").endswith(".csv"))


def check_every_run_has_files(listing: DataFrame) -> None:
    """Fail when some (feed, run) of the listing has no candidate file.

    The check returns at most one row per feed and run, a handful.
    """
    empty = (
        listing.groupBy("feed", "run_no")
        .agg(F.count_if(F.col("file_name").endswith(".csv")).alias("n"))
        .where(F.col("n") == 0)
        .orderBy("feed", "run_no")
        .collect()
    )
    if empty:
        runs = ", ".join(f"{r['feed']} run {r['run_no']}" for r in empty)
        raise EmptyRunError(f"no CSV file to land at: {runs}")


def incremental_landing(listing: DataFrame, check: bool = True) -> DataFrame:
    """One row per landed (feed, file_name): the run that landed it and what came later.

    ``skipped_runs`` counts later runs listing the name; ``changed_skipped``
    those whose hash differs from the landed one.  The per-file window holds
    at most one row per run.
    """
    if check:
        check_every_run_has_files(listing)
    w = Window.partitionBy("feed", "file_name")
    files = candidates(listing).select(
        "feed", "file_name", "run_no", "content_hash",
        F.min("run_no").over(w).alias("landed_run"),
        F.min_by("content_hash", "run_no").over(w).alias("landed_hash"),
    )
    return files.groupBy("feed", "file_name", "landed_run", "landed_hash").agg(
        (F.count("*") - 1).cast("int").alias("skipped_runs"),
        F.count_if(F.col("content_hash") != F.col("landed_hash")).cast("int").alias("changed_skipped"),
    )


def landing_report(listing: DataFrame) -> DataFrame:
    """Files loaded and skipped per feed and run."""
    w = Window.partitionBy("feed", "file_name")
    return (
        candidates(listing)
        .withColumn("landed_run", F.min("run_no").over(w))
        .groupBy("feed", "run_no")
        .agg(F.count_if(F.col("run_no") == F.col("landed_run")).alias("loaded"),
             F.count_if(F.col("run_no") != F.col("landed_run")).alias("skipped"))
    )


def replace_landing(listing: DataFrame, check: bool = True) -> DataFrame:
    """One row per file ever landed when every run rewrites every listed file."""
    if check:
        check_every_run_has_files(listing)
    return candidates(listing).groupBy("feed", "file_name").agg(
        F.max("run_no").alias("last_run"),
        F.max_by("content_hash", "run_no").alias("content_hash"),
        F.count("*").cast("int").alias("times_written"),
    )


def changed_after_landing(listing: DataFrame) -> DataFrame:
    """Landed files that a later run lists with a different content hash."""
    landed = incremental_landing(listing, check=False).select(
        "feed", "file_name", "landed_run", "landed_hash")
    later = candidates(listing).join(landed, ["feed", "file_name"])
    return (
        later.groupBy("feed", "file_name", "landed_run", "landed_hash")
        .agg(
            F.min(F.when((F.col("run_no") > F.col("landed_run"))
                         & (F.col("content_hash") != F.col("landed_hash")),
                         F.col("run_no"))).alias("changed_run"),
            F.max("run_no").alias("latest_run"),
            F.max_by("content_hash", "run_no").alias("latest_hash"),
        )
        .where(F.col("changed_run").isNotNull())
    )


def landed_runs(listing: DataFrame, feed: str) -> DataFrame:
    """(source_file, landed_run) of every landed file of one feed."""
    return (
        incremental_landing(listing, check=False)
        .where(F.col("feed") == feed)
        .select(F.col("file_name").alias("source_file"), "landed_run")
    )


def with_landed_run(rows: DataFrame, listing: DataFrame, feed: str) -> DataFrame:
    """Attach to each raw line the landing run of its source file.

    The per-file table has one row per file, far fewer than lines.  It is
    broadcast when its row count is within the checked limit, so even a
    source file holding a large share of all lines causes no skewed shuffle;
    beyond the limit it is an ordinary join, where adaptive skew handling
    splits a hot file.
    """
    from labtrail.operators.reports import broadcast_if_small

    return rows.join(broadcast_if_small(landed_runs(listing, feed)), "source_file")


LAB_REQUIRED = (
    "lab_result_id", "patient_id", "admission_id", "test_type", "result_value",
    "unit", "collected_time", "completed_time",
)


def header_report(listing: DataFrame) -> DataFrame:
    """Each distinct raw header normalised, with missing lab columns and collisions."""
    headers = listing.where(F.col("header_line").isNotNull()).select(
        "feed", "header_line").distinct()
    names = F.transform(F.split(F.col("header_line"), ",", -1), normalize_name_column)
    required = F.array(*[F.lit(c) for c in LAB_REQUIRED])
    with_names = headers.withColumn("normalized", names)
    missing = F.when(
        F.col("feed") == "lab_results",
        F.filter(required, lambda c: ~F.array_contains(F.col("normalized"), c)),
    ).otherwise(F.array().cast("array<string>"))
    return with_names.select(
        "feed", "header_line", "normalized",
        missing.alias("missing_required"),
        (F.size(F.array_distinct("normalized")) < F.size("normalized")).alias("collision"),
    ).orderBy("feed", "header_line")
