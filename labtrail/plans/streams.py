"""Streaming jobs driven by the landing runs, as (spark, tables_root).

Each landing run writes the lines of the files it lands into Bronze and then
triggers the stream with ``availableNow``; the stream restarts from its
checkpoint at every run, which is how a scheduled deployment runs it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from labtrail.plans.incremental import land_bronze
from labtrail.session import fresh_workspace
from labtrail.sources.files import _fs_path, list_files, path_exists
from labtrail.sources.tables import read_table
from labtrail.streaming import lab_streams

BRONZE_LAB = (
    "arrival_seq bigint, source_file string, line_no int, lab_result_id string, "
    "patient_id string, admission_id string, test_type string, result_value string, "
    "unit string, collected_time string, completed_time string, remarks string, landed_run int"
)
BRONZE_API = (
    "arrival_seq bigint, source_file string, line_no int, drug_code string, drug_name string, "
    "ward string, quantity string, unit string, reorder_level string, expiry_date string, "
    "updated_at string, landed_run int"
)


def stream_runs(spark: SparkSession, root: str, feed: str, table: str, ws: str,
                schema: str, handlers: list, stop_after: int | None = None) -> list[int]:
    """Land each run into Bronze and trigger the stream after it.

    The lines are read once and set down by run outside Bronze; each run's
    folder then moves there in turn.

    ``stop_after`` ends the job after that run (a stop that a later call,
    with the same workspace, resumes from the checkpoint).
    """
    bronze, arriving, done = f"{ws}/bronze/{feed}", f"{ws}/arriving/{feed}", []
    if not path_exists(spark, f"{arriving}/_SUCCESS"):
        land_bronze(read_table(spark, root, table), read_table(spark, root, "landing_files"), feed, arriving)
    fs, folder = _fs_path(spark, bronze)
    fs.mkdirs(folder)
    paths = [path for at in (bronze, arriving) for path, _ in list_files(spark, at)]
    for run in sorted({int(found[1]) for path in paths if (found := re.search(r"/landed_run=(\d+)/", path))}):
        target = f"{bronze}/landed_run={run}"
        if not path_exists(spark, target) and not fs.rename(
                _fs_path(spark, f"{arriving}/landed_run={run}")[1], _fs_path(spark, target)[1]):
            raise RuntimeError(f"could not move the lines of run {run} into {bronze}")
        for name, handler in handlers:
            lab_streams.run_available(spark, bronze, schema, f"{ws}/_checkpoints/{name}", handler)
        done.append(run)
        if stop_after is not None and run >= stop_after:
            break
    return done


def stream_silver_lab_results(spark: SparkSession, root: str, ws: str | None = None,
                              stop_after: int | None = None) -> DataFrame:
    """Silver maintained as a stream over newly landed lines."""
    ws = ws or fresh_workspace(spark, "stream_silver")
    silver = lab_streams.SilverStream(spark, ws)
    stream_runs(spark, root, "lab_results", "lab_result_rows", ws, BRONZE_LAB,
                [("silver", silver.handle)], stop_after)
    return silver.table()


def stream_daily_summary(spark: SparkSession, root: str, ws: str | None = None,
                         stop_after: int | None = None) -> DataFrame:
    """Daily summary updated per batch of Silver rows."""
    ws = ws or fresh_workspace(spark, "stream_daily")
    silver = lab_streams.SilverStream(spark, ws)
    summary = lab_streams.DailySummaryStream(spark, ws, silver)
    stream_runs(spark, root, "lab_results", "lab_result_rows", ws, BRONZE_LAB,
                [("silver", silver.handle)], stop_after)
    return summary.table()


def stream_latest_result_upsert(spark: SparkSession, root: str, ws: str | None = None,
                                stop_after: int | None = None) -> DataFrame:
    """Turnaround fact upserted with the latest completed version of each result."""
    ws = ws or fresh_workspace(spark, "stream_latest")
    fact = lab_streams.LatestResultStream(spark, ws)
    stream_runs(spark, root, "lab_results", "lab_result_rows", ws, BRONZE_LAB,
                [("fact", fact.handle)], stop_after)
    return fact.table()


def stream_silver_inventory(spark: SparkSession, root: str, ws: str | None = None,
                            stop_after: int | None = None) -> DataFrame:
    """Silver inventory cleaned as a stream across batches."""
    ws = ws or fresh_workspace(spark, "stream_inventory")
    inv = lab_streams.InventoryStream(spark, ws)
    stream_runs(spark, root, "api", "inventory_rows", ws, BRONZE_API,
                [("inventory", inv.handle)], stop_after)
    return inv.table()
