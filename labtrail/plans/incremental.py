"""Run-by-run maintenance of Silver and Gold after each landing run.

Bronze holds the lab lines partitioned by the run that landed their file.
Each run is merged into Silver by inserting only result ids not yet present;
summaries then recompute just the dates or patients that the run touched and
swap them into the stored table.  Every step writes its own folder named by
the run, so repeating a run rewrites the same output and changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtrail.operators import lab
from labtrail.operators.dedup import keep_first_by
from labtrail.operators.keys import append_members, dimension_keys
from labtrail.sources.files import path_exists
from labtrail.sources.landing import with_landed_run
from labtrail.sources.tables import replace_table, write_parquet
from labtrail.streaming.state import BROADCAST_KEYS, new_keys_only

log = logging.getLogger("labtrail")

UPSERT_COLUMNS = lab.TYPED_COLUMNS + ("landed_run",)
#: Lines of a run are few, but costly to type, so that many tasks should share them.
BRONZE_ROW_GROUP = 4 << 20


def land_bronze(rows: DataFrame, listing: DataFrame, feed: str, bronze: str) -> list[int]:
    """Write the raw lines partitioned by landing run; return the runs present.

    Lines are dealt out by run first, in tasks of bounded size: each task sorts its lines by run.
    """
    landed = with_landed_run(rows, listing, feed).hint("rebalance", F.col("landed_run"))
    write_parquet(landed, bronze, partition_by=["landed_run"], row_group_bytes=BRONZE_ROW_GROUP)
    runs = rows.sparkSession.read.parquet(bronze).select("landed_run").distinct().collect()
    return sorted(r[0] for r in runs)


def silver_by_landing(typed_with_run: DataFrame) -> DataFrame:
    """Silver as the run-by-run merge leaves it, computed in one pass.

    First arrival in (landed_run, arrival_seq) order among keyed rows.
    """
    valid = typed_with_run.where(lab.has_keys(typed_with_run))
    return keep_first_by(valid, ["lab_result_id"],
                         [F.col("landed_run").asc(), F.col("arrival_seq").asc()])


class SilverMerge:
    """Silver lab results kept as one folder per landing run, merged run by run."""

    def __init__(self, spark: SparkSession, bronze: str, silver: str):
        self.spark, self.bronze, self.silver = spark, bronze, silver
        self.done_log = f"{silver}_runs"

    def run_done(self, run: int) -> bool:
        return path_exists(self.spark, f"{self.done_log}/run={run}")

    def table(self, through_run: int | None = None) -> DataFrame:
        """Silver as stored, optionally only the runs up to ``through_run``."""
        if not path_exists(self.spark, self.silver):
            schema = ", ".join(f"{c} {t}" for c, t in _UPSERT_TYPES)
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(self.silver)
        if through_run is not None:
            df = df.where(F.col("landed_run") <= through_run)
        return df.select(*UPSERT_COLUMNS)

    def merge(self, run: int) -> DataFrame:
        """Insert the run's new result ids; a run already recorded is skipped."""
        if self.run_done(run):
            log.info("run %d already merged into Silver", run)
            return self.table().where(F.col("landed_run") == run)
        batch = self.spark.read.parquet(self.bronze).where(F.col("landed_run") == run)
        typed = lab.type_lab_rows(batch, carry=("landed_run",))
        first = keep_first_by(typed.where(lab.has_keys(typed)), ["lab_result_id"],
                              [F.col("arrival_seq").asc()], few_repeats=True)
        # written, not cached: a cached table keeps hundreds of small partitions, each a file in Silver
        first = replace_table(self.spark, first, f"{self.silver}_arrived")
        existing = self.table(through_run=run - 1)
        new_rows = new_keys_only(first, existing, "lab_result_id").select(*lab.TYPED_COLUMNS)
        rows = write_parquet(new_rows, f"{self.silver}/landed_run={run}")
        self.spark.createDataFrame([(run, rows)], "run int, inserted bigint").write.mode(
            "overwrite").parquet(f"{self.done_log}/run={run}")
        log.info("run %d: %d rows inserted into Silver", run, rows)
        return self.table().where(F.col("landed_run") == run)


_UPSERT_TYPES = (
    ("arrival_seq", "bigint"), ("lab_result_id", "string"), ("patient_id", "string"),
    ("admission_id", "string"), ("test_type", "string"), ("result_value", "double"),
    ("unit", "string"), ("collected_time", "timestamp"), ("completed_time", "timestamp"),
    ("result_date", "date"), ("remarks", "string"), ("landed_run", "int"),
)


def merge_all_runs(spark: SparkSession, rows: DataFrame, listing: DataFrame,
                   workspace: str, after_run=None) -> SilverMerge:
    """Land the lab lines, then merge every run in order, calling ``after_run``."""
    bronze, silver = f"{workspace}/bronze/lab_results", f"{workspace}/silver_lab_results"
    runs = land_bronze(rows, listing, "lab_results", bronze)
    merger = SilverMerge(spark, bronze, silver)
    for run in runs:
        inserted = merger.merge(run)
        if after_run is not None:
            after_run(run, inserted, merger)
    return merger


def dates_touched_by_run(typed_with_run: DataFrame) -> DataFrame:
    """Per run and result date: lines brought, and those Silver inserted at that run.

    A line is inserted when it is the first keyed arrival of its id in
    (landed_run, arrival_seq) order; only keyed lines enter the window.
    """
    keyed = typed_with_run.where(lab.has_keys(typed_with_run))
    w = Window.partitionBy("lab_result_id").orderBy(F.col("landed_run"), F.col("arrival_seq"))
    ranked = keyed.select("landed_run", "result_date",
                          (F.row_number().over(w) == 1).alias("inserted"))
    unkeyed = typed_with_run.where(~lab.has_keys(typed_with_run)).select(
        "landed_run", "result_date", F.lit(False).alias("inserted"))
    return (
        ranked.unionByName(unkeyed)
        .where(F.col("result_date").isNotNull())
        .groupBy(F.col("landed_run").alias("run_no"), "result_date")
        .agg(F.count("*").alias("rows"), F.count_if("inserted").alias("silver_rows"))
        .orderBy("run_no", "result_date")
    )


class SummaryMerge:
    """A summary refreshed after each run by recomputing only the touched keys."""

    def __init__(self, spark: SparkSession, path: str, key: str, build):
        self.spark, self.path, self.key, self.build = spark, path, key, build
        self.latest: int | None = None

    def version(self, run: int) -> str:
        return f"{self.path}/run={run}"

    def stored(self) -> DataFrame | None:
        return None if self.latest is None else self.spark.read.parquet(self.version(self.latest))

    def refresh(self, run: int, inserted: DataFrame, merger: SilverMerge) -> None:
        touched_path = f"{self.path}_touched"
        few = write_parquet(inserted.where(F.col(self.key).isNotNull()).select(self.key).distinct(), touched_path) <= BROADCAST_KEYS
        touched = self.spark.read.parquet(touched_path)
        keys = F.broadcast(touched) if few else touched
        silver = merger.table(through_run=run)
        # With many keys, Silver is summed up before it meets them: its rows aren't shuffled then,
        # and a key with very many rows doesn't end up in one task.
        recomputed = self.build(silver.join(keys, self.key, "left_semi") if few else silver)
        recomputed = recomputed.join(keys, self.key, "left_semi")
        stored = self.stored()
        merged = recomputed if stored is None else stored.join(
            keys, self.key, "left_anti").unionByName(recomputed)
        write_parquet(merged, self.version(run))
        self.latest = run

    def table(self) -> DataFrame:
        return self.stored().orderBy(self.key)


def incremental_dimension(upsert: DataFrame, col: str, key: str, initial_through: int,
                          path: str) -> DataFrame:
    """A dimension seeded with values first seen by ``initial_through``, then appended run by run.

    Keys of existing members never change; members first seen at a later run
    get the next keys in natural order of the value.
    """
    spark = upsert.sparkSession
    firsts = (upsert.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.min("landed_run").alias("first_run")))
    firsts_path = f"{path}_first_runs"
    write_parquet(firsts, firsts_path)
    firsts = spark.read.parquet(firsts_path)
    seed = dimension_keys(firsts.where(F.col("first_run") <= initial_through), col, key)
    seed = seed.join(firsts, col).select(key, col, "first_run")
    write_parquet(seed, path)
    later = [r[0] for r in firsts.where(F.col("first_run") > initial_through)
             .select("first_run").distinct().orderBy("first_run").collect()]
    for run in later:
        existing = spark.read.parquet(path)
        fresh = append_members(existing, firsts.where(F.col("first_run") == run), col, key,
                               extra=("first_run",))
        write_parquet(fresh, path, mode="append")
    return spark.read.parquet(path).select(key, col, "first_run")
