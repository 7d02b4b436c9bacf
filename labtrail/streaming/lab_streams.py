"""Streaming Silver, daily summary, latest-version fact and inventory over Bronze.

Bronze is a Parquet folder partitioned by ``landed_run``; each landing run
adds a partition and then triggers the stream, which sees just the new files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.operators import gold, lab
from labtrail.operators.dedup import keep_first, keep_first_by, keep_latest
from labtrail.operators.inventory import INVENTORY_COLUMNS, inventory_cells
from labtrail.streaming.state import BROADCAST_KEYS, AppendLog, VersionedTable, new_keys_only, null_safe_anti_join

log = logging.getLogger("labtrail")

SILVER_SCHEMA = (
    "arrival_seq bigint, lab_result_id string, patient_id string, admission_id string, "
    "test_type string, result_value double, unit string, collected_time timestamp, "
    "completed_time timestamp, result_date date, remarks string, landed_run int"
)
SILVER_COLUMNS = [c.split()[0] for c in SILVER_SCHEMA.split(", ")]
DAILY_SCHEMA = (
    "result_date date, total_tests bigint, unique_patients bigint, avg_result_value double, "
    "min_result_value double, max_result_value double, avg_turnaround_minutes double"
)
FACT_SCHEMA = (
    "lab_result_id string, patient_id string, admission_id string, test_type string, "
    "result_date date, collected_time timestamp, completed_time timestamp, "
    "turnaround_minutes double, turnaround_hours double, arrival_seq bigint"
)
FACT_COLUMNS = [c.split()[0] for c in FACT_SCHEMA.split(", ")]
INVENTORY_SCHEMA = (
    "arrival_seq bigint, source_file string, "
    + ", ".join(f"{c} string" for c in INVENTORY_COLUMNS) + ", landed_run int"
)


def run_available(spark: SparkSession, source: str, schema: str, checkpoint: str,
                  handler: Callable[[DataFrame, int], None], fmt: str = "parquet") -> None:
    """Process every pending file of ``source`` through ``handler``, then stop."""
    stream = spark.readStream.schema(schema).format(fmt).load(source)
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class SilverStream:
    """Silver lab results maintained over the Bronze stream.

    A batch's rows are typed and keyed; per id the smallest arrival of the
    batch is added unless an earlier batch already added that id.  The ids
    seen so far are the Silver table itself.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.silver = AppendLog(spark, f"{root}/silver", SILVER_SCHEMA)
        self.listeners: list[Callable[[int, DataFrame], None]] = []

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        typed = lab.type_lab_rows(batch, carry=("landed_run",))
        # The batch is sized once and then joined, so keep it for both uses.
        first = keep_first(typed.where(lab.has_keys(typed)), ["lab_result_id"]).persist()
        new_rows = new_keys_only(first, self.silver.before(batch_id), "lab_result_id").select(
            *SILVER_COLUMNS)
        self.silver.write(batch_id, new_rows)
        first.unpersist()
        added = self.spark.read.schema(SILVER_SCHEMA).parquet(f"{self.silver.path}/batch={batch_id}")
        for listener in self.listeners:
            listener(batch_id, added)

    def table(self) -> DataFrame:
        return self.silver.table()


PARTS_SCHEMA = (
    "result_date date, total_tests bigint, n_values bigint, value_sum double, "
    "min_result_value double, max_result_value double, "
    "turnaround_micros decimal(38,0), n_turnarounds bigint, unique_patients bigint"
)
PAIRS_SCHEMA = "result_date date, patient_id string"


def day_partials(rows: DataFrame) -> DataFrame:
    """Mergeable per-date partials: counts, sums, extremes."""
    v = F.col("result_value")
    micros = gold.turnaround_micros()
    return rows.where(F.col("result_date").isNotNull()).groupBy("result_date").agg(
        F.count(F.lit(1)).alias("total_tests"),
        F.count(v).alias("n_values"),
        F.sum(v).alias("value_sum"),
        F.min(v).alias("min_result_value"),
        F.max(v).alias("max_result_value"),
        F.sum(micros.cast("decimal(38,0)")).alias("turnaround_micros"),
        F.count(micros).alias("n_turnarounds"),
    )


class DailySummaryStream:
    """The daily summary kept current as Silver rows stream in.

    The state is mergeable: per date, counts, sums and extremes, plus the
    (date, patient) pairs seen so far for exact distinct counts.  Each batch
    folds its own partials and its new pairs into the state, touching nothing
    else.  Late rows simply update their date.
    """

    def __init__(self, spark: SparkSession, root: str, silver: SilverStream):
        self.spark, self.silver = spark, silver
        self.parts = VersionedTable(spark, f"{root}/daily_parts", PARTS_SCHEMA)
        self.pairs = AppendLog(spark, f"{root}/daily_patients", PAIRS_SCHEMA)
        self.summary = VersionedTable(spark, f"{root}/daily_summary", DAILY_SCHEMA)
        silver.listeners.append(self.update)

    def update(self, batch_id: int, added: DataFrame) -> None:
        keyed = added.where(F.col("result_date").isNotNull())
        pairs = keyed.where(F.col("patient_id").isNotNull()).select(
            "result_date", "patient_id").distinct()
        fresh = new_keys_only(pairs, self.pairs.before(batch_id), ["result_date", "patient_id"])
        self.pairs.write(batch_id, fresh)
        fresh_counts = (self.spark.read.schema(PAIRS_SCHEMA)
                        .parquet(f"{self.pairs.path}/batch={batch_id}")
                        .groupBy("result_date").agg(F.count(F.lit(1)).alias("unique_patients")))
        batch_parts = day_partials(keyed).join(fresh_counts, "result_date", "left").fillna(
            0, ["unique_patients"])
        merged = self.parts.before(batch_id).unionByName(batch_parts).groupBy("result_date").agg(
            F.sum("total_tests").alias("total_tests"),
            F.sum("n_values").alias("n_values"),
            F.sum("value_sum").alias("value_sum"),
            F.min("min_result_value").alias("min_result_value"),
            F.max("max_result_value").alias("max_result_value"),
            F.sum("turnaround_micros").alias("turnaround_micros"),
            F.sum("n_turnarounds").alias("n_turnarounds"),
            F.sum("unique_patients").alias("unique_patients"),
        )
        self.parts.write(batch_id, merged)
        self.summary.write(batch_id, self._summary(batch_id))

    def _summary(self, batch_id: int) -> DataFrame:
        parts = self.parts.before(batch_id + 1)
        return parts.select(
            "result_date", "total_tests", "unique_patients",
            (F.col("value_sum") / F.col("n_values")).alias("avg_result_value"),
            "min_result_value", "max_result_value",
            (F.col("turnaround_micros").cast("double") / F.col("n_turnarounds")
             / F.lit(60_000_000.0)).alias("avg_turnaround_minutes"),
        )

    def table(self) -> DataFrame:
        return self.summary.table().orderBy("result_date")


class LatestResultStream:
    """The turnaround fact upserted with every arriving copy of a result.

    A stored row is replaced only by a copy completed later, or equally late
    but arriving later.  A batch is compared with the stored versions of its
    ids, and only the copies that win are written.  A row that was replaced
    stays in its older folder, where readers pass over it, so that a batch
    never rewrites what earlier ones have stored.
    """

    VERSION = ("lab_result_id", "completed_time", "arrival_seq")

    def __init__(self, spark: SparkSession, root: str):
        self.fact = AppendLog(spark, f"{root}/fact", FACT_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        typed = lab.type_lab_rows(batch)
        measured = (typed.where(lab.has_keys(typed))
                    .withColumn("turnaround_minutes", gold.turnaround_minutes())
                    .where(F.col("turnaround_minutes") >= 0)
                    .withColumn("turnaround_hours", F.col("turnaround_minutes") / F.lit(60.0))
                    .select(*FACT_COLUMNS))
        incoming = keep_latest(measured, ["lab_result_id"]).persist()
        ids = incoming.select("lab_result_id")
        if ids.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
            ids = F.broadcast(ids)
        versions = self.fact.before(batch_id).select(*self.VERSION).join(ids, "lab_result_id", "left_semi")
        stored = versions.groupBy("lab_result_id").agg(
            F.max(F.struct("completed_time", "arrival_seq")).alias("stored"))
        wins = F.col("stored").isNull() | (F.struct("completed_time", "arrival_seq") > F.col("stored"))
        self.fact.write(batch_id, incoming.join(stored, "lab_result_id", "left").where(wins).select(*FACT_COLUMNS))
        incoming.unpersist()

    def table(self) -> DataFrame:
        """The current row of each result."""
        return keep_latest(self.fact.table(), ["lab_result_id"])


class InventoryStream:
    """Silver inventory over the Bronze api stream: blank lines and exact repeats dropped.

    Rows compare as exact text in the eight data columns, missing equal to
    missing; within a batch the first arrival wins.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.silver = AppendLog(spark, f"{root}/silver_inventory", INVENTORY_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        cells = inventory_cells(batch, carry=("landed_run",))
        first = keep_first_by(cells, list(INVENTORY_COLUMNS), [F.col("arrival_seq").asc()])
        seen = self.silver.before(batch_id)
        new_rows = null_safe_anti_join(first, seen, list(INVENTORY_COLUMNS))
        self.silver.write(batch_id, new_rows.select(
            "arrival_seq", "source_file", *INVENTORY_COLUMNS, "landed_run"))

    def table(self) -> DataFrame:
        return self.silver.table()
