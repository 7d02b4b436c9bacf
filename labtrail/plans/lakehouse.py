"""The whole flow as one Spark application, resumable after a stop at any step.

Raw lab lines become Silver, pass the quality gate, feed the Gold tables and
load the warehouse, ending with a count check.  Every step writes its output
to a new folder and only then records itself in the step log, with the folder
it wrote; readers follow the log.  A restarted run skips recorded steps and
redoes the rest, so no partial output is ever visible, no table holds rows
twice, and no table is overwritten while a later step reads it.
"""

from __future__ import annotations

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labtrail.operators import gold, lab, quality, warehouse
from labtrail.sources.files import path_exists
from labtrail.sources.tables import write_parquet

log = logging.getLogger("labtrail")

STEPS = (
    "bronze", "silver", "gate", "dim_date", "dim_patient", "dim_test_type",
    "fact_lab_turnaround", "daily_summary", "patient_summary", "test_type_summary",
    "warehouse", "count_check",
)
REPORT_SCHEMA = "step_order int, step string, status string, rows bigint"
LOG_SCHEMA = "step_order int, step string, status string, rows bigint, output string"
GOLD_BUILDERS = {
    "dim_date": gold.dim_date,
    "dim_patient": gold.dim_patient,
    "dim_test_type": gold.dim_test_type,
    "fact_lab_turnaround": partial(gold.fact_lab_turnaround, unique_ids=True),
    "daily_summary": gold.daily_summary,
    "patient_summary": gold.patient_summary,
    "test_type_summary": gold.test_type_summary,
}


class StopRequested(RuntimeError):
    """Raised to stop a run after a given step (used to exercise restarts)."""


class Lakehouse:
    """One lakehouse under ``root``: step log, layer folders and the warehouse."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.database = database or "lab_wh_" + uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex[:12]
        self.steps_path = f"{self.root}/_steps"

    # Step log ----------------------------------------------------------------

    def recorded(self) -> dict[int, tuple]:
        if not path_exists(self.spark, self.steps_path):
            return {}
        rows = (self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true")
                .parquet(self.steps_path).collect())
        return {r["step_order"]: tuple(r) for r in rows}

    def record(self, order: int, status: str, rows: int | None, output: str | None) -> tuple:
        entry = (order, STEPS[order - 1], status, rows, output)
        self.spark.createDataFrame([entry], LOG_SCHEMA).write.mode("overwrite").parquet(
            f"{self.steps_path}/step-{order:02d}")
        return entry

    def _output(self, name: str) -> str:
        return f"{self.root}/{name}/attempt={uuid.uuid4().hex[:12]}"

    def table(self, order: int, log_entries: dict[int, tuple]) -> DataFrame:
        return self.spark.read.parquet(log_entries[order][4])

    # The run -------------------------------------------------------------------

    def build(self, raw: DataFrame, report_only: bool = False,
              stop_after: int | None = None) -> DataFrame:
        """Run (or resume) every step in order and return one row per step."""
        entries = self.recorded()
        blocked = False
        for order, step in enumerate(STEPS, start=1):
            if order in entries and entries[order][2] == "done":
                status = entries[order][2]
            elif blocked:
                entries[order] = self.record(order, "blocked", None, None)
                status = "blocked"
            else:
                entries[order] = self._run(order, step, raw, report_only, entries)
                status = entries[order][2]
            if status == "failed" and not (step == "gate" and report_only):
                blocked = True
            if status == "blocked":
                blocked = True
            if stop_after is not None and order >= stop_after and order < len(STEPS):
                raise StopRequested(f"stopped after step {order} '{step}'")
        rows = [(o, e[1], e[2], e[3]) for o, e in sorted(entries.items())]
        return self.spark.createDataFrame(rows, REPORT_SCHEMA)

    def _run(self, order: int, step: str, raw: DataFrame, report_only: bool,
             entries: dict[int, tuple]) -> tuple:
        log.info("step %d: %s", order, step)
        if step == "bronze":
            return self.record(order, "done", raw.count(), None)
        if step == "silver":
            out = self._output("silver")
            try:
                rows = write_parquet(lab.silver_lab_results(raw).select(*lab.TYPED_COLUMNS), out)
            except (ValueError, RuntimeError) as exc:
                log.error("silver failed: %s", exc)
                return self.record(order, "failed", None, None)
            return self.record(order, "done", rows, out)
        silver = self.table(2, entries)
        if step == "gate":
            report = quality.gate_report(silver, report_only=True)
            failed = [r for r in report if not r[3]]
            if failed:
                return self.record(order, "failed", failed[0][2], None)
            return self.record(order, "done", 0, None)
        if step in GOLD_BUILDERS:
            out = self._output(step)
            rows = write_parquet(GOLD_BUILDERS[step](silver), out)
            return self.record(order, "done", rows, out)
        if step == "warehouse":
            return self._load_warehouse(order, entries)
        return self._count_check(order, entries)

    def warehouse(self) -> warehouse.Warehouse:
        return warehouse.Warehouse(self.spark, self.database, f"{self.root}/warehouse")

    def _load_warehouse(self, order: int, entries: dict[int, tuple]) -> tuple:
        g = {name: self.table(STEPS.index(name) + 1, entries)
             for name in ("dim_date", "dim_patient", "dim_test_type", "fact_lab_turnaround")}
        out = self._output("warehouse_fact")
        write_parquet(warehouse.conform_fact(g["fact_lab_turnaround"]), out)
        conformed = {
            "dim_date": warehouse.conform_dim_date(g["dim_date"]),
            "dim_patient": warehouse.conform_dim_patient(g["dim_patient"]),
            "dim_test_type": warehouse.conform_dim_test_type(g["dim_test_type"]),
            "fact_lab_turnaround": self.spark.read.parquet(out),
        }
        try:
            report = self.warehouse().load(conformed)
        except warehouse.ConstraintViolationError as exc:
            log.error("warehouse load refused: %s", exc)
            return self.record(order, "failed", None, None)
        fact_rows = next(r[1] for r in report if r[0] == "fact_lab_turnaround")
        return self.record(order, "done", fact_rows, None)

    def _count_check(self, order: int, entries: dict[int, tuple]) -> tuple:
        expected = entries[STEPS.index("fact_lab_turnaround") + 1][3]
        stored = self.warehouse()
        stored.create()  # a new process doesn't know the tables yet
        loaded = stored.count("fact_lab_turnaround")
        if expected != loaded:
            return self.record(order, "failed", None, None)
        return self.record(order, "done", loaded, None)


def build_lakehouse(spark: SparkSession, raw: DataFrame, root: str, report_only: bool = False,
                    stop_after: int | None = None) -> DataFrame:
    """Run the flow under ``root`` (resuming whatever an earlier run recorded)."""
    return Lakehouse(spark, root).build(raw, report_only, stop_after)
