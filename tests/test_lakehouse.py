"""The whole flow: blocking by the gate, and restarts that end as one run would."""

import pytest
from pyspark.sql import functions as F

from golden import raw_rows
from labtrail.plans.lakehouse import StopRequested, build_lakehouse
from labtrail.session import fresh_workspace


def report(df):
    return [tuple(r) for r in df.orderBy("step_order").collect()]


def passing_rows(spark):
    return raw_rows(spark).where(F.col("lab_result_id") != "L4")


def test_failed_gate_blocks_gold(spark):
    out = report(build_lakehouse(spark, raw_rows(spark), fresh_workspace(spark, "t_lh")))
    assert out[2] == (3, "gate", "failed", 1)
    assert all(r[2] == "blocked" and r[3] is None for r in out[3:])


def test_report_only_runs_everything(spark):
    out = report(build_lakehouse(spark, raw_rows(spark), fresh_workspace(spark, "t_lh"),
                                 report_only=True))
    assert [r[2] for r in out] == ["done", "done", "failed"] + ["done"] * 9
    assert out[6] == (7, "fact_lab_turnaround", "done", 3) and out[11][3] == 3


@pytest.mark.parametrize("stop_after", [1, 3, 7, 11])
def test_restart_matches_one_run(spark, stop_after):
    once = report(build_lakehouse(spark, passing_rows(spark), fresh_workspace(spark, "t_lh")))
    ws = fresh_workspace(spark, "t_lh_restart")
    with pytest.raises(StopRequested):
        build_lakehouse(spark, passing_rows(spark), ws, stop_after=stop_after)
    again = report(build_lakehouse(spark, passing_rows(spark), ws))
    assert again == once
    assert [r[2] for r in once] == ["done"] * 12 and once[11][3] == 3
