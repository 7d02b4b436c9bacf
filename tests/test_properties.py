"""Properties: results do not depend on the partition count, and plans stay distributed."""

import os

import pytest

from labtrail.operators import gold, lab, reports
from labtrail.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "odd"), "lab_result_rows")


def collect_at(spark, partitions, build):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return sorted(tuple(r) for r in build().collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


@pytest.mark.parametrize("builder", [gold.daily_summary, gold.patient_summary,
                                     gold.dim_patient, gold.fact_lab_turnaround])
def test_same_result_at_any_partition_count(spark, raw, builder):
    def build():
        return builder(lab.silver_lab_results(raw.repartition(3)))

    # means of doubles may differ in the last digits with the order of the sum
    for one, other in zip(collect_at(spark, 1, build), collect_at(spark, 7, build), strict=True):
        assert [x for x in one if not isinstance(x, float)] == [x for x in other if not isinstance(x, float)]
        assert [x for x in one if isinstance(x, float)] == pytest.approx([x for x in other if isinstance(x, float)], rel=1e-12, nan_ok=True)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_and_no_single_partition(spark, raw):
    silver = lab.silver_lab_results(raw)
    fact = gold.fact_lab_turnaround(silver)
    for df in (silver, fact, gold.daily_summary(silver), gold.patient_summary(silver),
               gold.test_type_summary(silver), reports.slowest_results(fact),
               reports.rolling_daily_turnaround(fact), reports.daily_test_type_turnaround(fact),
               lab.quarantine_lab_rows(raw), lab.duplicate_result_ids(raw)):
        plan = plan_of(df)
        assert "EvalPython" not in plan
        assert "SinglePartition" not in plan
