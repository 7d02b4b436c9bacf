import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import raw_rows
from labtrail.operators import gold, lab
from labtrail.operators.dedup import keep_latest

D29, D30, D31 = dt.date(2024, 12, 29), dt.date(2024, 12, 30), dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def silver(spark):
    return lab.silver_lab_results(raw_rows(spark)).cache()


def test_silver_rows(silver):
    got = {r["lab_result_id"]: (r["patient_id"], r["result_value"], r["result_date"])
           for r in silver.collect()}
    assert got == {
        "L1": ("P2", 5.0, D29), "L2": ("P1", None, D29), "L3": ("P3", 4.0, D30),
        "L4": ("P1", 3.0, D30), "L5": ("P3", 8.0, None), "L6": ("P2", None, D30),
    }


def test_fact_keeps_valid_turnarounds(silver):
    got = {r["lab_result_id"]: r["turnaround_minutes"]
           for r in gold.fact_lab_turnaround(silver).collect()}
    assert got == {"L1": 90.0, "L2": 45.5, "L3": 0.0}


def test_fact_prefers_latest_completion(spark):
    typed = lab.type_lab_rows(raw_rows(spark))
    both = typed.where(F.col("lab_result_id") == "L1")
    fact = gold.fact_lab_turnaround(both).collect()
    assert len(fact) == 1 and fact[0]["turnaround_minutes"] == 240.0


def test_summaries(silver):
    daily = [tuple(r) for r in gold.daily_summary(silver).collect()]
    assert daily == [(D29, 2, 2, 5.0, 5.0, 5.0, 67.75), (D30, 3, 3, 3.5, 3.0, 4.0, -15.0)]
    patients = [tuple(r) for r in gold.patient_summary(silver).collect()]
    assert patients == [("P1", 2, D29, D30, 3.0, 7.75, 2), ("P2", 2, D29, D30, 5.0, 90.0, 2),
                        ("P3", 2, D30, D30, 6.0, 0.0, 2)]
    types = [tuple(r) for r in gold.test_type_summary(silver).collect()]
    assert types == [("BMP", 2, 2, 3.5, 3.0, 4.0, -15.0), ("CBC", 3, 3, 6.5, 5.0, 8.0, 67.75),
                     ("TSH", 1, 1, None, None, None, None)]


def test_dimensions(silver):
    assert [tuple(r) for r in gold.dim_date(silver).collect()] == [
        (D29, 20241229, 2024, 12, 29, 7, "Sunday", "December"),
        (D30, 20241230, 2024, 12, 30, 1, "Monday", "December"),
        (D31, 20241231, 2024, 12, 31, 2, "Tuesday", "December"),
    ]
    assert [tuple(r) for r in gold.dim_patient(silver).collect()] == [("P1", 1), ("P2", 2), ("P3", 3)]
    assert [tuple(r) for r in gold.dim_test_type(silver).collect()] == [
        ("BMP", 1), ("CBC", 2), ("TSH", 3)]


def test_strict_per_file(spark):
    remarks = spark.createDataFrame([("a.csv", False), ("b.csv", False)],
                                    "source_file string, has_remarks boolean")
    got = sorted((r["source_file"], r["lab_result_id"])
                 for r in lab.strict_per_file(raw_rows(spark), remarks).collect())
    assert got == [("a.csv", "L1"), ("a.csv", "L4"), ("b.csv", "L1"), ("b.csv", "L3"),
                   ("b.csv", "L5")]


def test_quarantine_accounts_for_every_line(spark):
    raw = raw_rows(spark)
    q = {r["arrival_seq"]: (r["reason"], r["kept_arrival_seq"])
         for r in lab.quarantine_lab_rows(raw).collect()}
    assert q == {3: ("missing_key", None), 5: ("blank", None), 6: ("duplicate", 1),
                 10: ("missing_key", None)}
    assert len(q) + lab.silver_lab_results(raw).count() == raw.count()


def test_missing_column_fails(spark):
    with pytest.raises(Exception, match="unit"):
        lab.silver_lab_results(raw_rows(spark).drop("unit"))


def test_keep_latest_breaks_ties_by_arrival(spark):
    df = spark.createDataFrame([(1, "x", 5), (2, "x", 5), (3, "x", 4)],
                               "arrival_seq bigint, k string, completed_time int")
    assert keep_latest(df, ["k"]).collect()[0]["arrival_seq"] == 2
