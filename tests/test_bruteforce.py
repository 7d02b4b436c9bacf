"""Queries without reference SQL, checked against plain-Python versions."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from labtrail.functions.text import MISSING_TOKENS, fold_python
from labtrail.operators import gold, inventory, lab, reports
from labtrail.plans import jobs
from labtrail.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def fact_rows(spark, root):
    return [r.asDict() for r in jobs.fact(spark, root).collect()]


def test_percentiles_within_rank_bound(spark, root, fact_rows):
    groups = defaultdict(list)
    for r in fact_rows:
        groups[r["test_type"]].append(r["turnaround_minutes"])
    got = {r["test_type"]: r for r in jobs.turnaround_percentiles(spark, root).collect()}
    assert set(got) == set(groups)
    for t, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[t]["tests"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[t][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 0), (t, q)
        assert got[t]["p50"] <= got[t]["p90"] <= got[t]["p99"]


def test_approx_unique_patients(spark, root):
    silver = jobs.silver(spark, root).collect()
    exact = defaultdict(set)
    for r in silver:
        if r["result_date"] is not None and r["patient_id"] is not None:
            exact[r["result_date"]].add(r["patient_id"])
    got = {r["result_date"]: r["unique_patients_est"]
           for r in jobs.approx_daily_unique_patients(spark, root).collect()}
    for d, ids in exact.items():
        u = len(ids)
        assert abs(got[d] - u) <= 0.05 * u and (u > 100 or got[d] == u)


def test_approx_switches_to_sketch_for_large_groups(spark):
    # Made-up rows: one group with 5,000 distinct patients, one with 3.
    df = spark.range(5000).select(F.lit("big").alias("test_type"),
                                  F.concat(F.lit("P"), F.col("id").cast("string")).alias("patient_id"))
    df = df.unionByName(spark.createDataFrame([("small", "a"), ("small", "b"), ("small", "c")],
                                              "test_type string, patient_id string"))
    got = {r["test_type"]: r["unique_patients_est"]
           for r in gold.approx_unique_patients(df, "test_type").collect()}
    assert got["small"] == 3 and abs(got["big"] - 5000) <= 250


def test_variants_and_catalog_brute_force(spark, root):
    silver = jobs.silver(spark, root).collect()
    counts = defaultdict(int)
    for r in silver:
        counts[r["test_type"]] += 1
    folded = defaultdict(set)
    for t in counts:
        folded[fold_python(t)].add(t)
    expect = {f: (sorted(v), sum(counts[x] for x in v)) for f, v in folded.items() if len(v) > 1}
    got = {r["folded"]: (r["variants"], r["rows"]) for r in jobs.test_type_variants(spark, root).collect()}
    assert got == expect
    catalog = read_table(spark, root, "test_catalog").collect()
    names = {c["test_name"] for c in catalog}
    by_fold = {fold_python(c["test_name"]): c["test_code"] for c in catalog}
    expect = {t: (n, by_fold.get(fold_python(t))) for t, n in counts.items() if t not in names}
    got = {r["test_type"]: (r["rows"], r["folded_code"])
           for r in jobs.catalog_unmatched_test_types(spark, root).collect()}
    assert got == expect


def _num(text):
    t = text.strip() if text is not None else None
    if t is None:
        return None
    try:
        if t.lower().lstrip("+-") in ("inf", "infinity") or all(
                ch in "0123456789.eE+-" for ch in t):
            return float(t)
    except ValueError:
        return None
    return None


def test_silver_inventory_brute_force(spark, root):
    rows = read_table(spark, root, "inventory_rows").orderBy("arrival_seq").collect()
    cols = inventory.INVENTORY_COLUMNS
    cells = [(r["arrival_seq"], [None if r[c] in MISSING_TOKENS else r[c] for c in cols]) for r in rows]
    cells = [(s, v) for s, v in cells if any(x is not None for x in v)]
    numeric = [all(v[i] is None or _num(v[i]) is not None for _, v in cells) for i in range(len(cols))]
    seen, keep = set(), set()
    for s, v in cells:
        key = tuple(_num(x) if numeric[i] and x is not None else x for i, x in enumerate(v))
        if key not in seen:
            seen.add(key)
            keep.add(s)
    got = {r["arrival_seq"] for r in jobs.silver_inventory(spark, root).collect()}
    assert got == keep


def test_latest_stock_brute_force(spark, root):
    silver = inventory.silver_inventory(read_table(spark, root, "inventory_rows"))
    rows = [r.asDict() for r in silver.select(
        "arrival_seq", "drug_code", "ward", F.col("updated_at").alias("u"),
        gold.F.to_timestamp(F.regexp_extract("updated_at", r"^\s*(\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d)?)", 1)).alias("t"),
    ).collect()]
    best = {}
    for r in rows:
        if r["drug_code"] is None or r["ward"] is None:
            continue
        key = (r["drug_code"], r["ward"])
        rank = (r["t"] is not None, r["t"] or 0, r["arrival_seq"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r["arrival_seq"])
    got = {(r["drug_code"], r["ward"]): r["arrival_seq"]
           for r in inventory.latest_stock(silver).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_inferred_types(spark):
    # Made-up inventory rows.
    df = spark.createDataFrame(
        [(1, "f", "D1", "x", "ICU", "12", "box", "1.5", "2025-01-01", None),
         (2, "f", "D2", "y", "ED", "-3", "box", "2", "soon", None)],
        "arrival_seq bigint, source_file string, drug_code string, drug_name string, ward string, "
        "quantity string, unit string, reorder_level string, expiry_date string, updated_at string")
    kinds = {c: k for c, k, _ in inventory.inferred_types(df)}
    assert kinds["quantity"] == "bigint" and kinds["reorder_level"] == "double"
    assert kinds["expiry_date"] == "string" and kinds["updated_at"] == "string"
    typed = inventory.apply_types(df, inventory.inferred_types(df)).orderBy("arrival_seq").collect()
    assert [r["quantity"] for r in typed] == [12, -3] and typed[0]["reorder_level"] == 1.5


def test_slowest_results_k(spark, fact_rows, root):
    got = jobs.slowest_results_top_k(spark, root, k=3).collect()
    groups = defaultdict(list)
    for r in fact_rows:
        groups[r["test_type"]].append((-r["turnaround_minutes"], r["lab_result_id"]))
    expect = {(t, i + 1, lid) for t, v in groups.items() for i, (_, lid) in enumerate(sorted(v)[:3])}
    assert {(r["test_type"], r["rank"], r["lab_result_id"]) for r in got} == expect


def test_reports_law_sums(spark, root, fact_rows):
    hourly = jobs.hourly_collection_load(spark, root).collect()
    assert sum(r["tests"] for r in hourly) == len(fact_rows)
    share = defaultdict(float)
    for r in hourly:
        share[r["test_type"]] += r["share_of_type"]
    assert all(abs(v - 1) < 1e-9 for v in share.values())
    assert reports.BROADCAST_ROW_LIMIT > 0


def test_normalize_columns_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Lab Result ID` int, ` Unit ` int")
    assert lab.normalize_columns(df).columns == ["lab_result_id", "unit"]
    clash = spark.createDataFrame([(1, 2)], "`Test Type` int, `test_type` int")
    with pytest.raises(lab.HeaderCollisionError):
        lab.normalize_columns(clash)


def test_ensure_measures(spark):
    df = spark.createDataFrame([(1,)], "x int").withColumn(
        "collected_time", F.lit("2024-01-01 23:00:00").cast("timestamp"))
    out = lab.ensure_measures(df)
    assert out.first()["result_date"].isoformat() == "2024-01-01"
    assert out.first()["completed_time"] is None
    with pytest.raises(Exception):
        lab.ensure_measures(spark.createDataFrame([(1,)], "x int"))


def test_admission_type_turnaround(spark, root, fact_rows):
    adm = {r["admission_id"]: r["admission_type"]
           for r in read_table(spark, root, "admissions").collect()}
    groups = defaultdict(list)
    for r in fact_rows:
        if r["admission_id"] is not None and r["admission_id"] in adm:
            groups[(adm[r["admission_id"]], r["test_type"])].append(r["turnaround_minutes"])
    got = {(r["admission_type"], r["test_type"]): r
           for r in jobs.admission_type_turnaround(spark, root).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        row = got[key]
        assert row["tests"] == len(vals) and row["max_minutes"] == vals[-1]
        assert abs(row["avg_minutes"] - sum(vals) / len(vals)) < 1e-9 * max(1.0, abs(vals[-1]))
        target = math.ceil(0.9 * len(vals))
        ranks = [i + 1 for i, v in enumerate(vals) if v == row["p90_minutes"]]
        assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * len(vals)
