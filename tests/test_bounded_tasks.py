"""No task gets more than its share of the rows, however large a file, a run or a batch is."""

import os

import pytest
from pyarrow.parquet import ParquetFile
from pyspark.sql import functions as F

from labtrail.operators import gold, lab
from labtrail.plans import incremental
from labtrail.sources.files import list_files
from labtrail.sources.layer import read_parquet_files
from labtrail.sources.tables import read_table
from labtrail.streaming.state import BROADCAST_KEYS, new_keys_only


@pytest.fixture()
def no_small_tables(spark):
    """Joins broadcast only what the code asks for, as with large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df):
    return df._jdf.queryExecution().toString()


def files_by_folder(spark, folder):
    folders = [os.path.dirname(path) for path, _ in list_files(spark, folder) if path.endswith(".parquet")]
    return {name: folders.count(name) for name in folders}


def test_versions_are_counted_by_digest(spark):
    # made-up lines whose cells give the same text when put side by side
    cells = [("1:", "-", None), ("1", ":-", None), ("1:", "-", None), (None, "1:-", ""), (None, "1:-", None)]
    rows = spark.createDataFrame([(i, "R1", *c, None, None, None, None) for i, c in enumerate(cells)],
                                 "arrival_seq long, " + ", ".join(f"{c} string" for c in lab.LAB_COLUMNS))
    found = lab.duplicate_result_ids(rows)
    assert [tuple(r) for r in found.collect()] == [("R1", 5, 4, 0, 4)]
    assert "sha2(" in plan(found)


def test_many_keys_are_not_sent_through_the_driver(spark, no_small_tables):
    batch, stored = spark.range(BROADCAST_KEYS + 1), spark.range(5)
    assert "BroadcastHashJoin" not in plan(new_keys_only(batch, stored, "id"))
    assert new_keys_only(batch, stored, "id").count() == BROADCAST_KEYS - 4
    assert new_keys_only(spark.range(9), stored, "id").count() == 4


def test_parts_of_two_types_are_looked_at_together(spark, tmp_folder, monkeypatch):
    for name, kind in (("a", "bigint"), ("b", "double")):
        spark.range(40).selectExpr(f"cast(id as {kind}) as x").repartition(8).write.parquet(f"{tmp_folder}/{name}")
    files = [path for path, _ in list_files(spark, tmp_folder) if path.endswith(".parquet")]
    reader, reads = type(spark.read), []
    parquet = reader.parquet
    monkeypatch.setattr(reader, "parquet", lambda self, *paths, **options: reads.append(paths) or parquet(self, *paths, **options))
    rows = read_parquet_files(spark, files)
    assert rows.dtypes == [("x", "double")] and rows.count() == 80 and len(reads) <= 5 < len(files)


def test_many_tasks_can_read_the_lines_of_a_run(spark, sf0001, tmp_folder, monkeypatch):
    monkeypatch.setattr(incremental, "BRONZE_ROW_GROUP", 1024)
    incremental.land_bronze(read_table(spark, sf0001, "lab_result_rows"), read_table(spark, sf0001, "landing_files"), "lab_results", tmp_folder)
    files = [path.removeprefix("file:") for path, _ in list_files(spark, tmp_folder) if path.endswith(".parquet")]
    assert max(ParquetFile(path).num_row_groups for path in files) > 1


@pytest.mark.parametrize("limit", [0, 9])
def test_a_summary_meets_many_touched_keys_only_when_summed_up(spark, tmp_folder, no_small_tables, monkeypatch, limit):
    monkeypatch.setattr(incremental, "BROADCAST_KEYS", limit)
    spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v int").write.parquet(f"{tmp_folder}/silver")
    silver, read = spark.read.parquet(f"{tmp_folder}/silver"), []

    class Stored:
        def table(self, through_run):
            return silver.where(F.col("v") <= through_run)

    summary = incremental.SummaryMerge(spark, f"{tmp_folder}/sums", "k", lambda rows: read.append(plan(rows)) or rows.groupBy("k").agg(F.sum("v").alias("v")))
    for run in (1, 2, 5):
        summary.refresh(run, silver.where(F.col("v") == run), Stored())
    assert sorted(map(tuple, summary.table().collect())) == [("a", 3), ("b", 5)]
    assert [("BroadcastHashJoin" in p, "SortMergeJoin" in p) for p in read] == [(limit > 0, False)] * 3


def test_unique_results_are_not_shuffled_into_the_fact(spark):
    rows = lab.type_lab_rows(spark.createDataFrame([], "arrival_seq long, " + ", ".join(f"{c} string" for c in lab.LAB_COLUMNS)))
    assert "Window" in plan(gold.fact_lab_turnaround(rows))
    assert "Window" not in plan(gold.fact_lab_turnaround(rows, unique_ids=True))


def test_silver_is_not_sorted_before_the_shuffle(spark):
    rows = spark.createDataFrame([(i, r, "P", None, "CBC", None, None, None, None) for i, r in enumerate(["R1", "R2", "R1"])],
                                 "arrival_seq long, " + ", ".join(f"{c} string" for c in lab.LAB_COLUMNS))
    silver = lab.silver_lab_results(rows)
    assert sorted(r.arrival_seq for r in silver.collect()) == [0, 1]
    assert "WindowGroupLimit" not in plan(silver)


def test_new_results_of_a_run_are_written_to_few_files(spark, sf0001, tmp_folder):
    rows, listing = (read_table(spark, sf0001, table) for table in ("lab_result_rows", "landing_files"))
    first, *_ = incremental.land_bronze(rows, listing, "lab_results", f"{tmp_folder}/bronze")
    assert incremental.SilverMerge(spark, f"{tmp_folder}/bronze", f"{tmp_folder}/silver").merge(first).count() > 0
    assert list(files_by_folder(spark, f"{tmp_folder}/silver").values()) == [1]
