"""Streams stopped after a run and restarted from the checkpoint end the same."""

import os

from labtrail.operators.lab import LAB_COLUMNS
from labtrail.plans import streams
from labtrail.session import fresh_workspace
from labtrail.streaming.lab_streams import LatestResultStream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_upsert_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    ws = fresh_workspace(spark, "test_latest")
    streams.stream_latest_result_upsert(spark, root, ws=ws, stop_after=7)
    resumed = streams.stream_latest_result_upsert(spark, root, ws=ws)
    once = streams.stream_latest_result_upsert(spark, root)
    assert rows(resumed) == rows(once)


def test_a_batch_stores_only_the_versions_that_win(spark, tmp_folder):
    def lines(*results):
        rows = [(seq, name, "P1", None, "CBC", "1", None, "2024-01-01 08:00:00", f"2024-01-01 {hour:02}:00:00") for seq, name, hour in results]
        return spark.createDataFrame(rows, "arrival_seq long, " + ", ".join(f"{c} string" for c in LAB_COLUMNS))

    fact = LatestResultStream(spark, tmp_folder)
    fact.handle(lines((1, "R1", 10), (2, "R2", 10), (3, "R3", 10)), 0)
    fact.handle(lines((4, "R1", 11), (5, "R2", 9), (6, "R4", 9)), 1)
    assert sorted(r.arrival_seq for r in spark.read.parquet(f"{tmp_folder}/fact/batch=1").collect()) == [4, 6]
    assert sorted(r.arrival_seq for r in fact.table().collect()) == [2, 3, 4, 6]
