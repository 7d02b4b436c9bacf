import datetime as dt
import os

import pytest

from labtrail.sources import landing
from labtrail.sources.layer import LayerFormatError, read_layer

LISTING = ("listing_id bigint, run_no int, feed string, file_name string, size_bytes bigint, "
           "content_hash string, modified_at timestamp, header_line string")
T0 = dt.datetime(2024, 1, 1)


def listing(spark, rows):
    return spark.createDataFrame(
        [(i, run, feed, name, 1, h, T0, None) for i, (run, feed, name, h) in enumerate(rows)], LISTING)


def test_incremental_landing_skips_changed_content(spark):
    # Made-up listings of three runs.
    df = listing(spark, [
        (1, "api", "api/a.csv", "h1"), (1, "api", "api/_SUCCESS", "x"),
        (2, "api", "api/a.csv", "h2"), (2, "api", "api/b.csv", "h3"), (2, "api", "api/c.CSV", "h4"),
        (3, "api", "api/a.csv", "h1"), (3, "api", "api/b.csv", "h3"),
    ])
    got = {tuple(r) for r in landing.incremental_landing(df).collect()}
    assert got == {("api", "api/a.csv", 1, "h1", 2, 1), ("api", "api/b.csv", 2, "h3", 1, 0)}
    changed = [tuple(r) for r in landing.changed_after_landing(df).collect()]
    assert changed == [("api", "api/a.csv", 1, "h1", 2, 3, "h1")]
    replaced = {tuple(r) for r in landing.replace_landing(df).collect()}
    assert replaced == {("api", "api/a.csv", 3, "h1", 3), ("api", "api/b.csv", 3, "h3", 2)}


def test_run_without_csv_fails(spark):
    df = listing(spark, [(1, "api", "api/a.csv", "h1"), (2, "api", "api/notes.CSV.bak", "h")])
    with pytest.raises(landing.EmptyRunError):
        landing.incremental_landing(df)


def test_layer_rules(spark, tmp_folder):
    empty = os.path.join(tmp_folder, "empty")
    os.makedirs(empty)
    open(os.path.join(empty, "_SUCCESS"), "w").close()
    with pytest.raises(LayerFormatError):
        read_layer(spark, empty)
    other = os.path.join(tmp_folder, "other")
    os.makedirs(other)
    open(os.path.join(other, "data.json"), "w").close()
    with pytest.raises(LayerFormatError):
        read_layer(spark, other)
    csv_only = os.path.join(tmp_folder, "csv")
    os.makedirs(csv_only)
    with open(os.path.join(csv_only, "x.CSV"), "w") as fh:
        fh.write("a,b\n1,2\n")
    assert [tuple(r) for r in read_layer(spark, csv_only).collect()] == [("1", "2")]
    mixed = os.path.join(tmp_folder, "mixed")
    spark.createDataFrame([(1, 2)], "a bigint, v bigint").write.parquet(os.path.join(mixed, "p1"))
    spark.createDataFrame([(2, 2.5)], "a bigint, v double").write.parquet(os.path.join(mixed, "p2"))
    out = read_layer(spark, mixed)
    assert dict(out.dtypes)["v"] == "double"
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2.0), (2, 2.5)]
