from pyspark.sql import functions as F

from labtrail.operators.keys import append_members, dense_keys, dimension_keys, natural_order


def keyed(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(partitions)
    out = dimension_keys(df, "v", "k")
    return sorted((r["k"], r["v"]) for r in out.collect())


def test_keys_do_not_depend_on_partitioning(spark):
    values = [f"P{i:05d}" for i in range(500)] * 2 + [" P1", "p1", "P1 ", None]
    one, many = keyed(spark, values, 1), keyed(spark, values, 7)
    assert one == many
    assert [k for k, _ in one] == list(range(1, len(one) + 1))
    assert [v for _, v in one] == sorted(v for v in set(values) if v is not None)


def test_numeric_order_when_all_integers(spark):
    assert [v for _, v in keyed(spark, ["10", "2", "1", "2"], 3)] == ["1", "2", "10"]
    assert [v for _, v in keyed(spark, ["P10", "P2"], 2)] == ["P10", "P2"]


def test_open_assignment_is_dense(spark):
    df = spark.range(1000).repartition(5)
    keys = sorted(r["k"] for r in dense_keys(df, "k", order=None, start=11).collect())
    assert keys == list(range(11, 1011))


def test_natural_order_of_empty_input(spark):
    df = spark.createDataFrame([], "v string")
    assert natural_order(df, "v")


def test_new_members_are_keyed_in_text_order(spark):
    old = spark.createDataFrame([("1", 1)], "v string, k long")
    new = spark.createDataFrame([("9",), ("10",), ("1",)], "v string")
    assert {r.v: r.k for r in append_members(old, new, "v", "k").collect()} == {"10": 2, "9": 3}


def test_few_values_stay_in_few_partitions(spark):
    keyed = dense_keys(spark.range(50), "key", [F.col("id").desc()])
    assert keyed.rdd.getNumPartitions() == 1
    assert sorted(map(tuple, keyed.collect())) == [(i, 50 - i) for i in range(50)]
