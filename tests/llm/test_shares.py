"""Sharding, mixing and row numbers."""

import random

from pyspark.sql import functions as F

from labtrail.llm.mixing import MAX_REPEATS, mix_sources
from labtrail.llm.numbering import numbered
from labtrail.llm.sharding import best_fit, pack_groups


def one_by_one(sizes, capacity):
    """Best-fit-decreasing, item by item: the room left in every bin."""
    room = []
    for size in sorted(sizes, reverse=True):
        fits = [(r, i) for i, r in enumerate(room) if r >= size]
        if fits:
            room[min(fits)[1]] -= size
        else:
            room.append(capacity - size)
    return sorted(room)


def test_runs_of_equal_sizes_pack_as_single_items():
    draw = random.Random(1)
    for _ in range(50):
        classes = [(size, draw.randint(1, 9)) for size in draw.sample(range(1, 100), 12)]
        room = {}
        for size, first, count, each, shard in best_fit(classes, 100):
            for n in range(count):
                room[shard + n // each] = room.get(shard + n // each, 100) - size
        assert sorted(room.values()) == one_by_one([s for s, n in classes for _ in range(n)], 100)


def test_groups_stay_together_in_even_shards(spark):
    draw = random.Random(4)
    rows = [(i, f"t{draw.randrange(300)}" if i % 3 else None, draw.randint(1, 50)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, size long")
    packed = pack_groups(table, ["text"], "size", ["doc_id"], shards=4).cache()
    sums = [r[0] for r in packed.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert packed.count() == 900 and len(sums) == 4 and max(sums) < 1.2 * min(sums)
    # the null text holds a third of all rows, more than a shard: it alone is split
    assert packed.groupBy("text").agg(F.countDistinct("shard").alias("n")).filter("n > 1 and text is not null").count() == 0
    assert pack_groups(table.limit(0), ["text"], "size", ["doc_id"], capacity=10).count() == 0


def test_mix_meets_targets(spark):
    draw = random.Random(6)
    rows = [(i, "word " * draw.randint(1, 30), source) for source, n in ((None, 40), ("a", 400), ("b", 300)) for i in range(n)]
    rows += [(1, None, "a"), (2, "", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(table).cache()
    assert mixed.count() == len(rows) and mixed.filter(f"taken > {MAX_REPEATS} * size").count() == 0
    for r in mixed.groupBy("source").agg(F.max("source_size").alias("size"), F.max("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert r.target <= MAX_REPEATS * r["size"] and abs(r.taken - r.target) <= 30
    total = mixed.agg(F.sum("size")).first()[0]
    assert abs(sum(r.target for r in mixed.select("source", "target").distinct().collect()) - total) < 1e-6 * total
    assert mixed.exceptAll(mix_sources(table.repartition(7))).count() == 0
    assert mix_sources(table.limit(0)).count() == 0


def test_mix_rounds_repeated_rows_one_by_one(spark):
    rows = [(7, "six words that stand here often", "a")] * 500 + [(i, "word " * 6, source) for source in "ab" for i in range(500)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    assert mixed.count() == 1500
    for r in mixed.groupBy("source").agg(F.max("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 3.001
    assert mixed.filter("source = 'a' and doc_id = 7").select("copies").distinct().count() == 2


def test_numbers_have_no_gaps(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 3).alias("group"))
    found = numbered(rows, "group", ["id"], "n").groupBy("group").agg(F.min("n"), F.max("n"), F.countDistinct("n"), F.count("*")).collect()
    assert all(r[1] == 0 and r[2] + 1 == r[3] == r[4] for r in found)
