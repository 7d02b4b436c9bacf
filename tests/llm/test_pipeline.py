"""Stages of the corpus pipeline on rows without ids, with shared ids, and repeated in full."""

import random
from collections import Counter

from corpus_pipeline import keep_clean, keep_one_copy, mix


def test_stages_tell_rows_apart_without_unique_ids(spark, tmp_folder):
    draw = random.Random(11)
    text = lambda: " ".join(f"w{draw.randrange(4000)}" for _ in range(40))
    one, two, three, four, leaked = (text() for _ in range(5))
    rows = [(1, one), (None, one + " end"), (None, two), (None, two + " end"), (5, three), (5, three), (5, four), (None, leaked), (5, "see " + leaked + " here")]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    kept = [(r.doc_id, r.text) for r in keep_one_copy(spark, docs, tmp_folder).collect()]
    assert len(kept) == 5 and {(1, one), (5, three), (5, four), (5, "see " + leaked + " here")} < {*kept}
    assert [t for i, t in kept if i is None] in ([two], [two + " end"])

    spark.createDataFrame([(0, leaked)], "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    clean = Counter((r.doc_id, r.text) for r in keep_clean(spark, docs, tmp_folder).collect())
    assert clean == Counter(rows[:7])


def test_mix_gives_each_repeat_its_own_copies(spark, tmp_folder):
    rows = [(7, "six words that stand here often", "a")] * 300 + [(i, "word " * 6, "b") for i in range(300)]
    found = Counter(r.source for r in mix(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), tmp_folder).collect())
    assert found == {"a": 200, "b": 400}
