"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, tables_root) and returns a DataFrame.  All but
the last return the columns of ``documents``; ``run`` writes every stage's
result and reads it again as the next one's input, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.llm.decontamination import contaminated
from labtrail.llm.jaccard import near_duplicates
from labtrail.llm.mixing import mix_sources, row_key
from labtrail.llm.quality import learn_quality, quality_score
from labtrail.llm.sharding import pack_groups
from labtrail.llm.storage import saved

SHARD_BYTES = 64 << 20


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.filter(quality_score("text", model) >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of every group of near copies: that with the smallest doc_id, or of rows without one any."""
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key().alias("key"))
    groups = saved(near_duplicates(docs.select(named.alias("doc_id"), "text")), "groups")
    return _one_of_each(_without(docs, groups.filter("component_id != doc_id").select("doc_id.key")), groups.select("doc_id.key"))


def keep_clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark text."""
    found = contaminated(docs.select(row_key().alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return _without(docs, found.select(F.col("doc_id").alias("key")))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    copies = saved(mix_sources(docs).select(F.col("row_key").alias("_key"), F.col("copies").alias("_copies")), "copies")
    # each repeat of a row has copies of its own, and all take the text from one row
    return (
        _one_of_each(docs, copies.select(F.col("_key").alias("key"))).join(copies.filter("_copies > 0"), row_key() == F.col("_key"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
    )


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the ``shard`` of SHARD_BYTES at most that each document is packed into."""
    sizes = saved(docs.select(
        row_key().alias("_key"), F.xxhash64("text").alias("_text"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("_size")), "sizes")
    packed = pack_groups(sizes, ["_text", "_size"], "_size", ["_key"], capacity=SHARD_BYTES)
    return docs.drop("shard").join(packed.select("_key", "shard").distinct(), row_key() == F.col("_key")).drop("_key")


def _is(keys: DataFrame) -> Column:
    return row_key() == keys["key"]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` whose row_key is not a ``key`` of ``dropped``; written first, so that a short list is sent to the texts."""
    dropped = saved(dropped.distinct(), "dropped")
    return docs.join(dropped, _is(dropped), "left_anti")


def _one_of_each(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` for each row_key; ``keys`` has the ``key`` of every row, and tells which repeat."""
    repeated = saved(keys.groupBy("key").count().filter("count > 1").select("key"), "repeated")
    again = docs.join(repeated, _is(repeated), "left_semi").withColumn("_key", row_key()).dropDuplicates(["_key"]).drop("_key")
    return docs.join(repeated, _is(repeated), "left_anti").unionByName(again)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", keep_clean),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
