"""The operators of this package applied to whole text tables: (spark, tables_root) to DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.llm import archives, centroids, decontamination, jaccard, mixing, nearest, notices, pii, quality, sharding, toxicity
from labtrail.llm import vector_codes as codes
from labtrail.llm.numbering import numbered
from labtrail.llm.storage import saved


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files and report every record as read back."""
    pages = _table(spark, root, "pages")
    written = archives.write_archives(pages, archives.archive_folder(pages))
    return archives.read_archives(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes, equal texts together."""
    docs = _table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    placed = sharding.pack_groups(saved(docs, "sizes"), ["text_hash", "text_crc32", "size"], "size", ["doc_id"], shards=shards)
    return numbered(placed, "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, by source weights 1, 2, 3."""
    return mixing.mix_sources(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark text, single words replaced or not."""
    return decontamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The best inner products for each vector whose id is divisible by ``every``."""
    vectors = _table(spark, root, "embeddings")
    return nearest.nearest(vectors, vectors.filter(F.col("vec_id") % every == 0), k)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.find_personal_data(_table(spark, root, "documents"))


def _held_out() -> Column:
    """Whether a document is kept out of training: a third of all, by a hash of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _scored(docs: DataFrame, score: Column, least: float) -> DataFrame:
    return docs.select("doc_id", _held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.learn_toxicity(docs, labels.filter(~_held_out()))
    return _scored(docs, toxicity.toxicity_score("text", model), 0.7)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the good labels of two thirds."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = quality.learn_quality(docs, labels.filter(~_held_out()))
    return _scored(docs, quality.quality_score("text", model), 0.5)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.near_duplicates(_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return notices.find_notices(_table(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All vectors clustered around eight centroids."""
    return centroids.clustered_vectors(_table(spark, root, "embeddings"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """All vectors as codes of four bytes, with the error of each."""
    return codes.compressed_vectors(_table(spark, root, "embeddings"))
