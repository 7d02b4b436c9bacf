"""Landing decisions as a stream over listings of the source folders.

Each landing run drops its listing into a folder; the stream lands a '.csv'
name the first time it appears and never again.  The register of landed
names is the sink table, appended one folder per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtrail.sources.landing import candidates
from labtrail.streaming.lab_streams import run_available
from labtrail.streaming.state import AppendLog

LISTING_SCHEMA = (
    "listing_id bigint, run_no int, feed string, file_name string, size_bytes bigint, "
    "content_hash string, modified_at timestamp, header_line string"
)
REGISTER_SCHEMA = "feed string, file_name string, landed_run int, landed_hash string"


class LandingStream:
    """Lands new CSV names from listing batches; a checkpoint makes restarts safe."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.register = AppendLog(spark, f"{root}/landed_files", REGISTER_SCHEMA)
        self.checkpoint = f"{root}/_checkpoints/landing"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("feed", "file_name").orderBy("run_no")
        firsts = (candidates(batch)
                  .withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") == 1)
                  .select("feed", "file_name", F.col("run_no").alias("landed_run"),
                          F.col("content_hash").alias("landed_hash")))
        seen = self.register.before(batch_id).select("feed", "file_name")
        self.register.write(batch_id, firsts.join(seen, ["feed", "file_name"], "left_anti"))

    def process(self, listing_folder: str) -> None:
        """Land everything pending in ``listing_folder`` and stop."""
        run_available(self.spark, listing_folder, LISTING_SCHEMA, self.checkpoint, self.handle)

    def table(self) -> DataFrame:
        return self.register.table()
