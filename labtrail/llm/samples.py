"""Bounded samples of documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BYTES = 100_000


def sample(docs: DataFrame, ids: DataFrame, most: int) -> DataFrame:
    """The texts of the ``most`` rows of ``ids`` with the smallest hash of doc_id.

    ``ids`` may have a ``label``, which is kept.  Texts over MOST_BYTES are not
    fitted on.  The chosen ids are few enough to be sent to every task.
    """
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").filter(F.octet_length("text") <= MOST_BYTES).join(F.broadcast(chosen), "doc_id")


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, most: int) -> DataFrame:
    """doc_id, text and ``label`` of at most ``most`` documents whose ``column`` is not null."""
    known = labels.filter(F.col(column).isNotNull())
    return sample(docs, known.select("doc_id", F.col(column).cast("int").alias("label")), most)
