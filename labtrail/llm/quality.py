"""Quality scores from positive-unlabelled learning.

The model sees trusted good documents and unlabelled ones, never a bad example.
It minimises the non-negative unbiased risk: the loss of calling unlabelled text
bad, less the share of that loss that good text hidden among it must cause.
That difference estimates the loss on bad text, so it is not let below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.llm.samples import labelled_sample, sample
from labtrail.llm.words import word_hashes

PAIR_FEATURES = 512
PART = 1 << 20
SAMPLE_ROWS = 6_000
STEPS = 400


def features(texts: pa.Array) -> np.ndarray:
    """A row per text: how common each hashed pair of neighbouring bytes is, how
    often words repeat, and the length.  Texts are read whole, a part at a time."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    words, bounds, _ = word_hashes(texts.cast(pa.large_string()))
    out = np.zeros((len(texts), PAIR_FEATURES + 3), np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        counts = np.zeros(PAIR_FEATURES)
        for at in range(0, len(data), PART):
            part = data[at:at + PART + 1].astype(np.uint32)
            pairs = ((part[:-1] << 8 | part[1:]) * np.uint32(2654435761)) >> np.uint32(23)
            counts += np.bincount(pairs, minlength=PAIR_FEATURES)
        own = words[bounds[row]:bounds[row + 1]]
        out[row, :PAIR_FEATURES] = np.sqrt(counts / max(1, counts.sum())) * 4
        out[row, PAIR_FEATURES:] = len(np.unique(own)) / max(1, len(own)), np.log1p(len(own)) / 8, 1
    return out


@dataclass
class QualityModel:
    """A linear score of the features; ``prior`` is the share of good text it was fitted for."""

    weights: np.ndarray
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative risk by Adam steps over all rows.

    At last the score 0.5 is moved to where the unlabelled texts above it make up
    the share ``prior``, as the risk alone is too lenient.  Without good or without unlabelled rows nothing can be learned: the model
    then gives every text the score 0.5.
    """
    weights = np.zeros(good.shape[1])
    if not len(good) or not len(unlabelled):
        return QualityModel(weights, prior)
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        good_score = QualityModel(weights, prior).scores(good)
        other_score = QualityModel(weights, prior).scores(unlabelled)
        # logistic loss: -log(score) for good, -log(1 - score) for bad
        pull_good = -(prior * (1 - good_score)) @ good / len(good)
        bad_risk = -np.log1p(-np.minimum(other_score, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(good_score, 1 - 1e-12)).mean()
        pull_bad = other_score @ unlabelled / len(unlabelled) - prior * good_score @ good / len(good)
        slope = pull_good + pull_bad + decay * weights if bad_risk >= 0 else -pull_bad
        speed, size = 0.9 * speed + 0.1 * slope, 0.999 * size + 0.001 * slope**2
        weights = weights - 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    weights[-1] -= np.quantile(unlabelled @ weights, 1 - prior)  # the last feature is always 1
    return QualityModel(weights, prior)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model to ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1).

    Good labelled documents are the trusted ones, documents without a label
    the unlabelled text; ``most`` of each are used, chosen by a hash of doc_id.  The
    share of good text is estimated from all labels, two standard errors up, so
    that doubtful documents count as good.  Null labels say nothing.
    """
    known = labels.filter("quality is not null")
    share, count = known.agg(F.avg("quality"), F.count("*")).first()
    if not count:
        return QualityModel(np.zeros(PAIR_FEATURES + 3), 1.0)
    prior = min(0.999, share + 2 * (share * (1 - share) / count) ** 0.5)
    good = labelled_sample(docs, known.filter("quality = 1"), "quality", most)
    other = sample(docs, docs.select("doc_id").join(labels, "doc_id", "left_anti"), most).withColumn("label", F.lit(0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch.column("text"))
            yield pa.record_batch([batch.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())], names=["label", "row"])

    rows = good.unionByName(other).select(F.col("label").cast("int").alias("label"), "text").mapInArrow(measure, "label int, row binary").toArrow()
    matrix = np.frombuffer(b"".join(rows.column("row").to_pylist()), np.float32).reshape(-1, PAIR_FEATURES + 3)
    is_good = rows.column("label").to_numpy() == 1
    return fit(matrix[is_good], matrix[~is_good], prior)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """The score of a text column, 0 to 1; at 0.5 and above a text counts as good.

    Null and empty texts are scored by their features like any other.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        step = 512
        parts = [model.scores(features(texts.slice(at, step))) for at in range(0, len(texts), step)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score(text)
