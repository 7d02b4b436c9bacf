"""Toxicity scores from compression lengths.

Two Zstandard dictionaries are made: an ordinary one of the words that most
ordinary texts share, and a toxic one that adds the words which recur across
toxic texts but not across ordinary ones.  A text is cut into short windows,
and each is compressed with both.  Where the toxic dictionary saves bytes, the
window speaks like toxic text.  The savings are calibrated on labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.llm.samples import labelled_sample
from labtrail.llm.storage import saved

SAMPLE_ROWS = 10_000
ORDINARY_WORDS = 1500
TOXIC_BYTES = 2048
TOXIC_SHARE = 0.03
TOXIC_TEXTS = 4
STEMS = (4, 5, 6)
TIMES_ORDINARY = 4
WINDOW_BYTES = 64
LEVEL = 3
_WINDOW = re.compile(rb"\s*(\S.{0,%d}(?!\S)|\S{1,%d})" % (WINDOW_BYTES - 1, WINDOW_BYTES), re.DOTALL)


def compressor(words: bytes) -> zstandard.ZstdCompressor:
    """Compress short windows with ``words`` as dictionary and no frame overhead."""
    dictionary = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    plain = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=WINDOW_BYTES, dict_size=len(words), format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False, write_dict_id=False, write_checksum=False)
    dictionary.precompute_compress(compression_params=plain)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=plain)


@dataclass
class ToxicityModel:
    """Both dictionaries' words, and the calibration: a weight per saving and a constant."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Per text: the greatest saving of a window, that of the best three, the
        mean, the share of windows that save 4 bytes, and 1."""
        toxic, ordinary = compressor(self.ordinary + self.toxic).compress, compressor(self.ordinary).compress
        rows = np.zeros((len(texts), 5))
        rows[:, 4] = 1
        for row, text in enumerate(texts):
            windows = _WINDOW.finditer((text.as_py() or "").lower().encode())
            saved_bytes = np.fromiter((len(ordinary(w[1])) - len(toxic(w[1])) for w in windows), np.int64)
            if len(saved_bytes):
                best = np.sort(saved_bytes)[-3:]
                rows[row, :4] = best[-1], best.mean(), saved_bytes.mean(), (saved_bytes >= 4).mean()
        return rows

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.savings(texts) @ self.weights, -30, 30)))


def calibrate(rows: np.ndarray, toxic: np.ndarray, steps: int = 30, decay: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = (toxic - chance) @ rows - decay * len(rows) * weights * 0.01
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + decay * len(rows) * np.eye(rows.shape[1])
        weights += np.linalg.solve(bend, slope)
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the model to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    At most ``most`` labelled texts are used, chosen by a hash of doc_id.  Texts
    with the same longest word count once, as near copies would make their own
    words look like those of their class.  Without labels of both kinds every text scores alike.
    """
    split = F.split(F.lower("text"), r"\s+")
    longest = F.array_max(F.transform(split, lambda w: F.struct(F.length(w), w)))
    texts = saved(
        labelled_sample(docs, labels, "toxic", most).groupBy(longest)
        .agg(F.min(F.struct("text", "label")).alias("_one")).select("_one.*"), "labelled")
    counts = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(b"        ", b"", np.array([0, 0, 0, 0, -5.0]))
    # beginnings of words too: insults are inflected and compounded
    pieces = F.flatten(F.transform(split, lambda w: F.array(w, *(F.left(w, F.lit(n)) for n in STEMS))))
    words = texts.select("label", F.explode(F.array_distinct(pieces)).alias("word")).filter("word != ''")
    shares = words.groupBy("word").agg(
        F.sum("label").alias("texts"), (F.sum("label") / counts[1]).alias("toxic"), ((F.sum(1 - F.col("label")) + 1) / counts[0]).alias("ordinary"))
    # the commonest words last, where the compressor finds them at the least cost
    common = shares.orderBy(F.desc("ordinary"), "word").limit(ORDINARY_WORDS).collect()[::-1]
    telling = (
        shares.filter((F.col("texts") >= TOXIC_TEXTS) & (F.col("toxic") >= TOXIC_SHARE) & (F.col("toxic") > TIMES_ORDINARY * F.col("ordinary")))
        .orderBy(F.desc("toxic"), "word").limit(TOXIC_BYTES // 4).collect()[::-1])
    # a beginning goes where one longer piece stands for nearly all of its texts
    telling = [r for r in telling if not any(
        o.word != r.word and o.word.startswith(r.word) and o.texts >= 0.8 * r.texts for o in telling)]
    join = lambda rows: b" ".join(r.word.encode() for r in rows) + b" "
    model = ToxicityModel(join(common).rjust(8), (b" " + join(telling))[-TOXIC_BYTES:], np.zeros(5))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = model.savings(batch.column("text"))
            yield pa.record_batch([batch.column("label"), pa.array(rows.tolist(), pa.list_(pa.float64()))], names=["label", "row"])

    rows = texts.select("label", "text").repartition(16).mapInArrow(measure, "label int, row array<double>").toArrow()
    model.weights = calibrate(np.array(rows.column("row").to_pylist()), rows.column("label").to_numpy().astype(float))
    return model


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """The chance that a text is toxic, 0 to 1.  Null and empty texts have no window that saves."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)
