"""Compress vectors to a few bytes each, with codebooks learned in exact arithmetic.

Every vector is cut into parts, and each part is replaced by the number of the
nearest entry of that part's codebook.  Distances come from matrix products.
Floating-point products would round differently from machine to machine, so
whole numbers are split into limbs, short enough that every sum of their
products fits the 53 bits of a double; the results are put together in 64-bit
integers.  Codes are therefore the same in every run and at any partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.llm.integer_vectors import add_up, grand_totals, integer_vectors, matrix, means
from labtrail.llm.storage import saved

PARTS = 4
ENTRIES = 256
ROUNDS = 4


def _limbs(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Doubles of ``bits`` bits each, lowest first, that make up ``values``; the last has the sign."""
    while np.abs(values).max(initial=0) >> bits:
        yield (values & ((1 << bits) - 1)).astype(np.float64)
        values = values >> bits
    yield values.astype(np.float64)


def exact_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The inner product of every row with every other, for 64-bit integers whose products fit 64 bits."""
    bits = (53 - rows.shape[1].bit_length()) // 2
    right = [limb.T for limb in _limbs(others, bits)]
    total = np.zeros((len(rows), len(others)), np.int64)
    for i, left in enumerate(_limbs(rows, bits)):
        for j, limb in enumerate(right):
            total += (left @ limb).astype(np.int64) << (bits * (i + j))
    return total


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The squared distance of every row from every other."""
    return (rows * rows).sum(axis=1)[:, None] - 2 * exact_products(rows, others) + (others * others).sum(axis=1)


def _assign(rows: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry for each part of each row, the first of equally near ones, and the sum of the distances."""
    codes, error = np.zeros((len(rows), len(books)), np.int64), np.zeros(len(rows), np.int64)
    for part, (cut, book) in enumerate(zip(np.split(rows, len(books), axis=1), books, strict=True)):
        distances = squared_distances(cut, book)
        codes[:, part] = distances.argmin(axis=1)
        error += distances[np.arange(len(rows)), codes[:, part]]
    return codes, error


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """One codebook for each part of ``vectors`` (vec_id, vector): part, entry, component.

    Entries begin as the vectors with the smallest ids; each round moves them to the
    mean of the parts they are nearest to, rounded down.  Entries without parts stay.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = matrix(first, width * parts).reshape(len(first), parts, width).transpose(1, 0, 2)
    size = books.shape[1]
    for _ in range(rounds if size else 0):
        def add(batch: pa.RecordBatch, totals: np.ndarray, books: np.ndarray = books) -> None:
            rows = matrix(batch.column("vector"), width * parts)
            codes, _ = _assign(rows, books)
            for part, cut in enumerate(np.split(rows, parts, axis=1)):
                add_up(codes[:, part] + part * size, cut, totals)

        totals = grand_totals(vectors.select("vector"), add, parts * size, width + 1)
        books = means(totals, books.reshape(parts * size, width)).reshape(books.shape)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Replace ``vector`` by ``code``, two hex digits a part, and ``error``, its squared distance from what the code stands for."""
    others = [c for c in vectors.columns if c != "vector"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = _assign(matrix(batch.column("vector"), books.shape[0] * books.shape[2]), books)
            texts = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.record_batch([*(batch.column(c) for c in others), pa.array(texts, pa.string()), pa.array(error)], names=[*others, "code", "error"])

    kinds = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others]
    return vectors.mapInArrow(convert, ", ".join([*kinds, "code string", "error long"]))


def compressed_vectors(vectors: DataFrame) -> DataFrame:
    """Code every vector of ``vectors`` (vec_id, embedding, label) and report how much is lost.

    Returns vec_id, code, error, label_error (the error of all vectors with the
    same label; those without one count together) and codebooks_sha256, which
    names the codebooks.  Vectors that are null or hold null, NaN or infinity
    have no row.  Shorter vectors count as ending in zeros.  Repeated rows are
    coded alike and each count; of equal ids the smaller vector comes first.  An
    empty table gives an empty result, and other columns are ignored.
    """
    whole = saved(integer_vectors(vectors, ["vec_id", "label"]), "whole")
    books = learn_codebooks(whole)
    name = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = saved(encode(whole, books), "coded")
    by_label = saved(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "by_label")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256"))
