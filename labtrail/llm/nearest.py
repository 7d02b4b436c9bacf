"""Exact top-k inner products by aggregating sorted lists without random access.

A block of vectors is kept as two lists per component, one from its greatest value
down and one from its least value up.  Their entries name the vector that they belong to.  A
query reads, entry by entry, the lists that begin with what adds most to its score.
What was read bounds every vector's score from below and above.  When all but
a few vectors have an upper bound under the k-th best lower bound, the query stops
reading, and the scores of those few are completed.  The queries of a block read
together, so the bounds of a depth are products of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERIES_AT_ONCE = 256
DEPTHS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8)
OPEN_ROWS = 64
MOST_TASKS = 10_000


class SortedLists:
    """Whole-number vectors of a block as lists of values and the rows that hold them, in the order of reading."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(float)
        rising = np.argsort(self.vectors, axis=0, kind="stable")
        self.rows = np.hstack([rising[::-1], rising])
        self.values = np.take_along_axis(np.hstack([self.vectors, self.vectors]), self.rows, axis=0)
        self.deepest = 0

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The least and the greatest score of each vector for each query, after each of DEPTHS.

        Queries read the falling list of a component where their weight is
        positive, else the rising one.  An unread component lies between the
        last value read and the end of its list.
        """
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(float).T
        lists = np.arange(self.rows.shape[1])
        least, seen, done = np.tile(self.values[-1], (len(self.ids), 1)), np.zeros(self.rows.shape, bool), 0
        for depth in (max(1, int(len(self.ids) * d)) for d in DEPTHS):
            least[self.rows[done:depth], lists] = self.values[done:depth]
            seen[self.rows[done:depth], lists] = True
            done, self.deepest = depth, max(depth, self.deepest)
            yield least @ weights, np.where(seen, least, self.values[depth - 1]) @ weights

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query id, id, score) of the ``k`` best other ids per query, ties to the smaller id."""
        reading = np.arange(len(queries))
        for low, high in self.bounds(queries) if len(self.ids) > max(k + 1, OPEN_ROWS) else ():
            low, high = low[:, reading], high[:, reading]
            own = self.ids[:, None] == query_ids[reading]
            low[own], high[own] = -np.inf, -np.inf
            able = high >= np.partition(low, -k, axis=0)[-k]
            ready = able.sum(axis=0) <= max(k, OPEN_ROWS)
            for column in np.flatnonzero(ready):
                yield from self.complete(query_ids[reading[column]], queries[reading[column]], np.flatnonzero(able[:, column]), k)
            reading = reading[~ready]
            if not len(reading):
                return
        self.deepest = len(self.ids)
        for query in reading:  # read to the end
            yield from self.complete(query_ids[query], queries[query], np.arange(len(self.ids)), k)

    def complete(self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """The final scores of ``rows``, best first."""
        rows = rows[self.ids[rows] != query_id]
        scores = self.vectors[rows] @ query
        for best in np.lexsort((self.ids[rows], -scores))[:k]:
            yield int(query_id), int(self.ids[rows[best]]), int(scores[best])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query: query_id, rank, vec_id, score.

    Both tables have vec_id (long) and embedding (array of numbers).  Components become
    floor(scale * x), and scores are whole numbers.  A query never finds its own
    id; ties go to the smaller id.  Rows without an id, without a vector, or with
    a null or non-finite component take no part; a vector's missing components
    count as 0.  Repeated vectors are found once each; a repeated query asks once,
    and of queries with one id and different vectors the greatest vector counts.

    Vectors and queries are dealt into blocks of about BLOCK_ROWS; every pair of blocks is
    one group, searched by itself, and only its ``k`` best per query go on.
    """
    good = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    cast = lambda rows: rows.filter(good).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    vectors, queries = cast(vectors), cast(queries).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    blocks = lambda rows: max(1, -(-rows.count() // BLOCK_ROWS))
    rows_in, queries_in = blocks(vectors), blocks(queries)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = (
        vectors.select(block(rows_in).alias("rows_block"), every(queries_in).alias("queries_block"), F.lit(False).alias("asks"), "*")
        .unionByName(queries.select(every(rows_in).alias("rows_block"), block(queries_in).alias("queries_block"), F.lit(True).alias("asks"), "*"))
    )

    def search(group: pa.Table) -> pa.Table:
        lists = group.column("embedding").combine_chunks()
        length = np.diff(lists.offsets.to_numpy())
        matrix = np.zeros((len(length), max(1, int(length.max()))), np.int64)
        matrix[np.arange(matrix.shape[1]) < length[:, None]] = np.floor(lists.flatten().to_numpy() * scale).astype(np.int64)
        ids, asks = group.column("vec_id").to_numpy(), group.column("asks").to_numpy()
        found = []
        if not asks.all():
            block, query_ids, wanted = SortedLists(ids[~asks], matrix[~asks]), ids[asks], matrix[asks]
            for at in range(0, len(wanted), QUERIES_AT_ONCE):
                found += block.top(query_ids[at:at + QUERIES_AT_ONCE], wanted[at:at + QUERIES_AT_ONCE], k)
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({n: pa.array(c) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        dealt.repartition(min(MOST_TASKS, rows_in * queries_in), "rows_block", "queries_block")
        .groupBy("rows_block", "queries_block").applyInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
