"""Cluster vectors around centroids, looking again only at those whose cluster may have changed.

A vector stays in its cluster for as long as its gap, the distance to the second
nearest centroid less that to its own, exceeds what the centroids have moved
since.  Each cluster keeps a heap of its vectors by the drift at which their gap
is used up: the gap plus the cluster's drift so far.  A round pops the vectors
whose mark the cluster's drift has passed, compares them exactly with all
centroids and pushes them again.

The heaps lie in tables, one for each round, sorted by cluster and mark.  Parquet's
statistics let a round skip everything that isn't due.  Drift only grows, so a
vector's row is spent once the drift has reached its mark, and the vector has a
new row in a later table; nothing is ever deleted or rewritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.llm.integer_vectors import add_up, grand_totals, integer_vectors, matrix, means
from labtrail.llm.storage import saved
from labtrail.llm.vector_codes import squared_distances
from labtrail.session import fresh_workspace

SIZE = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: Gaps count as shorter by this share of the distances, far more than doubles can be off.
SLACK = 1e-9


def _push(rows: DataFrame, centers: np.ndarray, drift: np.ndarray, path: str) -> None:
    """Compare ``rows`` (vec_id, vector, cluster) with all centroids and write them with ``due``, the drift that uses up their gap."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(matrix(batch.column("vector"), centers.shape[1]), centers)
            cluster, line = distances.argmin(axis=1), np.arange(len(batch))
            near = np.sqrt(distances[line, cluster])
            distances[line, cluster] = np.iinfo(np.int64).max
            far = np.sqrt(distances.min(axis=1))
            gap = far - near - SLACK * (far + near + drift[cluster])
            due = np.maximum(drift[cluster] + gap, np.nextafter(drift[cluster], np.inf))
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cluster, pa.int32()), pa.array(due), batch.column("cluster")],
                names=["vec_id", "vector", "cluster", "due", "before"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    pushed = rows.mapInArrow(scan, f"vec_id {kind}, vector array<long>, cluster int, due double, before int")
    pushed.sortWithinPartitions("cluster", "due").write.parquet(path)


def _due(heaps: DataFrame, after: np.ndarray, until: np.ndarray) -> DataFrame:
    """The rows whose mark lies above ``after`` and, at most, at ``until``, each given for every cluster."""
    spans = [(F.col("cluster") == c) & (F.col("due") > float(a)) & (F.col("due") <= float(u)) for c, (a, u) in enumerate(zip(after, until, strict=True))]
    return heaps.filter(reduce(Column.__or__, spans)).select("vec_id", "vector", "cluster")


def _moves(batch: pa.RecordBatch, totals: np.ndarray) -> None:
    """Add vectors to their new cluster, and take them from the one before if they had any."""
    rows, before = matrix(batch.column("vector"), totals.shape[1] - 1), batch.column("before").fill_null(-1).to_numpy()
    left = np.zeros_like(totals)
    add_up(before[before >= 0], rows[before >= 0], left)
    add_up(batch.column("cluster").to_numpy(), rows, totals)
    totals -= left


def cluster(vectors: DataFrame, centers: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Assign ``vectors`` (vec_id, vector) to the nearest of ``centers``, the first of equally near ones, after ``rounds`` moves.

    Returns vec_id, vector and cluster, and the final centers.  Each round moves
    every center to the mean of its vectors, rounded down; without any it stays.
    """
    spark, folder = vectors.sparkSession, fresh_workspace(vectors.sparkSession, "heaps")
    drift, totals = np.zeros(len(centers)), np.zeros((len(centers), centers.shape[1] + 1), np.int64)
    due = vectors.select("vec_id", "vector", F.lit(None).cast("int").alias("cluster"))
    for turn in range(rounds):
        _push(due, centers, drift, f"{folder}/{turn}")
        changed = spark.read.parquet(f"{folder}/{turn}").filter(~F.col("cluster").eqNullSafe(F.col("before")))
        totals += grand_totals(changed.select("vector", "cluster", "before"), _moves, *totals.shape)
        moved = means(totals, centers)
        steps = np.sqrt(((moved - centers) ** 2).sum(axis=1))
        others = np.array([np.delete(steps, c).max(initial=0) for c in range(len(steps))])
        heaps = spark.read.parquet(*(f"{folder}/{t}" for t in range(turn + 1)))
        # the few rows that are due lie in many files, so they are dealt anew
        due = _due(heaps, drift, drift + steps + others).hint("rebalance")
        centers, drift = moved, drift + steps + others
    _push(due, centers, drift, f"{folder}/{rounds}")
    heaps = spark.read.parquet(*(f"{folder}/{t}" for t in range(rounds + 1)))
    return _due(heaps, drift, np.full(len(drift), np.inf)), centers


def clustered_vectors(vectors: DataFrame, clusters: int = CLUSTERS, size: int = SIZE) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) of ``size`` components around ``clusters`` centroids.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (its
    sums over the cluster and over all) and centroid_sha256, which names the
    cluster's centroid.  The first centroids are vectors picked by a hash of
    their id.  Vectors of another size, and those that are null or hold null, NaN or
    infinity, have no row.  Repeated rows each count; rows without an id are picked
    last.  An empty table gives an empty result, and other columns are ignored.
    """
    whole = saved(integer_vectors(vectors, ["vec_id"]).filter(F.size("vector") == size), "whole")
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    found, centers = cluster(whole, np.array([row.vector for row in first] or [[0] * size], np.int64))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = matrix(batch.column("vector"), size) - centers[batch.column("cluster").to_numpy()]
            yield pa.record_batch([batch.column("vec_id"), batch.column("cluster"), pa.array((away * away).sum(axis=1))], names=["vec_id", "cluster", "distance"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    measured = saved(found.mapInArrow(measure, f"vec_id {kind}, cluster int, distance long"), "measured")
    sums = {row.cluster: row.total for row in measured.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, center)).encode()).hexdigest() for center in centers.tolist()]
    per_cluster = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return measured.select(
        "vec_id", "cluster", "distance", per_cluster([sums.get(c, 0) for c in range(len(centers))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"), per_cluster(names).alias("centroid_sha256"))
