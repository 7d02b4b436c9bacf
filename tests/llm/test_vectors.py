"""Exact vector clustering and coding against plain Python whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from labtrail.llm import centroids, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, cluster string"


def invented(draw, n, size):
    """Clustered vectors, with ties, repeats and unusable rows among them."""
    around = [[draw.uniform(-1, 1) for _ in range(size)] for _ in range(6)]
    rows = [(i, [round(x + draw.gauss(0, 0.3), 2) for x in draw.choice(around)], i % 3 or None, "x") for i in range(n)]
    rows += [rows[5], rows[5], (n + 1, rows[7][1], 1, None)]
    odd = [None, [None] * size, [math.nan] * size, [0.0] * (size - 1) + [math.inf]]
    return rows + [(n + 9 + i, vector, 1, "odd") for i, vector in enumerate(odd)]


def whole(rows):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], [math.floor(float(np.float32(x)) * 1024) for x in r[1]], r[2]) for r in kept]


def away(one, other):
    return sum((a - b) ** 2 for a, b in zip(one, other, strict=True))


def nearest(row, centers):
    return min(range(len(centers)), key=lambda c: (away(row, centers[c]), c))


def moved(rows, found, centers):
    groups = [[r for r, f in zip(rows, found, strict=True) if f == c] for c in range(len(centers))]
    return [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else old for g, old in zip(groups, centers, strict=True)]


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_clusters_equal_plain_rounds(spark):
    rows = invented(random.Random(1), 400, 4)
    kept = whole(rows)
    centers = [v for _, v, _ in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:5]]
    vectors = [v for _, v, _ in kept]
    for _ in range(10):
        centers = moved(vectors, [nearest(v, centers) for v in vectors], centers)
    found = [nearest(v, centers) for v in vectors]
    inertia = [sum(away(v, centers[c]) for v, f in zip(vectors, found, strict=True) if f == c) for c in range(5)]
    expected = [(i, c, away(v, centers[c]), inertia[c], sum(inertia), digest(centers[c])) for (i, v, _), c in zip(kept, found, strict=True)]
    result = centroids.clustered_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), clusters=5, size=4)
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_only_due_vectors_are_compared_again(spark, monkeypatch):
    draw, written = random.Random(2), []
    push = centroids._push
    monkeypatch.setattr(centroids, "_push", lambda *args: written.append(args[-1]) or push(*args))
    rows = [(i, [i % 4 + draw.gauss(0, 0.02), draw.gauss(0, 0.02)], 0, None) for i in range(2000)]
    centroids.clustered_vectors(spark.createDataFrame(rows, VECTORS), clusters=4, size=2).collect()
    counts = [spark.read.parquet(heap).count() for heap in written]
    assert counts[0] == 2000 and len(counts) == 11
    assert sum(counts[1:]) < 5 * 2000


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "x")], [(1, [0.5, 0.5], 1, "x"), (None, [0.5, 0.5], None, None)]])
def test_few_or_no_vectors(spark, rows):
    table = spark.createDataFrame(rows, VECTORS)
    usable = sum(r[1] is not None for r in rows)
    assert [(r.cluster, r.distance) for r in centroids.clustered_vectors(table, size=2).collect()] == [(0, 0)] * usable
    assert [(r.code, r.error) for r in vector_codes.compressed_vectors(table).collect()] == [("00000000", 0)] * usable


def test_codes_equal_plain_rounds(spark):
    rows = invented(random.Random(3), 300, 8)
    kept = whole(rows)
    parts = [[v[p:p + 2] for _, v, _ in kept] for p in range(0, 8, 2)]
    first = [v for _, v, _ in sorted(kept)[:256]]
    books = [[v[p:p + 2] for v in first] for p in range(0, 8, 2)]
    for _ in range(4):
        books = [moved(cuts, [nearest(c, book) for c in cuts], book) for cuts, book in zip(parts, books, strict=True)]
    codes = [[nearest(c, book) for c in cuts] for cuts, book in zip(parts, books, strict=True)]
    errors = [sum(away(parts[p][i], books[p][codes[p][i]]) for p in range(4)) for i in range(len(kept))]
    labels = {label: sum(e for e, r in zip(errors, kept, strict=True) if r[2] == label) for _, _, label in kept}
    name = digest([x for book in books for entry in book for x in entry])
    expected = [(r[0], "".join(f"{codes[p][i]:02x}" for p in range(4)), errors[i], labels[r[2]], name) for i, r in enumerate(kept)]
    result = vector_codes.compressed_vectors(spark.createDataFrame(rows, VECTORS).repartition(3))
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_shorter_vectors_end_in_zeros(spark):
    table = spark.createDataFrame([(1, [], 1, None), (2, [0.25], 1, None), (3, [0.25, 0.0, 0.0, 0.0, 0.0], 1, None)], VECTORS)
    codes = {r.vec_id: r.code for r in vector_codes.compressed_vectors(table).collect()}
    assert codes[1] != codes[2] == codes[3]


@pytest.mark.parametrize("most", [9, 1 << 20, 1 << 24, 1 << 28])
def test_products_are_exact(most):
    draw = np.random.default_rng(4)
    one, other = draw.integers(-most, most, (50, 33)), draw.integers(-most, most, (20, 33))
    expected = [[sum(int(a) * int(b) for a, b in zip(x, y, strict=True)) for y in other] for x in one]
    assert vector_codes.exact_products(one, other).tolist() == expected


def test_components_beyond_exact_range_are_refused(spark):
    with pytest.raises(Exception, match="cannot be compared exactly"):
        vector_codes.compressed_vectors(spark.createDataFrame([(1, [1e6], 1, None)], VECTORS)).collect()
