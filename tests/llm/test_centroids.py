"""Clusters equal those of plain k-means in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from tripflow.llm.centroids import cluster_vectors, coefficients, components, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, id int, cluster string"


def plain_clusters(rows, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]

    def assign():
        out = []
        for _, v in kept:
            apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((apart.index(min(apart)), min(apart)))
        return out

    for _ in range(rounds):
        own = assign()
        for c in range(len(centroids)):
            mine = [v for (_, v), (n, _) in zip(kept, own) if n == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    own = assign()
    return sorted((i, n, d, sum(e for m, e in own if m == n), sum(e for _, e in own), centroids[n]) for (i, _), (n, d) in zip(kept, own))


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2, "x") for i, v in rows], SCHEMA).repartition(3)


def result(df):
    return sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, list(r.centroid)) for r in df.collect())


def test_transform_keeps_vectors_and_distances():
    x = np.random.default_rng(0).integers(-900, 900, (50, 64))
    y = coefficients(x)
    assert np.array_equal(components(y), x)
    assert np.array_equal(((y[0] - y) ** 2).sum(axis=1), 64 * ((x[0] - x) ** 2).sum(axis=1))
    assert np.array_equal(y[:, 0], x.sum(axis=1))


@pytest.mark.parametrize("spread", [2, 900, 2**40])
def test_search_finds_the_smallest_number_among_equals(spread):
    r = np.random.default_rng(spread)
    x, c = r.integers(-spread, spread, (300, 64)), r.integers(-spread, spread, (9, 64))
    c[5] = c[2]
    x[:9] = c
    apart = ((x[:, None].astype(object) - c[None]) ** 2).sum(axis=2)
    got, distance = nearest(coefficients(x), coefficients(c))
    assert got.tolist() == [row.tolist().index(min(row)) for row in apart]
    assert distance.tolist() == [min(row) for row in apart]


def test_clusters_with_odd_vectors(spark):
    r = np.random.default_rng(4)
    centres = r.normal(0, 0.2, (5, 64))
    rows = [(i, (centres[i % 5] + r.normal(0, 0.1, 64)).astype(np.float32).tolist()) for i in range(200)]
    rows += [(900 + i, rows[7][1]) for i in range(40)]  # copies
    rows += [(1000, None), (1001, []), (1002, [0.5] * 63), (1003, [0.5] * 65), (1004, [None] + [0.5] * 63),
             (1005, [math.nan] + [0.5] * 63), (1006, [math.inf] + [0.5] * 63), (1007, [0.0] * 64), (1008, [-200.0] * 64)]
    assert result(cluster_vectors(frame(spark, rows))) == plain_clusters(rows, 8, 10)


def test_few_no_and_huge_vectors(spark):
    assert result(cluster_vectors(frame(spark, []))) == []
    same = [(1, [0.25] * 64), (2, [0.25] * 64), (3, [0.5] * 64)]
    assert result(cluster_vectors(frame(spark, same), rounds=2)) == plain_clusters(same, 8, 2)
    huge = cluster_vectors(frame(spark, [(1, [3e38] * 64), (2, [-3e38] * 64), (None, [1.0] * 64)]), k=1)
    assert sorted(r.distance for r in huge.collect())[1:] == [2**63 - 1] * 2
