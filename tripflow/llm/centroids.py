"""Exact k-means over vectors of 64 components, searched from coarse to fine.

Vectors and centroids are integers, and so are their Walsh-Hadamard
coefficients: sums of all components with signs that never change, change
once, twice and so on. The transform keeps distances (times 64), so the search
for the nearest centroid adds up squared differences of coefficients, those of
few sign changes first, because most of what sets vectors apart lies there. A
centroid is given up as soon as its sum exceeds the whole distance of another;
those left are compared on all 64 coefficients, so the answer is exact.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import job_dir

COMPONENTS = 64
#: Coefficients after which centroids are given up.
STEPS = [8, 16, 32, 64]
#: Components beyond this count as this much; distances end at the largest long.
LARGEST = 2**56
MAX_LONG = 2**63 - 1


def _butterflies(x: np.ndarray) -> np.ndarray:
    for half in (1, 2, 4, 8, 16, 32):
        pairs = x.reshape(len(x), COMPONENTS // half // 2, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), COMPONENTS)
    return x


_SIGNS = _butterflies(np.eye(COMPONENTS, dtype=np.int64))
#: Places of the coefficients by the number of sign changes.
_ORDER = np.argsort((np.diff(_SIGNS, axis=1) != 0).sum(axis=1), kind="stable")


def coefficients(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of integer vectors, those with fewest sign changes first."""
    return _butterflies(vectors)[:, _ORDER]


def components(coefs: np.ndarray) -> np.ndarray:
    """The vectors that ``coefficients`` was given."""
    return _butterflies(coefs[:, np.argsort(_ORDER)]) // COMPONENTS


def nearest(coefs: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one of equals, and the squared distance.

    Both arguments are coefficients.
    """
    if max(np.abs(coefs).max(initial=0), np.abs(centroids).max(initial=0)) >= 2**27:
        coefs, centroids = coefs.astype(object), centroids.astype(object)  # squares would not fit 64 bits

    def added(rows, numbers, start, end):
        apart = coefs[rows, start:end] - centroids[numbers, start:end]
        return (apart * apart).sum(axis=1)

    n, k = len(coefs), len(centroids)
    rows, numbers = np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    total = added(rows, numbers, 0, STEPS[0])
    leader = np.argmin(total.reshape(n, k), axis=1)
    bound = total.reshape(n, k)[np.arange(n), leader] + added(np.arange(n), leader, STEPS[0], COMPONENTS)
    for start, end in zip(STEPS, STEPS[1:]):
        left = (total <= bound[rows]).astype(bool)
        rows, numbers = rows[left], numbers[left]
        total = total[left] + added(rows, numbers, start, end)
    # Pairs come by vector and number: the first of a vector's equals has the smallest number.
    best = np.full(n, k)
    least = bound.copy()
    np.minimum.at(least, rows, total)
    closest = (total == least[rows]).astype(bool)
    np.minimum.at(best, rows[closest], numbers[closest])
    return best, least // COMPONENTS


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return np.asarray(column.flatten(), dtype).reshape(-1, COMPONENTS)


def _store_coefficients(vectors: DataFrame, path: str, id: str, vector: str, scale: int) -> None:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.clip(np.floor(scale * _matrix(batch.column(1), np.float64)), -LARGEST, LARGEST).astype(np.int64)
            flat = pa.array(coefficients(whole).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.FixedSizeListArray.from_arrays(flat, COMPONENTS).cast(pa.list_(pa.int64()))], ["id", "coefs"])

    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size(v) == COMPONENTS) & finite)
    kept.select(F.col(id).cast("long"), v.cast("array<double>")).mapInArrow(run, "id long, coefs array<long>").write.parquet(path)


def _totals(stored: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, list[int], list[int]]:
    """Sum of coefficients, number of vectors and sum of distances for each centroid."""
    k = len(centroids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, COMPONENTS + 2), object)
        for batch in batches:
            coefs = _matrix(batch.column(0), np.int64)
            cluster, distance = nearest(coefs, centroids)
            for c in np.unique(cluster):
                own = cluster == c
                sums[c] += [*coefs[own].astype(object if np.abs(coefs).max() >= 2**40 else np.int64).sum(axis=0), own.sum(), distance[own].astype(object).sum()]
        at = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0], pa.int32()), pa.array(at[1], pa.int32()), pa.array([int(x) for x in sums.ravel()], pa.decimal128(38))], ["cluster", "place", "total"])

    parts = stored.select("coefs").mapInArrow(run, "cluster int, place int, total decimal(38,0)")
    out = np.zeros((k, COMPONENTS + 2), object)
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        out[cluster, place] = int(total)
    return out[:, :COMPONENTS], out[:, -2].tolist(), out[:, -1].tolist()


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024,
                    id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Cluster of every vector after ``rounds`` of k-means in whole numbers.

    Components become floor(``scale`` * x). Vectors that are null, have not
    exactly 64 components or hold a null, NaN or infinity are left out. The
    first centroids are the ``k`` vectors whose ids, hashed with ``seed``, come
    first; repeated ids follow the order of their vectors, null ids come last.
    Fewer vectors than ``k`` give as many clusters. A round moves each centroid
    to the floored mean of its vectors; one without vectors stays.

    Returns ``id``, cluster, distance (squared), cluster_inertia and inertia
    (distances added up over the cluster and over all), and centroid. Other
    columns are ignored. Each round reads the coefficients once and brings
    back 66 numbers for each centroid.
    """
    spark = vectors.sparkSession
    path = job_dir(spark, "vector-coefficients")
    _store_coefficients(vectors, path, id, vector, scale)
    stored = spark.read.schema("id long, coefs array<long>").parquet(path)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = stored.orderBy(draw.asc_nulls_last(), "coefs").limit(k).collect()
    centroids = np.array([r.coefs for r in first], np.int64).reshape(-1, COMPONENTS)
    inertia: list[int] = []
    for step in range(rounds + 1 if first else 0):
        sums, counts, inertia = _totals(stored, centroids)
        if step < rounds:
            means = [[x // n for x in total] if n else own for total, n, own in zip(components(sums).tolist(), counts, components(centroids).tolist())]
            centroids = coefficients(np.array(means, np.int64))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch.column(1), np.int64), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(np.minimum(distance, MAX_LONG).astype(np.int64))], ["id", "cluster", "distance"])

    def of_cluster(values: list, kind: str):
        return F.element_at(F.from_json(F.lit(json.dumps(values)), f"array<{kind}>"), F.col("cluster") + 1)

    return stored.mapInArrow(run, "id long, cluster int, distance long").select(
        F.col("id").alias(id), "cluster", "distance", of_cluster([min(x, MAX_LONG) for x in inertia], "long").alias("cluster_inertia"),
        F.lit(min(sum(inertia), MAX_LONG)).cast("long").alias("inertia"), of_cluster(components(centroids).tolist(), "array<long>").alias("centroid"))
