"""Pickup zones by Lloyd's k-means on (lat, lon) in plain degrees.

Each round is one distributed pass: points are assigned to the nearest of
at most ``k`` centres by a column expression (the centres travel inside
the plan as literals, so there is no join), then summed per zone with
partial aggregation.  Only the ``k`` new centres return to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_zone(lat: Column, lon: Column, centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre by squared degree distance; ties to the lower index."""
    d = F.array(*[(lat - F.lit(a)) * (lat - F.lit(a)) + (lon - F.lit(b)) * (lon - F.lit(b)) for a, b in centers])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def _round(points: DataFrame, centers: list[tuple[float, float]]) -> list[tuple[int, float, float, int]]:
    """One Lloyd step: assign, then mean per zone (partial aggregation, at most k groups)."""
    z = points.select(nearest_zone(F.col("lat"), F.col("lon"), centers).alias("zone_id"), "lat", "lon")
    rows = z.groupBy("zone_id").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                                    F.count(F.lit(1)).alias("n")).collect()
    return sorted((r["zone_id"], r["lat"], r["lon"], r["n"]) for r in rows)


def grid_seeds(points: DataFrame, k: int, cell_deg: float = 1.0, rounds: int = 100) -> list[tuple[float, float]]:
    """Initial centres from a grid summary of the points.

    Points are summarised per ``cell_deg`` cell (count and mean position).
    A 1-degree grid has at most 64,800 cells whatever the data size, so the
    summary is small enough to cluster on the driver: weighted k-means++
    seeding with a fixed seed, then weighted Lloyd steps.  The exact rounds
    on all points then start close to a fixed point.
    """
    cells = points.groupBy(F.floor(F.col("lat") / cell_deg).alias("cy"), F.floor(F.col("lon") / cell_deg).alias("cx")) \
        .agg(F.count(F.lit(1)).alias("n"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon")) \
        .orderBy("cy", "cx").collect()
    if not cells:
        return []
    xy = np.array([(r["lat"], r["lon"]) for r in cells], dtype=float)
    w = np.array([r["n"] for r in cells], dtype=float)
    rng = np.random.default_rng(0)
    chosen = [int(np.argmax(w))]
    d2 = ((xy - xy[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < min(k, len(xy)):
        p = w * d2
        if p.sum() <= 0:
            break
        i = int(rng.choice(len(xy), p=p / p.sum()))
        chosen.append(i)
        d2 = np.minimum(d2, ((xy - xy[i]) ** 2).sum(axis=1))
    c = xy[chosen].copy()
    for _ in range(rounds):
        lab = ((xy[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        nc = c.copy()
        for j in range(len(c)):
            m = lab == j
            if m.any():
                nc[j] = (xy[m] * w[m, None]).sum(axis=0) / w[m].sum()
        if np.allclose(nc, c, atol=1e-12, rtol=0):
            break
        c = nc
    return [tuple(map(float, row)) for row in c]


def kmeans_zones(points: DataFrame, k: int = 20, max_rounds: int = 50, tol: float = 1e-9) -> DataFrame:
    """Cluster ``points`` (columns lat, lon) into at most ``k`` zones.

    Rounds stop when no centre moves more than ``tol`` degrees, or after
    ``max_rounds``.  Zones that lose all their points are dropped.
    Output: zone_id, center_lat, center_lon, pickups for non-empty zones.
    """
    pts = points.select(F.col("lat").cast("double"), F.col("lon").cast("double")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    centers = grid_seeds(pts, k)
    for _ in range(max_rounds):
        if not centers:
            break
        stats = _round(pts, centers)
        new = [(lat, lon) for _, lat, lon, _ in stats]
        moved = len(new) != len(centers) or any(
            abs(a - centers[i][0]) > tol or abs(b - centers[i][1]) > tol for i, a, b, _ in stats)
        centers = new
        if not moved:
            break
    z = pts.select(nearest_zone(F.col("lat"), F.col("lon"), centers).alias("zone_id"), "lat", "lon")
    return z.groupBy("zone_id").agg(F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon"),
                                    F.count(F.lit(1)).alias("pickups"))
