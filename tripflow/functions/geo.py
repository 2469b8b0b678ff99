"""Great-circle distance and grid cells on decimal coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance figure.
EARTH_RADIUS_M = 6371008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres as a double; null if any coordinate is null.

    ``least(1, a)`` guards against rounding just above 1 for antipodal
    points.  ``least`` skips nulls, so nulls are handled explicitly.
    """
    p1 = F.radians(lat1.cast("double"))
    p2 = F.radians(lat2.cast("double"))
    # Differences are taken exactly on the decimals, then converted.
    dphi = F.radians((lat2 - lat1).cast("double"))
    dlmb = F.radians((lon2 - lon1).cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    d = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
    any_null = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    return F.when(~any_null, d)


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance rounded to whole metres (bigint), null-safe."""
    return F.round(haversine_m(lat1, lon1, lat2, lon2)).cast("bigint")


def grid_cell(coord: Column, cell_deg: float) -> Column:
    """Index of the grid cell holding ``coord``: floor(coord / cell_deg).

    Computed on decimals so that values on a cell edge land exactly.
    """
    return F.floor(coord.cast("decimal(12,7)") / F.lit(cell_deg).cast("decimal(12,7)")).cast("bigint")


def lon_in_range(lon: Column, lon_min: float, lon_max: float) -> Column:
    """Longitude test that wraps across the antimeridian when lon_min > lon_max."""
    if lon_min <= lon_max:
        return (lon >= lon_min) & (lon <= lon_max)
    return (lon >= lon_min) | (lon <= lon_max)


def in_bbox(lat: Column, lon: Column, lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> Column:
    """True when the point lies in the box; a null coordinate is outside."""
    inside = (lat >= lat_min) & (lat <= lat_max) & lon_in_range(lon, lon_min, lon_max)
    return F.coalesce(inside, F.lit(False))
