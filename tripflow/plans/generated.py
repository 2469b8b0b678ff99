"""Generated tables sized from the stored tables, with ids guaranteed new.

Each job reads a stored table and checks generated ids against the stored ids.
Where no number of rows is given, the generated table is sized like the stored
one (one distinct count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import ensure_utc
from tripflow.sources import generate as G
from tripflow.sources import tables

SEED = 42
AS_OF = "2026-03-01T00:00:00"


def _distinct(df: DataFrame, col: str) -> int:
    return df.select(col).distinct().count()


def generate_vehicles(spark: SparkSession, root: str, seed: int = SEED, n: int | None = None) -> DataFrame:
    """``n`` vehicles (default: as many as are registered), with ids unused by the registrations."""
    ensure_utc(spark)
    v = tables.vehicles(spark, root)
    n = _distinct(v, "vehicle_id") if n is None else n
    return G.avoid_ids(G.gen_vehicles(spark, n, seed), "vehicle_id", v, "vehicle_id", seed)


def generate_users(spark: SparkSession, root: str, user_type: str | Column | None = "driver", gender: str | Column | None = "M",
                   seed: int = SEED, n: int | None = None, as_of: str = AS_OF) -> DataFrame:
    """``n`` users of ``user_type`` (default: as many as there are profiled users), ids unused by the profiles."""
    ensure_utc(spark)
    p = tables.user_profiles(spark, root)
    n = _distinct(p, "user_id") if n is None else n
    return G.avoid_ids(G.gen_users(spark, n, user_type, gender, seed, as_of), "user_id", p, "user_id", seed)


def generate_drivers(spark: SparkSession, root: str, seed: int = SEED, n: int | None = None, n_vehicles: int | None = None,
                     gender: str | Column | None = None, as_of: str = AS_OF) -> DataFrame:
    """``n`` drivers, each with one of ``n_vehicles`` generated vehicles (defaults: sized like profiles and registrations)."""
    ensure_utc(spark)
    p = tables.user_profiles(spark, root)
    n = _distinct(p, "user_id") if n is None else n
    n_vehicles = _distinct(tables.vehicles(spark, root), "vehicle_id") if n_vehicles is None else n_vehicles
    return G.avoid_ids(G.gen_drivers(spark, n, n_vehicles, gender, seed, as_of), "user_id", p, "user_id", seed)


def generate_customers(spark: SparkSession, root: str, seed: int = SEED, n: int | None = None,
                       gender: str | Column | None = "F", as_of: str = AS_OF) -> DataFrame:
    """``n`` customers (default: sized like the profiles), with tier, ride count and average fare."""
    ensure_utc(spark)
    p = tables.user_profiles(spark, root)
    n = _distinct(p, "user_id") if n is None else n
    return G.avoid_ids(G.gen_customers(spark, n, gender, seed, as_of), "user_id", p, "user_id", seed)


def generate_trips(spark: SparkSession, root: str, seed: int = SEED, spacing: str = "1 second", n: int | None = None,
                   as_of: str = AS_OF, bbox: tuple[float, float, float, float] | None = None) -> DataFrame:
    """``n`` started trips (default: as many as the landed table holds), ids unused by it."""
    ensure_utc(spark)
    h = tables.trip_history(spark, root)
    n = _distinct(h, "trip_id") if n is None else n
    return G.avoid_ids(G.gen_trips(spark, n, seed, as_of, spacing, bbox), "trip_id", h, "trip_id", seed)


def _users_of_type(profiles: DataFrame, user_type: str) -> int:
    latest = profiles.groupBy("user_id").agg(F.max_by(F.lower(F.trim("user_type")), "received_at").alias("t"))
    return max(1, latest.filter(F.col("t") == user_type).count())


def link_trips(spark: SparkSession, root: str, seed: int = SEED, n_customers: int | None = None,
               n_drivers: int | None = None, n_vehicles: int | None = None) -> DataFrame:
    """Every landed trip row given a generated customer, driver and vehicle.

    Party counts that are not given follow the stored tables: customers and
    drivers from the profiles' latest types, vehicles from the registrations.
    """
    ensure_utc(spark)
    p = tables.user_profiles(spark, root)
    linked = G.link_trips(
        tables.trip_history(spark, root),
        _users_of_type(p, "customer") if n_customers is None else n_customers,
        _users_of_type(p, "driver") if n_drivers is None else n_drivers,
        max(1, _distinct(tables.vehicles(spark, root), "vehicle_id")) if n_vehicles is None else n_vehicles, seed)
    return linked.select("trip_id", "start_time", "end_time", "customer_id", "driver_id", "vehicle_id")
