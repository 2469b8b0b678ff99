"""Driver activity, trip status, ride documents, as-of profiles and pickup zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import intervals as I
from tripflow.operators.clustering import kmeans_zones
from tripflow.operators.conform import MAX_MINUTES
from tripflow.operators.documents import ride_documents as build_documents
from tripflow.operators.status import current_status, status_events
from tripflow.plans.common import clean_history
from tripflow.session import ensure_utc, job_dir
from tripflow.sources import tables


def driver_shifts(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    """Each driver's clean trips split into shifts at breaks longer than ``gap``."""
    return I.driver_shifts(clean_history(spark, root, ["driver_id"]), gap, MAX_MINUTES)


def overlapping_driver_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per driver: overlapping trip pairs and peak simultaneous trips."""
    return I.overlap_stats(clean_history(spark, root, ["driver_id"]), MAX_MINUTES)


def driver_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and day: microseconds on at least one trip and the share of the day."""
    return I.busy_time(clean_history(spark, root, ["driver_id"]))


def trip_status_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Started and completed events per clean trip, stored partitioned by event date.

    The events are written under ``out`` (default: a fresh folder in the
    shared checkpoint folder) and read back.
    """
    events = status_events(clean_history(spark, root, []))
    path = out or job_dir(spark, "trip_status_events")
    events.withColumn("event_date", F.to_date("event_time")).write.mode("overwrite") \
        .partitionBy("event_date").parquet(path)
    return spark.read.parquet(path).select("trip_id", "status", "event_time")


def current_trip_status(spark: SparkSession, root: str, as_of: str = "2026-03-01T12:00:00") -> DataFrame:
    """Latest status of every trip at ``as_of`` from its status events."""
    return current_status(status_events(clean_history(spark, root, [])), as_of)


def ride_documents(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips with vehicle, driver and customer as nested records (null when unmatched)."""
    trips = clean_history(spark, root).select("trip_id", "start_time", "end_time", "start_lat", "start_lon",
                                              "end_lat", "end_lon", "status", "vehicle_id", "driver_id",
                                              "customer_id")
    docs = build_documents(trips, tables.vehicles(spark, root), tables.user_profiles(spark, root))
    return docs.select("trip_id", "start_time", "end_time", "start_lat", "start_lon", "end_lat", "end_lon",
                       "status", "vehicle", "driver", "customer")


def trips_with_driver_profile_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each clean trip with the driver's profile version in effect at its start."""
    ensure_utc(spark)
    trips = clean_history(spark, root, ["driver_id"]).select("trip_id", "driver_id", "start_time")
    versions = tables.user_profiles(spark, root).select(
        F.col("user_id").alias("_uid"), F.col("received_at").alias("profile_received_at"), "user_rating",
        "is_active", "years_of_experience", F.col("vehicle_id").alias("profile_vehicle_id"))
    j = I.asof_versions(trips, versions, trips["driver_id"], "_uid", F.col("start_time").cast("timestamp"),
                        "profile_received_at", "trip_id")
    return j.select("trip_id", "driver_id", "start_time", "profile_received_at", "user_rating", "is_active",
                    "years_of_experience", "profile_vehicle_id")


def pickup_zone_clusters(spark: SparkSession, root: str, k: int = 20, max_rounds: int = 50) -> DataFrame:
    """Pickup points of clean trips grouped into at most k zones by k-means."""
    t = clean_history(spark, root, ["start_lat", "start_lon"]).filter(
        F.col("start_lat").isNotNull() & F.col("start_lon").isNotNull())
    pts = t.select(F.col("start_lat").alias("lat"), F.col("start_lon").alias("lon"))
    return kmeans_zones(pts, k, max_rounds)
