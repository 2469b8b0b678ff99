"""Trip volume, minutes and distance per time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.metrics import active_trips, trip_metrics
from tripflow.plans.common import COORDS, clean_history, topic_trips


def hourly_trip_volume(spark: SparkSession, root: str) -> DataFrame:
    """From the raw topic: trips started per hour with their minutes and metres.

    Decode both body formats, validate, keep the earliest delivery per
    trip, then aggregate per one-hour window of start time.
    """
    return trip_metrics(topic_trips(spark, root), "1 hour")


def trip_metrics_windows(spark: SparkSession, root: str, window: str = "5 minutes") -> DataFrame:
    """Trips, minutes and metres per tumbling window of start time over clean landed trips."""
    return trip_metrics(clean_history(spark, root, COORDS), window)


def trip_metrics_sliding(spark: SparkSession, root: str, window: str = "60 minutes",
                         slide: str = "15 minutes") -> DataFrame:
    """Trips, minutes and metres per sliding window (each trip in window/slide windows)."""
    return trip_metrics(clean_history(spark, root, COORDS), window, slide)


def active_trips_by_tick(spark: SparkSession, root: str, tick: str = "5 minutes") -> DataFrame:
    """Trips under way at each tick: start_time < tick <= end_time."""
    return active_trips(clean_history(spark, root, []), tick)
