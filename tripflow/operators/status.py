"""Trip status updates: started at the start, completed at the scheduled end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def status_events(trips: DataFrame) -> DataFrame:
    """Two events per trip: (trip_id, started, start_time) and (trip_id, completed, end_time)."""
    return trips.select("trip_id", F.inline(F.array(
        F.struct(F.lit("started").alias("status"), F.col("start_time").alias("event_time")),
        F.struct(F.lit("completed").alias("status"), F.col("end_time").alias("event_time")),
    )))


def current_status(events: DataFrame, as_of: str) -> DataFrame:
    """Latest status per trip at ``as_of`` (naive UTC); completed wins a tie."""
    seen = events.filter(F.col("event_time") <= F.lit(as_of).cast("timestamp_ntz"))
    rank = F.when(F.col("status") == "completed", F.lit(1)).otherwise(F.lit(0))
    latest = seen.groupBy("trip_id").agg(
        F.max_by(F.struct("status", "event_time"), F.struct(F.col("event_time"), rank)).alias("s"))
    return latest.select("trip_id", "s.status", "s.event_time")
