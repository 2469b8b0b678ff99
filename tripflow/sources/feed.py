"""Unbounded feeds of generated trips from Spark's rate sources.

Row ``value`` of the ``rate-micro-batch`` source becomes trip number
``value`` (ids and draws keyed by it) starting at the source's
``timestamp``.  The source's offsets live in the query checkpoint, so a
restarted feed resumes with the next trip number: nothing repeats or is
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.generate import trip_columns


def gen_trip_stream(spark: SparkSession, rows_per_batch: int, seed: int = 0, start_ms: int = 0,
                    advance_ms: int = 1000, bbox=(-90.0, 90.0, -180.0, 180.0)) -> DataFrame:
    """Streaming DataFrame of started trips, ``rows_per_batch`` per micro-batch.

    Trip start times come from the rate source: batch ``b`` is stamped
    ``start_ms + b * advance_ms`` (epoch milliseconds, UTC).
    """
    rate = (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", rows_per_batch)
            .option("startTimestamp", start_ms)
            .option("advanceMillisPerBatch", advance_ms).load())
    return trip_columns(rate, seed, F.col("value"), F.col("timestamp").cast("timestamp_ntz"), bbox)


def gen_live_trips(spark: SparkSession, trips_per_second: int, seed: int = 0,
                   bbox=(-90.0, 90.0, -180.0, 180.0)) -> DataFrame:
    """Streaming DataFrame of trips that start as the clock runs, spread over each second."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", trips_per_second).load()
    return trip_columns(rate, seed, F.col("value"), F.col("timestamp").cast("timestamp_ntz"), bbox)


def run_feed(feed: DataFrame, path: str, checkpoint: str, batches: int = 1) -> None:
    """Append ``batches`` micro-batches of the feed to ``path`` (resumes from ``checkpoint``)."""
    for _ in range(batches):
        q = (feed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(path))
        q.awaitTermination()
