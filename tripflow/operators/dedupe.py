"""Keep one row per key.

Copies are removed with a window ``row_number() == 1``; Spark plans a
partial ``WindowGroupLimit`` before the shuffle, so duplicates are dropped
map-side and only survivors cross the network.  Trip ids are near unique,
so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import duration_within
from tripflow.operators.conform import MAX_MINUTES, MIN_MINUTES


def tie_break(df: DataFrame, exclude: list[str]) -> list[Column]:
    """Every other column ascending, nulls last: a total order for rows tied on the key.

    Picking among differing copies deterministically keeps results stable
    across reruns and across stage retries after an executor is lost.
    """
    orderable = [c for c, t in df.dtypes if c not in exclude and not t.startswith(("map", "array", "struct"))]
    return [F.col(c).asc_nulls_last() for c in orderable]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column], exclude: list[str] | None = None) -> DataFrame:
    """The first row per ``keys`` by ``order``; remaining ties broken by :func:`tie_break`."""
    w = Window.partitionBy(*keys).orderBy(*order, *tie_break(df, list(keys) + list(exclude or [])))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_received(rows: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the one with the greatest ``received_at``.

    With ``columns``, only those are read besides the two; ties between
    differing rows are then broken on them.
    """
    if columns is not None:
        rows = rows.select(*[c for c in rows.columns if c in {key, "received_at", *columns}])
    return first_per_key(rows, [key], [F.col("received_at").desc()], ["received_at"])


def distinct_records(messages: DataFrame) -> DataFrame:
    """Topic records once per (topic, partition, offset): repeated reads are copies."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def dedupe_trips(history: DataFrame) -> DataFrame:
    """One row per trip_id of a landed trips table: the latest ``ingested_at`` wins."""
    return first_per_key(history, ["trip_id"], [F.col("ingested_at").desc()], ["ingested_at"])


def clean_trips(history: DataFrame, min_minutes: int = MIN_MINUTES, max_minutes: int = MAX_MINUTES) -> DataFrame:
    """Deduplicated landed trips with a known end and a plausible duration."""
    trips = dedupe_trips(history)
    return trips.filter(F.col("end_time").isNotNull()
                        & duration_within(F.col("start_time"), F.col("end_time"), min_minutes, max_minutes))


def earliest_delivery(valid: DataFrame) -> DataFrame:
    """One row per trip_id among valid topic records: earliest (timestamp, partition, offset)."""
    return first_per_key(valid, ["trip_id"], [F.col("timestamp"), F.col("partition"), F.col("offset")])


def dedupe_stream(trips: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Streaming dedupe by trip_id within a watermark on start time.

    The watermark needs a zoned timestamp column; ``start_ts`` is added and
    kept so downstream windowed aggregations inherit the watermark.
    """
    with_ts = trips.withColumn("start_ts", F.col("start_time").cast("timestamp"))
    return with_ts.withWatermark("start_ts", lateness).dropDuplicatesWithinWatermark(["trip_id"])


def one_per_trip(trips: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Keep one delivery per trip_id from topic records, batch or stream.

    Batch: the earliest (timestamp, partition, offset) per trip.  Stream:
    copies within the watermark on start time are dropped (Spark's Kafka
    sink delivers at least once, so copies arrive close together).
    """
    return dedupe_stream(trips, lateness) if trips.isStreaming else earliest_delivery(trips)
