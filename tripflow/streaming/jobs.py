"""Live jobs fed by the ride topic.

Every job declares the message schema, checkpoints its progress and writes
through an exactly-once sink (the file sink, or ``foreachBatch`` with
idempotent partition overwrites), so a restart neither loses nor repeats
output.  One watermark is set, on trip start time; trips starting more than
10 minutes after their publication (a wrong device clock) are left out of
the live tables, because they would push the watermark ahead and starve
every open window.  They still reach the stored trips table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.times import epoch_us
from tripflow.operators.conform import MAX_MINUTES, conform_messages
from tripflow.operators.dedupe import dedupe_stream
from tripflow.operators.documents import ride_documents
from tripflow.operators.metrics import trip_metrics, with_minutes
from tripflow.operators.vehicles import latest_registrations
from tripflow.schemas import MESSAGE_SCHEMA, TRIP_COLUMNS
from tripflow.session import ensure_utc, job_dir
from tripflow.sources import tables

WATERMARK = "10 minutes"
#: Files that a micro-batch takes at most, so that a backlog is worked off in
#: steps and the watermark lets go of old trip ids on the way.
FILES_PER_TRIGGER = 256
FUTURE_TOLERANCE_US = 10 * 60 * 1_000_000


def message_stream(spark: SparkSession, root: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The stored topic dump read as a stream with the declared record schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob keeps the parent folder as base path when the dump is one file.
    return reader.parquet(tables.table_path(root, tables.RIDE_MESSAGES).replace(".parquet", "[.]parquet"))


def valid_trip_stream(messages: DataFrame) -> DataFrame:
    """Valid trips from a record stream, with publish time and partition/offset."""
    c = conform_messages(messages, keep=("topic", "partition", "offset", "timestamp"))
    return c.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def live_trips(messages: DataFrame, lateness: str = WATERMARK) -> DataFrame:
    """Valid trips once per trip_id within the watermark, future-dated trips excluded.

    Adds ``start_ts`` (zoned copy of start_time) carrying the watermark.
    """
    v = valid_trip_stream(messages)
    v = v.filter(epoch_us(F.col("start_time")) <= epoch_us(F.col("timestamp")) + F.lit(FUTURE_TOLERANCE_US))
    return dedupe_stream(v, lateness)


def _run(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
         output_mode: str = "append") -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode(output_mode).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.trigger(availableNow=True).start(path)
    q.awaitTermination()
    return q


def _paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    """The table's path and its checkpoint, which lies beside the table unless given,
    so that a later run with the same ``out`` goes on where the last one stopped."""
    out = out or os.path.join(job_dir(spark, name), "table")
    return out, checkpoint or f"{out.rstrip('/')}-checkpoint"


def write_batch_partitions(df: DataFrame, path: str, batch_id: int, partition_by: str) -> None:
    """Idempotent append of one micro-batch: its own (partition, batch) folders are overwritten."""
    tables.write_table(df.withColumn("ingest_batch", F.lit(batch_id)), path, [partition_by, "ingest_batch"],
                       mode="overwrite", dynamic_overwrite=True)


def not_stored_before(rows: DataFrame, path: str, batch_id: int, partition_by: str) -> DataFrame:
    """Rows whose record no earlier micro-batch has stored.

    Copies of a record have its date, so only the batch's dates are read: one
    entry for each calendar day at most.
    """
    stored = tables.stored_or_none(rows.sparkSession, path) if batch_id else None
    if stored is None:
        return rows
    days = [r[0] for r in rows.select(partition_by).distinct().collect()]
    seen = stored.filter(tables.on_days(partition_by, days) & (F.col("ingest_batch") < batch_id))
    return rows.join(seen.select("partition", "offset"), ["partition", "offset"], "left_anti")


def ingest(messages: DataFrame, trips_path: str, rejected_path: str, checkpoint: str) -> StreamingQuery:
    """Validate each record; store valid trips by trip_date and rejected records apart.

    Records repeated verbatim are stored once, also when a copy comes in a
    later micro-batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = batch.dropDuplicates(["topic", "partition", "offset"])
        c = conform_messages(recs, keep=("partition", "offset", "timestamp", "value")).persist()
        try:
            valid = c.filter(F.col("reject_reason").isNull()).select(
                "partition", "offset", "timestamp", *TRIP_COLUMNS, F.to_date("start_time").alias("trip_date"))
            rejected = c.filter(F.col("reject_reason").isNotNull()).select(
                "partition", "offset", "timestamp", "value", "reject_reason",
                F.to_date("timestamp").alias("publish_date"))
            for rows, path, date in ((valid, trips_path, "trip_date"), (rejected, rejected_path, "publish_date")):
                write_batch_partitions(not_stored_before(rows, path, batch_id, date), path, batch_id, date)
        finally:
            c.unpersist()

    q = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_ingest_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the topic into the stored trips table (by trip_date) and a rejected table."""
    base = out or job_dir(spark, "stream_ingest")
    trips_path = os.path.join(base, "trips")
    ingest(message_stream(spark, root), trips_path, os.path.join(base, "rejected"), os.path.join(base, "checkpoint"))
    return spark.read.parquet(trips_path).select("partition", "offset", "timestamp", *TRIP_COLUMNS, "trip_date")


def dedupe_trips_stream(spark: SparkSession, root: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Valid trips with re-sent copies dropped within a 10-minute watermark on start time."""
    path, ck = _paths(spark, "dedupe_stream", out, checkpoint)
    live = live_trips(message_stream(spark, root)).select("partition", "offset", "timestamp", *TRIP_COLUMNS)
    _run(live, path, ck)
    return spark.read.parquet(path)


def live_trip_volume(messages: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Streaming trips, minutes and metres per window of start time (append as windows close)."""
    return trip_metrics(live_trips(messages), window, time_col="start_ts")


def live_trip_volume_stream(spark: SparkSession, root: str, out: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Live five-minute trip volume table fed from the topic stream."""
    path, ck = _paths(spark, "live_volume", out, checkpoint)
    _run(live_trip_volume(message_stream(spark, root)), path, ck)
    return spark.read.parquet(path)


def live_active_trips(messages: DataFrame, tick: str = "5 minutes", max_minutes: int = MAX_MINUTES) -> DataFrame:
    """Trips under way per tick, as a streaming aggregation.

    A trip is under way at tick t when start < t <= end.  With trips at most
    ``max_minutes`` long, the sliding windows [t - max_minutes, t) that hold
    its start are exactly its candidate ticks; keeping end >= t leaves its
    true ones.  Each trip expands to max_minutes / tick rows.
    """
    t = live_trips(messages)
    w = F.window("start_ts", f"{max_minutes} minutes", tick)
    x = t.select(w.alias("w"), "end_time").filter(F.col("end_time").cast("timestamp") >= F.col("w.end"))
    g = x.groupBy("w").agg(F.count(F.lit(1)).alias("active_trips"))
    return g.select(F.col("w.end").cast("timestamp_ntz").alias("tick"), "active_trips")


def live_active_trips_stream(spark: SparkSession, root: str, out: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Live count of trips under way at each five-minute tick."""
    path, ck = _paths(spark, "live_active", out, checkpoint)
    _run(live_active_trips(message_stream(spark, root)), path, ck)
    return spark.read.parquet(path)


def live_vehicle_categories(messages: DataFrame, vehicles: DataFrame, window: str = "1 hour") -> DataFrame:
    """Per window and vehicle category: trips, minutes, distinct vehicles.

    Trips are combined per window and vehicle first, so the busiest vehicle
    reaches the join to the latest registrations as one row per window.
    Unknown vehicles form the null category.
    """
    per = with_minutes(live_trips(messages)).groupBy(F.window("start_ts", window).alias("w"), "vehicle_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("minutes").alias("minutes"))
    cat = latest_registrations(vehicles, ["vehicle_category"]).select(F.col("vehicle_id").alias("_vid"), "vehicle_category")
    j = per.join(cat, per["vehicle_id"] == cat["_vid"], "left")
    g = j.groupBy(F.window("w", window).alias("w"), "vehicle_category").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("minutes").cast("bigint").alias("total_minutes"),
        F.count("vehicle_id").alias("distinct_vehicles"),
    )
    return g.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                    "vehicle_category", "trips", "total_minutes", "distinct_vehicles")


def live_vehicle_category_stream(spark: SparkSession, root: str, out: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Live hourly per-category trips and distinct vehicles from the topic stream."""
    path, ck = _paths(spark, "live_categories", out, checkpoint)
    _run(live_vehicle_categories(message_stream(spark, root), tables.vehicles(spark, root)), path, ck)
    return spark.read.parquet(path)


DOC_VEHICLE = ["vehicle_make", "vehicle_model", "vehicle_category", "vehicle_model_year"]
DOC_DRIVER = ["user_rating", "is_active", "years_of_experience"]
DOC_CUSTOMER = ["user_rating", "is_active", "customer_loyalty_status"]


def ride_documents_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Enrich each valid record of the stream with vehicle, driver and customer structs,
    stored partitioned by start date."""
    base = out or job_dir(spark, "ride_documents_stream")
    path, ck = os.path.join(base, "documents"), os.path.join(base, "checkpoint")
    vehicles, profiles = tables.vehicles(spark, root), tables.user_profiles(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = batch.dropDuplicates(["topic", "partition", "offset"])
        v = valid_trip_stream(recs).withColumn("start_date", F.to_date("start_time"))
        v = not_stored_before(v, path, batch_id, "start_date").drop("start_date")
        docs = ride_documents(v, vehicles, profiles, DOC_VEHICLE, DOC_DRIVER, DOC_CUSTOMER)
        docs = docs.select("partition", "offset", "trip_id", "start_time", "end_time", "start_lat", "start_lon",
                           "end_lat", "end_lon", "status", "vehicle", "driver", "customer",
                           F.to_date("start_time").alias("start_date"))
        write_batch_partitions(docs, path, batch_id, "start_date")

    q = message_stream(spark, root).writeStream.foreachBatch(handle).option("checkpointLocation", ck) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(path).drop("start_date", "ingest_batch")


def offered_trips(messages: DataFrame, trigger: str = "1 minute") -> DataFrame:
    """Start of every trip that the live jobs are offered, and the trigger that takes it up (its publish time, rounded down)."""
    trips = valid_trip_stream(messages.dropDuplicates(["topic", "partition", "offset"]))
    trips = trips.filter(epoch_us(F.col("start_time")) <= epoch_us(F.col("timestamp")) + F.lit(FUTURE_TOLERANCE_US))
    return trips.select("start_time", F.window("timestamp", trigger)["start"].alias("run"))


def late_drops(offered: DataFrame, lateness: str = WATERMARK) -> DataFrame:
    """Per publish day, the trips offered and those that came too late for the watermark.

    A trip is dropped if it starts more than ``lateness`` before the latest
    start that earlier triggers have seen. Only the latest start of each trigger
    is compared with those before it: inside its day, and day by day.
    """
    day = F.to_date("run").alias("publish_day")
    runs = offered.groupBy(day, "run").agg(F.max("start_time").alias("latest"))
    days = runs.groupBy("publish_day").agg(F.max("latest").alias("latest"))
    # One row for each calendar day.
    earlier_days = F.max("latest").over(Window.orderBy("publish_day").rowsBetween(Window.unboundedPreceding, -1))
    earlier_runs = F.max("latest").over(Window.partitionBy("publish_day").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    seen = (runs.withColumn("today", earlier_runs).join(days.select("publish_day", earlier_days.alias("before")), "publish_day")
            .select("run", F.greatest("today", "before").alias("seen")))
    late = F.col("start_time") < F.col("seen") - F.expr(f"INTERVAL {lateness}")
    return offered.join(seen, "run").groupBy(day).agg(F.count("*").alias("offered"), F.count_if(late).alias("dropped"))


def stream_late_drop_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trips that the live jobs drop as too late for their watermark, per publish day."""
    ensure_utc(spark)
    path = out or job_dir(spark, "offered_trips")
    offered_trips(tables.ride_messages(spark, root)).write.mode("overwrite").parquet(path)
    return late_drops(spark.read.parquet(path))
