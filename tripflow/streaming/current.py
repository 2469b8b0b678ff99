"""Tables with one current row per key, fed by streams whose rows come in any order.

What is known of a key is combined by rules that give the same result in any
order and any number of times, such as the earliest message or the latest
report. A micro-batch therefore only adds what it brings, in files of its own
that a repeated batch writes again; it waits for nothing, keeps no state and
never misses a row that comes days late. A reader combines the files once more.
Every ``WHOLE_EVERY`` batches the table is stored whole in a new folder, where
readers start from then on; the folders before it may be deleted.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import grid_cell
from tripflow.functions.times import epoch_us
from tripflow.operators.conform import conform_messages
from tripflow.operators.metrics import rank_within
from tripflow.schemas import CLOSING_SCHEMA, PARTY_FIELDS
from tripflow.session import ensure_utc, job_dir
from tripflow.sources import tables
from tripflow.streaming.jobs import FILES_PER_TRIGGER, message_stream

WHOLE_EVERY = 50

Combine = Callable[[DataFrame], DataFrame]


def current_rows(spark: SparkSession, path: str, combine: Combine) -> DataFrame:
    """The current row of every key stored in ``path``."""
    stored = spark.read.parquet(path)
    newest = stored.agg(F.max("since_batch")).head()[0]
    return combine(stored.where(F.col("since_batch") == newest).drop("since_batch", "batch"))


def keep_current(facts: DataFrame, combine: Combine, path: str, checkpoint: str | None = None, whole_every: int = WHOLE_EVERY,
                 condense: Combine | None = None) -> DataFrame:
    """Add all that the stream ``facts`` offers to the table ``path`` and return its current rows.

    ``combine`` reduces rows to one for each key, with the same columns.
    ``condense`` first turns the rows of a batch into such rows, where they are
    not. A later run with the same ``path`` goes on where this one stopped.
    """
    def store(batch: DataFrame, number: int) -> None:
        since = number - number % whole_every
        rows = condense(batch) if condense else combine(batch)
        if number and number == since:
            before = batch.sparkSession.read.parquet(f"{path}/since_batch={number - whole_every}").drop("batch")
            rows = combine(rows.unionByName(before))
        rows.write.mode("overwrite").parquet(f"{path}/since_batch={since}/batch={number}")

    stream = facts.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint or f"{path.rstrip('/')}-checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()
    return current_rows(facts.sparkSession, path, combine)


def closing_stream(spark: SparkSession, root: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Reports of ended trips as a stream."""
    ensure_utc(spark)
    reader = spark.readStream.schema(CLOSING_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob keeps the parent folder as base path when the table is one file.
    return reader.parquet(tables.table_path(root, tables.TRIP_CLOSINGS).replace(".parquet", "[.]parquet"))


def trip_facts(messages: DataFrame, closings: DataFrame) -> DataFrame:
    """What valid messages and closing reports say of each trip: trip_id, trip, closing."""
    first = F.struct("timestamp", "partition", "offset", "start_time", *PARTY_FIELDS)
    last = F.struct("received_at", "status", "ended_at", "fare_amount")
    trips = conform_messages(messages, keep=("partition", "offset", "timestamp")).where("reject_reason is null").select("trip_id", first.alias("trip"))
    return trips.unionByName(closings.select("trip_id", last.alias("closing")), allowMissingColumns=True)


def combine_trip_facts(facts: DataFrame) -> DataFrame:
    """The earliest message and the latest closing report of each trip."""
    return facts.groupBy("trip_id").agg(F.min("trip").alias("trip"), F.max("closing").alias("closing"))


def settle_trips(messages: DataFrame, closings: DataFrame, path: str) -> DataFrame:
    """Rides with their final status, real end and fare, kept in ``path`` from both streams.

    A report may come before its trip or days after, and a corrected one
    replaces it. A trip without a report is started; reports of trips that no
    valid message names wait for one.
    """
    known = keep_current(trip_facts(messages, closings), combine_trip_facts, path).where("trip is not null")
    status = F.when(F.col("closing").isNull(), F.lit("started")).otherwise(F.col("closing.status"))
    return known.select("trip_id", "trip.start_time", *[f"trip.{p}" for p in PARTY_FIELDS], status.alias("status"), "closing.ended_at", "closing.fare_amount")


def settle_trips_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The rides table settled from the topic and the closing reports."""
    return settle_trips(message_stream(spark, root), closing_stream(spark, root), out or os.path.join(job_dir(spark, "rides"), "table"))


def combine_vehicle_trips(facts: DataFrame) -> DataFrame:
    """The trip of each vehicle that started last."""
    return facts.groupBy("vehicle_id").agg(F.max("trip").alias("trip"))


def fleet_status(messages: DataFrame, path: str) -> DataFrame:
    """The most recent trip of every vehicle, kept in ``path``.

    A message that comes late never replaces a newer trip; of trips with the
    same start the greater id counts. Trips that claim to start after their
    publication come from wrong clocks and are left out.
    """
    trips = conform_messages(messages, keep=("timestamp",)).where("reject_reason is null and vehicle_id is not null")
    trips = trips.where(epoch_us(F.col("start_time")) <= epoch_us(F.col("timestamp")))
    trip = F.struct("start_time", "trip_id", "driver_id", "end_time", "start_lat", "start_lon", "end_lat", "end_lon")
    latest = keep_current(trips.select("vehicle_id", trip.alias("trip")), combine_vehicle_trips, path)
    return latest.select("vehicle_id", *[f"trip.{c}" for c in ("trip_id", "driver_id", "start_time", "end_time", "start_lat", "start_lon", "end_lat", "end_lon")])


def live_fleet_status_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Where every vehicle was last sent, kept current from the topic."""
    return fleet_status(message_stream(spark, root), out or os.path.join(job_dir(spark, "fleet"), "table"))


def overdue_facts(messages: DataFrame, closings: DataFrame, grace: str) -> DataFrame:
    """What each row says of a trip's due time and its first report, and when it was seen."""
    read = conform_messages(messages, keep=("partition", "offset", "timestamp"))
    due = F.struct("timestamp", "partition", "offset", (F.col("end_time") + F.expr(f"INTERVAL {grace}")).alias("due_at"), *PARTY_FIELDS)
    valid = F.col("reject_reason").isNull()
    trips = read.select(F.when(valid, F.col("trip_id")).alias("trip_id"), F.when(valid, due).alias("trip"), F.col("timestamp").alias("seen_at"))
    reports = closings.select("trip_id", F.col("received_at").alias("reported_at"), F.col("received_at").alias("seen_at"))
    return trips.unionByName(reports, allowMissingColumns=True)


def combine_overdue_facts(facts: DataFrame) -> DataFrame:
    """First message, first report and last sign of each trip; rows without a trip count as one."""
    return facts.groupBy("trip_id").agg(F.min("trip").alias("trip"), F.min("reported_at").alias("reported_at"), F.max("seen_at").alias("seen_at"))


def overdue_trips(messages: DataFrame, closings: DataFrame, path: str, grace: str = "30 minutes") -> DataFrame:
    """Trips that nobody reported ended within ``grace`` of their scheduled end.

    The clock is the latest time in either stream, so an alert needs no
    further message of its trip; a report that came in time but is read later
    withdraws it.
    """
    known = keep_current(overdue_facts(messages, closings, grace), combine_overdue_facts, path)
    now = known.agg(F.max("seen_at")).head()[0]
    due = F.col("trip.due_at").cast("timestamp")
    late = known.where((due < F.lit(now)) & (F.col("reported_at").isNull() | (F.col("reported_at") > due)))
    return late.select("trip_id", *[f"trip.{p}" for p in PARTY_FIELDS], "trip.due_at", "reported_at")


def overdue_trip_alerts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rides not reported ended half an hour after their scheduled end."""
    return overdue_trips(message_stream(spark, root), closing_stream(spark, root), out or os.path.join(job_dir(spark, "overdue"), "table"))


#: 2 ** 12 registers for the trips of a cell and hour; up to some hundred trips are counted exactly.
SKETCH_BITS = 12
_CELL = ["window_start", "cell_lat", "cell_lon"]


def sketch_pickups(trips: DataFrame) -> DataFrame:
    """A sketch of the trip ids of each hour and pickup cell."""
    return trips.groupBy(*_CELL).agg(F.hll_sketch_agg("trip_id", SKETCH_BITS).alias("trips"))


def unite_pickups(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy(*_CELL).agg(F.hll_union_agg("trips").alias("trips"))


def live_hotspots(messages: DataFrame, path: str, cell_deg: float = 0.1, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup cells of each hour, kept in ``path``.

    Sketches of trip ids count a trip once however often and late it is sent,
    without keeping the ids. Trips that claim to start after their publication
    are left out.
    """
    trips = conform_messages(messages, keep=("timestamp",)).where("reject_reason is null")
    trips = trips.where(epoch_us(F.col("start_time")) <= epoch_us(F.col("timestamp")))
    cells = trips.select("trip_id", F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("window_start"),
                         grid_cell(F.col("start_lat"), cell_deg).alias("cell_lat"), grid_cell(F.col("start_lon"), cell_deg).alias("cell_lon"))
    held = keep_current(cells, unite_pickups, path, condense=sketch_pickups)
    counted = held.select(*_CELL, F.hll_sketch_estimate("trips").alias("pickups"))
    busiest = rank_within(counted, ["window_start"], [F.desc("pickups"), F.col("cell_lat"), F.col("cell_lon")], k)
    return busiest.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "cell_lat", "cell_lon", "pickups", "rank")


def live_pickup_hotspots_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Where most trips of each hour begin, kept current from the topic."""
    return live_hotspots(message_stream(spark, root), out or os.path.join(job_dir(spark, "hotspots"), "table"))
