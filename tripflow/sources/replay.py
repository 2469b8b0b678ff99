"""Stored trips sent to the topic as if they happened now."""

from __future__ import annotations

import time
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import US_PER_SECOND, epoch_us, ntz_from_us
from tripflow.operators.messages import encode_messages
from tripflow.schemas import TOPIC
from tripflow.sources.tables import stored_or_none
from tripflow.sources.topic import batch_name

#: Trips of a step when nothing is waited for: those of this much time.
UNPACED_US = 7 * 86_400 * US_PER_SECOND


def shifted(trips: DataFrame, move: int) -> DataFrame:
    """``trips`` with all times moved by ``move`` microseconds."""
    return trips.withColumns({c: ntz_from_us(epoch_us(F.col(c)) + F.lit(move)) for c in ("start_time", "end_time")})


def replay_trips(trips: DataFrame, transport, path: str, as_of: str, speed: float | None = None, tick_seconds: float = 1.0,
                 topic: str = TOPIC, wait=time.sleep) -> None:
    """Send every trip once, in order of start, as a live feed; returns when all are sent.

    With ``speed``, a trip is sent when its start is due, the gaps between
    starts being divided by ``speed`` and kept to within ``tick_seconds``;
    without it nothing is waited for. ``path`` holds the schedule, made on the
    first call, and the feed's progress: a later call goes on with the step
    that was cut off and sends that as a whole, which a folder topic stores
    once. An error in sending ends the feed and is raised.
    """
    spark, plan, checkpoint = trips.sparkSession, f"{path}/trips", f"{path}/checkpoint"
    if stored_or_none(spark, plan) is None:
        # Sorted files, so that a step reads only the trips that start in it. Starts are also kept as
        # numbers, because Parquet files are not searched by naive date-times.
        starts = trips.withColumns({"starts_us": epoch_us(F.col("start_time")), "as_of_us": epoch_us(F.lit(as_of).cast("timestamp_ntz"))})
        starts.repartitionByRange("starts_us").sortWithinPartitions("starts_us").write.mode("overwrite").parquet(plan)
    schedule = spark.read.parquet(plan)
    begin, end, first = schedule.agg(F.min("starts_us"), F.max("starts_us"), F.max("as_of_us")).head()
    if begin is None:
        return
    step = max(1, int(tick_seconds * speed * US_PER_SECOND)) if speed else UNPACED_US
    done, clock = Event(), {}

    def send(ticks: DataFrame, number: int) -> None:
        tick = ticks.head()[0]
        start = begin + tick * step
        if start > end:
            done.set()
            return
        if speed:
            # The clock starts with the first step of this call, so a pause is not made up for.
            due = clock.setdefault("start", time.monotonic() - tick * tick_seconds) + tick * tick_seconds
            wait(max(0.0, due - time.monotonic()))
        now = shifted(schedule.where((F.col("starts_us") >= start) & (F.col("starts_us") < start + step)), first - begin)
        messages = encode_messages(now.repartitionByRange("start_time").sortWithinPartitions("start_time"))
        transport.publish(messages, topic, batch=batch_name(checkpoint, number))

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).option("startTimestamp", 0).load()
    query = ticks.select("value").writeStream.foreachBatch(send).option("checkpointLocation", checkpoint).start()
    try:
        while not done.wait(0.1) and query.isActive:
            pass
        if not done.is_set():
            query.awaitTermination()  # raises what ended the feed
    finally:
        query.stop()
