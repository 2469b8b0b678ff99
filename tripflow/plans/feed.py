"""Trip feeds: generated ones paced like the landed trips, and landed trips sent once more."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.conform import conform_messages
from tripflow.plans.common import clean_history
from tripflow.schemas import TRIP_COLUMNS
from tripflow.session import ensure_utc, job_dir
from tripflow.sources import tables
from tripflow.sources.feed import gen_trip_stream, run_feed
from tripflow.sources.replay import replay_trips
from tripflow.sources.topic import FolderTransport, read_messages


def generate_trip_feed(spark: SparkSession, root: str, seed: int = 42, batches: int = 2,
                       out: str | None = None) -> DataFrame:
    """Run the trip feed for ``batches`` restarts at the landed table's hourly pace.

    Each micro-batch carries one hour's worth of trips (landed trips divided
    by the hours they span) stamped one hour apart; every restart resumes
    from the checkpoint.  Returns everything the feed wrote.
    """
    ensure_utc(spark)
    h = tables.trip_history(spark, root)
    stats = h.agg(F.count_distinct("trip_id").alias("n"), F.min("start_time").alias("lo"),
                  F.max("start_time").alias("hi")).first()
    hours = max(1.0, (stats["hi"] - stats["lo"]).total_seconds() / 3600.0) if stats["n"] else 1.0
    per_batch = max(1, int(round((stats["n"] or 1) / hours)))
    base = out or job_dir(spark, "trip_feed")
    path, ck = os.path.join(base, "trips"), os.path.join(base, "checkpoint")
    start_ms = int((stats["lo"] - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1)) if stats["lo"] else 0
    feed = gen_trip_stream(spark, per_batch, seed, start_ms, 3_600_000)
    run_feed(feed, path, ck, batches)
    return spark.read.parquet(path)


def replay_trips_as_live_feed(spark: SparkSession, root: str, as_of: str = "2026-04-01T00:00:00", speed: float | None = None,
                              out: str | None = None, transport=None) -> DataFrame:
    """Send the clean landed trips to the topic as if the first started at ``as_of``, and read them back.

    ``speed`` is how many times faster than the clock they are sent; without it
    they are not held back.
    """
    base = out or job_dir(spark, "replay")
    transport = transport or FolderTransport(os.path.join(base, "topics"))
    replay_trips(clean_history(spark, root).select(*TRIP_COLUMNS), transport, base, as_of, speed)
    return conform_messages(read_messages(spark, transport), keep=("offset",)).select(*TRIP_COLUMNS)
