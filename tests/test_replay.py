"""Landed trips sent as a live feed, stopped on the way, and parties published as documents."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from tests import topic_rules as rules
from tests.conftest import data_dir
from tripflow.operators.conform import conform_messages
from tripflow.plans import feed, users
from tripflow.schemas import CUSTOMER_COLUMNS, DRIVER_COLUMNS, TRIP_COLUMNS, USER_COLUMNS, VEHICLE_COLUMNS
from tripflow.sources.replay import replay_trips
from tripflow.sources.topic import FolderTransport, read_messages

START = dt.datetime(2026, 4, 1)


def clean(root):
    last = {}
    for t in rules.read(root, "trip_history"):
        if t["trip_id"] not in last or t["ingested_at"] > last[t["trip_id"]]["ingested_at"]:
            last[t["trip_id"]] = t
    minutes = {i: t["end_time"] and (t["end_time"] - t["start_time"]) / dt.timedelta(minutes=1) for i, t in last.items()}
    kept = [t for i, t in last.items() if minutes[i] is not None and 10 <= minutes[i] <= 60]
    move = START - min(t["start_time"] for t in kept)
    return {tuple(t[c] + move if c.endswith("_time") else t[c] for c in TRIP_COLUMNS) for t in kept}


def test_every_clean_trip_arrives_once(spark):
    root = os.path.join(data_dir(), "sf0.001")
    got = feed.replay_trips_as_live_feed(spark, root).collect()
    assert len(got) == len({r.trip_id for r in got}) and {tuple(r) for r in got} == clean(root)


class Failing(FolderTransport):
    """Loses the connection once, before or after the records are written."""

    at, after = 2, False

    def publish(self, messages, topic, partitions=None, batch=None):
        self.at -= 1
        if self.at == 0 and not self.after:
            raise OSError("connection lost")
        super().publish(messages, topic, partitions, batch)
        if self.at == 0:
            raise OSError("connection lost")


def every_thirty_seconds(spark, count):
    return spark.range(count).select(
        F.col("id").cast("string").alias("trip_id"), F.timestamp_seconds(1_000_000 + F.col("id") * 30).cast("timestamp_ntz").alias("start_time"),
        F.timestamp_seconds(1_001_000 + F.col("id") * 30).cast("timestamp_ntz").alias("end_time"), *[F.lit(1.5).cast("decimal(10,7)").alias(c) for c in TRIP_COLUMNS[3:7]],
        F.lit("started").alias("status"), *[F.lit(None).cast("string").alias(c) for c in TRIP_COLUMNS[8:]])


@pytest.mark.parametrize("after", [False, True])
def test_paced_feed_goes_on_after_a_stop(spark, tmp_dir, after):
    trips = every_thirty_seconds(spark, 12)
    transport = Failing(f"{tmp_dir}/topics")
    transport.after = after
    waits = []

    def wait(seconds):
        waits.append(seconds)
        time.sleep(seconds)

    def replay():
        replay_trips(trips, transport, tmp_dir, START.isoformat(), speed=20, tick_seconds=6, wait=wait)

    with pytest.raises(Exception, match="connection lost"):
        replay()
    replay()
    records = read_messages(spark, transport)
    got = conform_messages(records, keep=("offset", "timestamp")).orderBy("offset").collect()
    assert [r.trip_id for r in got] == [str(i) for i in range(12)]
    assert [r.start_time for r in got] == [START + dt.timedelta(seconds=30 * i) for i in range(12)]
    # Trips start 30 seconds apart, sent 20 times faster: four to a step of six seconds.
    sent = sorted({r.timestamp for r in got})
    assert len(sent) == 3 and (sent[2] - sent[1]).total_seconds() > 4 and max(waits) > 0


class Watched(Failing):
    """Keeps the plans of what it sends."""

    def publish(self, messages, topic, partitions=None, batch=None):
        self.plans = [*getattr(self, "plans", []), messages._jdf.queryExecution().executedPlan().toString()]
        super().publish(messages, topic, partitions, batch)


def test_a_step_reads_only_its_trips_and_keeps_the_first_shift(spark, tmp_dir):
    trips, transport = every_thirty_seconds(spark, 8), Watched(f"{tmp_dir}/topics")
    with pytest.raises(Exception, match="connection lost"):
        replay_trips(trips, transport, tmp_dir, START.isoformat(), speed=120, tick_seconds=1)
    replay_trips(trips, transport, tmp_dir, "2030-01-01T00:00:00", speed=120, tick_seconds=1)
    assert len(transport.plans) == 3 and all("GreaterThanOrEqual(starts_us" in p and "LessThan(starts_us" in p for p in transport.plans)
    got = conform_messages(read_messages(spark, transport), keep=("offset",)).orderBy("offset").collect()
    assert [(r.trip_id, r.start_time) for r in got] == [(str(i), START + dt.timedelta(seconds=30 * i)) for i in range(8)]


def test_nothing_is_sent_without_trips(spark, tmp_dir):
    transport = Watched(f"{tmp_dir}/topics")
    replay_trips(every_thirty_seconds(spark, 0), transport, tmp_dir, START.isoformat())
    assert not hasattr(transport, "plans")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_hold_the_current_records(spark, scale):
    root = os.path.join(data_dir(), scale)
    want = {}
    for table, key in (("user_profiles", "user_id"), ("vehicles", "vehicle_id")):
        for r in rules.read(root, table):
            kind = (r.get("user_type") or "").strip().lower()
            own = {"driver": DRIVER_COLUMNS, "customer": ["email", *CUSTOMER_COLUMNS]}.get(kind, [])
            record = {c: r[c] for c in (USER_COLUMNS + own if table == "user_profiles" else VEHICLE_COLUMNS)}
            best = want.setdefault((table, r[key]), [r["received_at"], []])
            if r["received_at"] > best[0]:
                best[:] = [r["received_at"], []]
            if r["received_at"] == best[0]:
                best[1].append(record)
    rows = users.publish_profile_documents(spark, root).collect()
    assert {(r.topic, r.id) for r in rows} == set(want) and len(rows) == len(want)
    assert all(json.loads(bytes(r.value)) in want[r.topic, r.id][1] for r in rows)
