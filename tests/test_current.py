"""Current tables fed by streams equal records combined one by one, however the rows arrive."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import topic_rules as rules
from tests.conftest import data_dir
from tripflow.schemas import CLOSING_SCHEMA, MESSAGE_SCHEMA
from tripflow.streaming import current
from tripflow.streaming.jobs import late_drops

DAY = dt.timedelta(days=1)


def utc(t):
    return t.replace(tzinfo=None)


def valid(root):
    """Valid messages, earliest first."""
    rows = sorted(rules.read(root, "ride_messages"), key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
    judged = [(m, *rules.conform(m["value"])) for m in rows]
    return [(utc(m["timestamp"]), trip) for m, reason, trip in judged if reason is None]


def rides(root):
    def order(c):  # of reports received together any one holds; the table takes the greatest
        return c["received_at"], c["status"], c["ended_at"] or dt.datetime.min, c["fare_amount"] or -1

    last, out = {}, {}
    for c in sorted(rules.read(root, "trip_closings"), key=order):
        last[c["trip_id"]] = c
    for _, t in valid(root):
        c = last.get(t["trip_id"], {"status": "started", "ended_at": None, "fare_amount": None})
        out.setdefault(t["trip_id"], (t["trip_id"], t["start_time"], t["customer_id"], t["driver_id"], t["vehicle_id"], c["status"], c["ended_at"], c["fare_amount"]))
    return set(out.values())


def fleet(root):
    last = {}
    for published, t in valid(root):
        if t["vehicle_id"] is not None and t["start_time"] <= published:
            key = t["start_time"], t["trip_id"].encode(), t["driver_id"] or ""
            last[t["vehicle_id"]] = max(last.get(t["vehicle_id"], key), key)
    return {(v, trip.decode(), driver or None, start) for v, (start, trip, driver) in last.items()}


def overdue(root):
    first, trips = {}, {}
    now = max(utc(m["timestamp"]) for m in rules.read(root, "ride_messages"))
    for c in rules.read(root, "trip_closings"):
        first[c["trip_id"]] = min(first.get(c["trip_id"], utc(c["received_at"])), utc(c["received_at"]))
        now = max(now, utc(c["received_at"]))
    for _, t in valid(root):
        trips.setdefault(t["trip_id"], t)
    due = {i: t["end_time"] + dt.timedelta(minutes=30) for i, t in trips.items()}
    return {(i, trips[i]["driver_id"], at, first.get(i)) for i, at in due.items() if at < now and not first.get(i, at + DAY) <= at}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_from_the_stored_streams(spark, scale):
    root = os.path.join(data_dir(), scale)
    got = current.settle_trips_stream(spark, root).collect()
    assert len(got) == len({r.trip_id for r in got}) and {tuple(r) for r in got} == rides(root)
    got = current.live_fleet_status_stream(spark, root).collect()
    assert len(got) == len({r.vehicle_id for r in got}) and {(r.vehicle_id, r.trip_id, r.driver_id, r.start_time) for r in got} == fleet(root)
    got = current.overdue_trip_alerts_stream(spark, root).select("trip_id", "driver_id", "due_at", F.col("reported_at").cast("timestamp_ntz")).collect()
    assert {tuple(r) for r in got} == overdue(root)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hotspots_are_the_busiest_cells(spark, scale):
    root = os.path.join(data_dir(), scale)
    counted, seen = defaultdict(Counter), set()
    for published, t in valid(root):
        if t["trip_id"] not in seen and t["start_time"] <= published:
            seen.add(t["trip_id"])
            counted[t["start_time"].replace(minute=0, second=0, microsecond=0)][tuple(math.floor(x * 10) for x in t["start"])] += 1
    got = defaultdict(dict)
    for r in current.live_pickup_hotspots_stream(spark, root).collect():
        assert r.window_end - r.window_start == dt.timedelta(hours=1)
        got[r.window_start][r.cell_lat, r.cell_lon] = (r["rank"], r.pickups)
    assert set(got) == set(counted)
    for hour, cells in got.items():
        assert sorted(rank for rank, _ in cells.values()) == list(range(1, min(10, len(counted[hour])) + 1))
        assert {c: n for c, (_, n) in cells.items()} == {c: counted[hour][c] for c in cells}
        assert max([n for c, n in counted[hour].items() if c not in cells], default=0) <= min(n for _, n in cells.values())


def test_late_drops(spark):
    """The latest start of earlier minutes decides, also that of the day before."""
    def at(day, hour, minute):
        return dt.datetime(2026, 3, day, hour, minute)

    rows = [(at(1, 9, 0), at(1, 9, 0)), (at(1, 8, 30), at(1, 9, 0)), (at(1, 8, 49), at(1, 9, 1)), (at(1, 8, 50), at(1, 9, 1)), (at(1, 23, 50), at(1, 23, 55)),
            (at(1, 23, 30), at(2, 0, 5)), (at(1, 23, 45), at(2, 0, 5)), (at(2, 0, 6), at(2, 0, 6)), (at(1, 23, 55), at(2, 0, 7))]
    offered = spark.createDataFrame(rows, "start_time timestamp_ntz, run timestamp")
    assert sorted(map(tuple, late_drops(offered).collect())) == [(dt.date(2026, 3, 1), 5, 1), (dt.date(2026, 3, 2), 4, 2)]


def test_any_order_and_restarts(spark, tmp_dir):
    """Rows come shuffled, in seven files with a run for each, some of them twice; the table is stored whole on the way."""
    root, r = os.path.join(data_dir(), "sf0.001"), random.Random(5)
    for name in ("ride_messages", "trip_closings"):
        os.makedirs(f"{tmp_dir}/{name}")
    parts = {}
    for name in ("ride_messages", "trip_closings"):
        table = pq.read_table(f"{root}/{name}.parquet")
        order = list(range(table.num_rows)) + r.sample(range(table.num_rows), 50)
        r.shuffle(order)
        parts[name] = [table.take(order[i::7]) for i in range(7)]

    def source(name, schema):
        return spark.readStream.schema(schema).parquet(f"{tmp_dir}/{name}")

    for i in range(7):
        for name, p in parts.items():
            pq.write_table(p[i], f"{tmp_dir}/{name}/{i}.parquet", use_deprecated_int96_timestamps=False)
        facts = current.trip_facts(source("ride_messages", MESSAGE_SCHEMA), source("trip_closings", CLOSING_SCHEMA))
        current.keep_current(facts, current.combine_trip_facts, f"{tmp_dir}/rides", whole_every=3)
    assert sorted(d for d in os.listdir(f"{tmp_dir}/rides") if "=" in d) == ["since_batch=0", "since_batch=3", "since_batch=6"]
    rows = current.current_rows(spark, f"{tmp_dir}/rides", current.combine_trip_facts).where("trip is not null")
    got = {(x.trip_id, x.trip.start_time, x.closing.fare_amount if x.closing else None) for x in rows.collect()}
    assert got == {(t[0], t[1], t[7]) for t in rides(root)}


def test_a_batch_that_is_repeated_changes_nothing(spark, tmp_dir):
    """The first attempt fails after its files are written, as when the driver is lost before the commit."""
    pq.write_table(pq.read_table(os.path.join(data_dir(), "sf0.001", "ride_messages.parquet")), f"{tmp_dir}/a.parquet")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{tmp_dir}/*.parquet")
    facts = stream.select(F.col("partition").alias("k"), F.col("offset").alias("v"))
    calls = []

    def combine(rows):
        calls.append(1)
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    def failing(rows):
        combine(rows).write.mode("overwrite").parquet(f"{tmp_dir}/t/since_batch=0/batch=0")
        raise RuntimeError("lost")

    with pytest.raises(Exception, match="lost"):
        current.keep_current(facts, failing, f"{tmp_dir}/t")
    got = current.keep_current(facts, combine, f"{tmp_dir}/t")
    want = spark.read.parquet(f"{tmp_dir}/a.parquet").groupBy(F.col("partition").alias("k")).agg(F.max("offset").alias("v"))
    assert sorted(got.collect()) == sorted(want.collect())
