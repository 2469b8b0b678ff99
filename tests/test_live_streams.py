"""Live stream tables against exact batch figures over the same topic dump."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import topic_rules as rules
from tests.conftest import data_dir
from tripflow.streaming import jobs

LATENESS = dt.timedelta(minutes=10)


@pytest.fixture(scope="module")
def case():
    root = os.path.join(data_dir(), "sf0.01")
    msgs = rules.read(root, "ride_messages")
    counted = {}
    for m in msgs:
        reason, trip = rules.conform(m["value"])
        publish = m["timestamp"].replace(tzinfo=None)
        if reason is None and trip["start_time"] <= publish + LATENESS:
            counted.setdefault(trip["trip_id"], trip)
    latest = max(t["start_time"] for t in counted.values())
    return root, list(counted.values()), latest


def floor(t, minutes):
    return t - dt.timedelta(minutes=t.minute % minutes, seconds=t.second, microseconds=t.microsecond)


def test_live_volume_matches_exact_closed_windows(spark, case):
    root, trips, latest = case
    exact = Counter()
    for t in trips:
        exact[floor(t["start_time"], 5)] += 1
    rows = jobs.live_trip_volume_stream(spark, root).collect()
    got = Counter()
    for r in rows:
        got[r.window_start] += r.trips
    assert len(rows) == len({r.window_start for r in rows})
    for w, n in got.items():
        assert n <= exact[w]
    for w, n in exact.items():
        if w + dt.timedelta(minutes=5) <= latest - LATENESS:
            assert got.get(w) == n, w


def test_live_active_ticks_match_exact(spark, case):
    root, trips, latest = case
    exact = Counter()
    for t in trips:
        tick = floor(t["start_time"], 5) + dt.timedelta(minutes=5)
        while tick <= t["end_time"]:
            exact[tick] += 1
            tick += dt.timedelta(minutes=5)
    rows = jobs.live_active_trips_stream(spark, root).collect()
    assert len(rows) == len({r.tick for r in rows})
    got = {r.tick: r.active_trips for r in rows}
    for tick, n in got.items():
        assert n <= exact[tick]
    for tick, n in exact.items():
        if tick <= latest - LATENESS:
            assert got.get(tick) == n, tick


def test_ride_documents_stream_one_row_per_valid_record(spark, case):
    root, _, _ = case
    msgs = rules.read(root, "ride_messages")
    valid = {(m["partition"], m["offset"]) for m in msgs if rules.conform(m["value"])[0] is None}
    docs = jobs.ride_documents_stream(spark, root)
    keys = [(r.partition, r.offset) for r in docs.select("partition", "offset").collect()]
    assert len(keys) == len(set(keys)) and set(keys) == valid
    assert docs.filter(F.col("vehicle").isNotNull()).count() > 0


def test_live_categories_match_exact_closed_windows(spark, case):
    root, trips, latest = case
    newest = {}
    for v in rules.read(root, "vehicles"):
        if v["vehicle_id"] not in newest or v["received_at"] > newest[v["vehicle_id"]]["received_at"]:
            newest[v["vehicle_id"]] = v
    exact = {}
    for t in trips:
        category = newest.get(t["vehicle_id"], {}).get("vehicle_category")
        figure = exact.setdefault((floor(t["start_time"], 60), category), [0, 0, set()])
        figure[0] += 1
        figure[1] += (t["end_time"] - t["start_time"]) // dt.timedelta(minutes=1)
        figure[2] |= {t["vehicle_id"]} - {None}
    rows = jobs.live_vehicle_category_stream(spark, root).collect()
    got = {(r.window_start, r.vehicle_category): (r.trips, r.total_minutes, r.distinct_vehicles) for r in rows}
    assert len(got) == len(rows)
    closed = {k: (n, m, len(v)) for k, (n, m, v) in exact.items() if k[0] + dt.timedelta(hours=1) <= latest - LATENESS}
    assert closed and {k: got.get(k) for k in closed} == closed
    assert set(got) <= set(exact)
