"""Hand-built trips covering window edges, both duration bounds, poles, the antimeridian and a copy."""

import datetime as dt
from decimal import Decimal

from tripflow.operators import intervals as I
from tripflow.operators.dedupe import clean_trips
from tripflow.operators.metrics import active_trips, trip_metrics, with_trip_measures
from tripflow.schemas import TRIP_HISTORY_SCHEMA

T = dt.datetime


# The golden trips are made up for the test.
def golden(spark):
    def trip(i, s, e, a, b, c, d):
        return (i, s, e, Decimal(a), Decimal(b), Decimal(c), Decimal(d), "started", None, None, None,
                T(2025, 1, 16))
    rows = [
        trip("t1", T(2025, 1, 15, 8, 0), T(2025, 1, 15, 8, 10), 0, 0, 0, 1),
        trip("t2", T(2025, 1, 15, 8, 4, 59, 999999), T(2025, 1, 15, 8, 29, 59, 999999), 0, "179.5", 0, "-179.5"),
        trip("t2", T(2025, 1, 15, 8, 4, 59, 999999), T(2025, 1, 15, 8, 29, 59, 999999), 0, "179.5", 0, "-179.5"),
        trip("t3", T(2025, 1, 15, 8, 5), T(2025, 1, 15, 9, 5), 90, 0, -90, 0),
        trip("t4", T(2025, 1, 15, 8, 10), T(2025, 1, 15, 8, 30), 10, 10, 10, 10),
    ]
    return clean_trips(spark.createDataFrame(rows, TRIP_HISTORY_SCHEMA))


def test_five_minute_windows(spark):
    got = sorted(tuple(r) for r in trip_metrics(golden(spark), "5 minutes").collect())
    assert got == [
        (T(2025, 1, 15, 8, 0), T(2025, 1, 15, 8, 5), 2, 35, 222390),
        (T(2025, 1, 15, 8, 5), T(2025, 1, 15, 8, 10), 1, 60, 20015114),
        (T(2025, 1, 15, 8, 10), T(2025, 1, 15, 8, 15), 1, 20, 0),
    ]


def test_distances_across_antimeridian_and_poles(spark):
    d = {r.trip_id: r.distance_m for r in with_trip_measures(golden(spark)).collect()}
    assert d == {"t1": 111195, "t2": 111195, "t3": 20015114, "t4": 0}


def test_active_trips_per_tick(spark):
    got = {r.tick: r.active_trips for r in active_trips(golden(spark), "5 minutes").collect()}
    want = {T(2025, 1, 15, 8, 5): 2}
    for m in (10, 15, 20, 25):
        want[T(2025, 1, 15, 8, m)] = 3
    want[T(2025, 1, 15, 8, 30)] = 2
    for m in range(35, 70, 5):
        want[T(2025, 1, 15, 8, 0) + dt.timedelta(minutes=m)] = 1
    assert got == want and len(got) == 13


def test_shifts_overlaps_and_busy_time_on_one_driver(spark):
    base = T(2025, 1, 15, 23, 0)
    spans = [(0, 30), (20, 50), (25, 60), (80, 100), (131, 150), (175, 200)]
    rows = [(f"x{i}", base + dt.timedelta(minutes=a), base + dt.timedelta(minutes=b), "d")
            for i, (a, b) in enumerate(spans)]
    trips = spark.createDataFrame(rows, "trip_id string, start_time timestamp_ntz, end_time timestamp_ntz, driver_id string")
    shifts = sorted(tuple(r) for r in I.driver_shifts(trips, "30 minutes", 60, bucket="90 minutes").collect())
    assert shifts == [("d", base, base + dt.timedelta(minutes=100), 4),
                      ("d", base + dt.timedelta(minutes=131), base + dt.timedelta(minutes=200), 2)]
    ov = I.overlap_stats(trips, 60, bucket="60 minutes").collect()[0]
    assert (ov.trips, ov.overlapping_pairs, ov.max_concurrent) == (6, 3, 3)
    busy = {r.day: r.busy_us for r in I.busy_time(trips).collect()}
    minute = 60_000_000
    assert busy == {dt.date(2025, 1, 15): 60 * minute, dt.date(2025, 1, 16): (20 + 19 + 25) * minute}
