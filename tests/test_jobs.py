"""Sink laws, clustering laws and plan shape of the jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import topic_rules as rules
from tests.conftest import data_dir
from tripflow.plans import activity, trips, volume
from tripflow.plans.common import clean_history
from tripflow.sources import tables

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), ROOT)


@pytest.mark.parametrize("k,rounds", [(8, 100), (20, 50)])
def test_zone_clusters_converge_to_a_fixed_point(spark, root, k, rounds):
    zones = activity.pickup_zone_clusters(spark, root, k=k, max_rounds=rounds).collect()
    centers = {z.zone_id: (z.center_lat, z.center_lon) for z in zones}
    pts = [(float(r.start_lat), float(r.start_lon)) for r in trips.dedupe_trips(spark, root).collect()
           if r.start_lat is not None and r.start_lon is not None and r.end_time is not None
           and 600 <= (r.end_time - r.start_time).total_seconds() <= 3600]
    assert sum(z.pickups for z in zones) == len(pts) and len(zones) <= k
    ids = sorted(centers)
    sums = {i: [0.0, 0.0, 0] for i in ids}
    for lat, lon in pts:
        d = [(lat - centers[i][0]) ** 2 + (lon - centers[i][1]) ** 2 for i in ids]
        i = ids[d.index(min(d))]
        sums[i][0] += lat
        sums[i][1] += lon
        sums[i][2] += 1
    for z in zones:
        s = sums[z.zone_id]
        assert s[2] == z.pickups
        assert abs(s[0] / s[2] - z.center_lat) < 1e-6 and abs(s[1] / s[2] - z.center_lon) < 1e-6


def test_quantiles_and_distinct_estimates_within_bounds(spark, root):
    exact = {r.day: r for r in trips.trip_distances(spark, root).join(
        trips.dedupe_trips(spark, root).select("trip_id", F.to_date("start_time").alias("day")), "trip_id")
        .groupBy("day").agg(F.collect_list("distance_m").alias("d")).collect()}
    for r in trips.trip_distance_quantiles(spark, root).collect():
        ds = sorted(x for x in exact[r.day].d if x is not None)
        n = len(ds)
        assert r.trips == n
        for q, v in ((0.5, r.p50_m), (0.9, r.p90_m), (0.99, r.p99_m)):
            lo = sum(1 for x in ds if x < v)
            hi = sum(1 for x in ds if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1
    ex = {r.day: r for r in clean_history(spark, root).groupBy(F.to_date("start_time").alias("day")).agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct("driver_id").alias("d")).collect()}
    for r in trips.daily_unique_customers_approx(spark, root).collect():
        for est, true in ((r.customers, ex[r.day].c), (r.drivers, ex[r.day].d)):
            assert abs(est - true) <= (2 if true < 20 else 0.1 * true)


@pytest.mark.parametrize("job", [volume.hourly_trip_volume, trips.driver_leaderboard, activity.driver_shifts,
                                 activity.overlapping_driver_trips, activity.driver_utilization,
                                 activity.ride_documents])
def test_plans_have_no_python_udf(spark, root, job):
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
