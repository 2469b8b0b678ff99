"""Distinct parties of date ranges from daily summaries, and their renewal."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import topic_rules as rules
from tests.conftest import data_dir
from tripflow.operators.reach import renew_summaries
from tripflow.plans.parties import active_parties_by_range
from tripflow.sources import tables


def exact(trips):
    by_day = defaultdict(list)
    for t in trips:
        by_day[t["start_time"].date()].append(t)
    return {(end, n): [t for d, ts in by_day.items() if 0 <= (end - d).days < n for t in ts] for end in by_day for n in (1, 7, 28)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_are_close(spark, scale):
    root, last, tied = os.path.join(data_dir(), scale), {}, set()
    for t in sorted(rules.read(root, "trip_history"), key=lambda t: t["ingested_at"]):
        before = last.get(t["trip_id"])
        if before and before["ingested_at"] == t["ingested_at"] and before != t:
            tied.add(t["trip_id"])  # differing landings of one moment: either may count
        last[t["trip_id"]] = t
    clean = [t for t in last.values() if t["end_time"] and 600 <= (t["end_time"] - t["start_time"]).total_seconds() <= 3600]
    want = exact(clean)
    got = {(r.end_day, r.days): r for r in active_parties_by_range(spark, root).collect()}
    assert set(got) == set(want)
    for k, trips in want.items():
        assert abs(got[k].trips - len(trips)) <= len(tied)
        for n, c in (("customers", "customer_id"), ("drivers", "driver_id"), ("vehicles", "vehicle_id")):
            true = len({t[c] for t in trips} - {None})
            assert abs(got[k][n] - true) <= max(2, 0.05 * true)


def test_new_landings_renew_their_days_only(spark, tmp_dir):
    history = tables.trip_history(spark, os.path.join(data_dir(), "sf0.001"))
    early = history.where("ingested_at < '2026-02-20'")
    # One trip lands again, moved to another day.
    moved = early.orderBy("ingested_at").limit(1).withColumns({c: F.col(c) + F.expr("INTERVAL 3 DAYS") for c in ("start_time", "end_time")})
    later = early.unionByName(moved.withColumn("ingested_at", F.lit("2026-03-20").cast("timestamp")))
    step, full = f"{tmp_dir}/step", f"{tmp_dir}/full"
    renew_summaries(early, step)
    assert len(renew_summaries(later, step)) == 2 and renew_summaries(later, step) == []
    renew_summaries(later, full)

    def held(path):
        columns = ["day", "trips", *[F.hll_sketch_estimate(c) for c in ("customers", "drivers", "vehicles")]]
        return sorted(map(tuple, spark.read.parquet(path).select(*columns).collect()))

    assert held(step) == held(full)
