"""An incremental mart refresh equals a full rebuild, including re-landed and midnight-crossing trips."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripflow.plans.marts import MARTS, build_marts, refresh_marts
from tripflow.sources import tables

SINCE = "2026-02-20T00:00:00"


def contents(spark, path):
    out = {}
    for m in MARTS + ["customer_tiers", "drivers"]:
        df = spark.read.parquet(os.path.join(path, m))
        out[m] = sorted(map(lambda r: tuple(str(x) for x in r), df.select(sorted(df.columns)).collect()))
    return out


def test_incremental_refresh_equals_full_build(spark, tmp_dir):
    root = os.path.join(data_dir(), "sf0.01")
    history = tables.trip_history(spark, root)
    early = history.filter(F.col("ingested_at") < F.lit(SINCE).cast("timestamp"))
    inc, full = os.path.join(tmp_dir, "inc"), os.path.join(tmp_dir, "full")
    build_marts(spark, root, inc, None, history=early)
    touched = build_marts(spark, root, inc, SINCE, history=history)
    build_marts(spark, root, full, None, history=history)
    assert 0 < len(touched)
    assert contents(spark, inc) == contents(spark, full)


def test_refresh_clears_a_date_that_lost_its_trips(spark, tmp_dir):
    import datetime as dt
    from decimal import Decimal

    from tripflow.schemas import TRIP_HISTORY_SCHEMA

    root = os.path.join(data_dir(), "sf0.01")
    T = dt.datetime

    # Made-up landed trips: t1 lands on Feb 10, then lands again later moved to Feb 12.
    def row(tid, start, ingested):
        return (tid, start, start + dt.timedelta(minutes=20), Decimal("1"), Decimal("2"), Decimal("1.1"),
                Decimal("2.1"), "started", "c", "d", "v", ingested)
    first = [row("t1", T(2026, 2, 10, 10), T(2026, 2, 11)), row("t2", T(2026, 2, 12, 9), T(2026, 2, 13))]
    later = first + [row("t1", T(2026, 2, 12, 11), T(2026, 2, 21))]
    a = spark.createDataFrame(first, TRIP_HISTORY_SCHEMA)
    b = spark.createDataFrame(later, TRIP_HISTORY_SCHEMA)
    inc, full = os.path.join(tmp_dir, "inc"), os.path.join(tmp_dir, "full")
    build_marts(spark, root, inc, None, history=a)
    build_marts(spark, root, inc, SINCE, history=b)
    build_marts(spark, root, full, None, history=b)
    assert contents(spark, inc) == contents(spark, full)
    days = {r[0] for r in spark.read.parquet(os.path.join(inc, "trip_volume_5m")).select("mart_date").collect()}
    assert days == {dt.date(2026, 2, 12)}


def test_refresh_follows_vehicles_registered_anew(spark, tmp_dir):
    root = os.path.join(data_dir(), "sf0.001")
    vehicles = tables.vehicles(spark, root)
    # Every vehicle is registered again in a category made up for the test.
    anew = vehicles.withColumn("vehicle_category", F.lit("hovercraft")).withColumn("received_at", F.lit("2030-01-01").cast("timestamp"))
    inc, full = os.path.join(tmp_dir, "inc"), os.path.join(tmp_dir, "full")
    build_marts(spark, root, inc)
    build_marts(spark, root, inc, "2029-01-01", vehicles=vehicles.unionByName(anew))
    build_marts(spark, root, full, vehicles=vehicles.unionByName(anew))
    assert contents(spark, inc) == contents(spark, full)


def test_refresh_reads_new_records_only(spark, tmp_dir):
    """The topic grows between two refreshes, and the bodies of records read before turn to garbage."""
    source, root = os.path.join(data_dir(), "sf0.001"), f"{tmp_dir}/root"
    cut = "offset < (partition + 3) * 20 + (SELECT min(offset) FROM m)"
    spark.read.parquet(f"{source}/ride_messages.parquet").createOrReplaceTempView("m")
    early, late = spark.sql(f"SELECT * FROM m WHERE {cut}"), spark.sql(f"SELECT * FROM m WHERE NOT ({cut})")
    assert early.count() and late.count()
    for name in ("trip_history", "vehicles", "user_profiles"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    early.write.parquet(f"{root}/ride_messages.parquet")
    steps, full = f"{tmp_dir}/steps", f"{tmp_dir}/full"
    refresh_marts(spark, root, steps)
    late.unionByName(early.withColumn("value", F.lit(b"garbage"))).write.mode("overwrite").parquet(f"{root}/ride_messages.parquet")
    assert refresh_marts(spark, root, steps) and refresh_marts(spark, root, steps) == []
    refresh_marts(spark, source, full)
    assert contents(spark, steps) == contents(spark, full)


def test_marts_hold_trips_known_only_from_the_topic(spark, tmp_dir):
    root = os.path.join(data_dir(), "sf0.001")
    both, landed = os.path.join(tmp_dir, "both"), os.path.join(tmp_dir, "landed")
    refresh_marts(spark, root, both)
    build_marts(spark, root, landed, history=tables.trip_history(spark, root))
    trips = [spark.read.parquet(os.path.join(p, "trip_volume_5m")).agg(F.sum("trips")).first()[0] for p in (both, landed)]
    assert trips[0] > trips[1]
