"""Stream replay: held-back windows, duplicates across restarts, late rows, exactly-once ingest."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tripflow.schemas import MESSAGE_SCHEMA
from tripflow.streaming import jobs

T = dt.datetime


# Trips and message bodies in these tests are made up for the test.
def body(trip_id, start):
    end = start + dt.timedelta(minutes=20)
    return json.dumps({"trip_id": trip_id, "start_time": start.isoformat(), "end_time": end.isoformat(),
                       "start_location": [1.0, 2.0], "end_location": [1.5, 2.5], "status": "started"}).encode()


def add_file(spark, folder, step, trips, first_offset):
    rows = [("ride_created", 0, first_offset + i, start + dt.timedelta(minutes=1), 0, None, body(t, start))
            for i, (t, start) in enumerate(trips)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"step={step}"))


def run_volume(spark, src, out, ck):
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src + "/*")
    q = (jobs.live_trip_volume(stream).writeStream.format("parquet").option("checkpointLocation", ck)
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    return q


def sink(spark, out):
    if not os.path.exists(os.path.join(out, "_spark_metadata")):
        return {}
    return {r.window_start: r.trips for r in spark.read.parquet(out).collect()}


def test_replay_holds_windows_dedupes_and_drops_late(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, d) for d in ("src", "out", "ck"))
    d = T(2025, 1, 15, 8, 0)
    add_file(spark, src, 1, [("a", d), ("a", d), ("b", d.replace(minute=3))], 0)
    run_volume(spark, src, out, ck)
    assert sink(spark, out) == {}
    add_file(spark, src, 2, [("b", d.replace(minute=3)), ("c", d.replace(minute=4)), ("d", d.replace(minute=30))], 3)
    run_volume(spark, src, out, ck)
    assert sink(spark, out) == {d: 3}
    add_file(spark, src, 3, [("late", d.replace(minute=1)), ("e", d.replace(hour=12))], 6)
    q = run_volume(spark, src, out, ck)
    assert sink(spark, out) == {d: 3, d.replace(minute=30): 1}
    dropped = sum(op.get("numRowsDroppedByWatermark", 0)
                  for p in q.recentProgress for op in json.loads(p.json).get("stateOperators", []))
    assert dropped == 1


def test_future_dated_trip_does_not_hold_the_live_table(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, d) for d in ("src", "out", "ck"))
    d = T(2025, 1, 15, 8, 0)
    rows = [("ride_created", 0, 0, d + dt.timedelta(minutes=1), 0, None, body("a", d)),
            ("ride_created", 0, 1, d + dt.timedelta(minutes=2), 0, None, body("clock", T(2026, 1, 15, 8, 0))),
            ("ride_created", 0, 2, d + dt.timedelta(hours=2), 0, None, body("b", d + dt.timedelta(hours=2)))]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "step=1"))
    run_volume(spark, src, out, ck)
    assert sink(spark, out) == {d: 1}


def test_ingest_restart_neither_loses_nor_repeats(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    d = T(2025, 1, 15, 8, 0)
    add_file(spark, src, 1, [("a", d), ("b", d)], 0)

    def stream():
        return spark.readStream.schema(MESSAGE_SCHEMA).parquet(src + "/*")

    trips, rejected, ck = (os.path.join(tmp_dir, x) for x in ("trips", "rejected", "ck"))
    jobs.ingest(stream(), trips, rejected, ck)
    bad = [("ride_created", 0, 2, d, 0, None, b"{}"), ("ride_created", 0, 3, d, 0, None, body("c", d)),
           ("ride_created", 0, 3, d, 0, None, body("c", d))]
    spark.createDataFrame(bad, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "step=2"))
    jobs.ingest(stream(), trips, rejected, ck)
    jobs.ingest(stream(), trips, rejected, ck)
    got = sorted((r.offset, r.trip_id) for r in spark.read.parquet(trips).collect())
    assert got == [(0, "a"), (1, "b"), (3, "c")]
    rej = spark.read.parquet(rejected).collect()
    assert [(r.offset, r.reject_reason) for r in rej] == [(2, "missing_field")]
    assert spark.read.parquet(trips).filter(F.col("trip_date") != dt.date(2025, 1, 15)).count() == 0


def test_copies_in_later_batches_are_stored_once(spark, tmp_dir):
    src, trips, rejected, ck = (os.path.join(tmp_dir, x) for x in ("src", "trips", "rejected", "ck"))
    d = T(2025, 1, 15, 8, 0)
    for step in (1, 2, 3):
        rows = [("ride_created", 0, 0, d, 0, None, body("a", d)), ("ride_created", 0, 1, d, 0, None, b"{}"),
                ("ride_created", 0, 1 + step, d, 0, None, body(f"new{step}", d))]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"step={step}"))
    jobs.ingest(spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src + "/*"), trips, rejected, ck)
    stored = spark.read.parquet(trips)
    assert stored.select("ingest_batch").distinct().count() == 3
    assert sorted(r.offset for r in stored.collect()) == [0, 2, 3, 4]
    assert [r.offset for r in spark.read.parquet(rejected).collect()] == [1]


def test_trip_feed_resumes_after_restart(spark, tmp_dir):
    from tripflow.sources.feed import gen_trip_stream, run_feed
    path, ck = os.path.join(tmp_dir, "feed"), os.path.join(tmp_dir, "ck")
    run_feed(gen_trip_stream(spark, 50, seed=3), path, ck, batches=1)
    run_feed(gen_trip_stream(spark, 50, seed=3), path, ck, batches=2)
    df = spark.read.parquet(path)
    assert df.count() == 150 and df.select("trip_id").distinct().count() == 150


def test_write_table_streams_partitioned_and_resumes(spark, tmp_dir):
    from tripflow.sources.feed import gen_trip_stream
    from tripflow.sources.tables import write_table
    path, ck = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "ck")

    def run():
        feed = gen_trip_stream(spark, 20, seed=1).withColumn("trip_date", F.to_date("start_time"))
        q = write_table(feed, path, ["trip_date"], ck, available_now=True)
        q.awaitTermination()
    run()
    run()
    df = spark.read.parquet(path)
    assert df.count() == 40 and df.select("trip_id").distinct().count() == 40
