"""Records of any table as messages, and generated trips streamed through a topic."""

import json
import os
import time

from pyspark.sql import functions as F

from tripflow.operators.conform import conform_messages
from tripflow.operators.messages import encode_messages, encode_records
from tripflow.sources import generate as G
from tripflow.sources.feed import gen_live_trips, gen_trip_stream
from tripflow.sources.topic import FolderTransport, publish_stream, read_messages


def test_any_record_becomes_json(spark):
    rows = encode_records(spark.createDataFrame([(1, "a\"b", None), (2, None, 1.5)], "id int, name string, x double"), key="id").collect()
    assert [bytes(r.key) for r in rows] == [b"1", b"2"]
    assert [json.loads(bytes(r.value)) for r in rows] == [{"id": 1, "name": "a\"b", "x": None}, {"id": 2, "name": None, "x": 1.5}]
    vehicle = encode_records(G.gen_vehicles(spark, 1)).first()
    assert vehicle.key is None and json.loads(bytes(vehicle.value))["vehicle_id"]


def test_feed_streams_through_a_topic(spark, tmp_dir):
    transport, checkpoint = FolderTransport(os.path.join(tmp_dir, "topics")), os.path.join(tmp_dir, "checkpoint")
    trips = G.link_trips(gen_trip_stream(spark, 20, seed=3), 5, 4, 3)
    for n in (1, 2):  # the second run goes on where the first stopped
        publish_stream(encode_messages(trips), transport, checkpoint).awaitTermination()
        records = read_messages(spark, transport)
        assert records.select("partition", "offset").distinct().count() == records.count() == 20 * n
    read = conform_messages(records, keep=("offset",))
    assert read.filter("reject_reason is null").select("trip_id").distinct().count() == 40


def test_live_trips_start_as_the_clock_runs(spark):
    query = gen_live_trips(spark, 20, seed=3).writeStream.format("memory").queryName("live_trips").start()
    try:
        until = time.monotonic() + 60
        while spark.table("live_trips").count() < 40 and time.monotonic() < until:
            time.sleep(0.5)
    finally:
        query.stop()
    found = spark.table("live_trips").agg(F.count("*"), F.count_distinct("trip_id"), F.count_distinct("start_time")).first()
    assert found[0] >= 40 and found[0] == found[1] == found[2]
