"""Codec laws over whole tables, odd rows included."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripflow.operators.messages import decode_messages, encode_messages, normalize_bodies
from tripflow.sources import tables

FIELDS = ["trip_id", "start_time", "end_time", "start_location", "end_location", "status",
          "customer_id", "driver_id", "vehicle_id"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


def test_normalized_topic_decodes_alike(spark, root):
    src = tables.ride_messages(spark, root).dropDuplicates(["topic", "partition", "offset"])
    before = decode_messages(src).select("partition", "offset", "body_format", *FIELDS)
    after = decode_messages(normalize_bodies(src)).select(
        "partition", "offset", F.col("body_format").alias("new_format"), *[F.col(f).alias("n_" + f) for f in FIELDS])
    j = before.join(after, ["partition", "offset"])
    assert j.count() == src.count()
    assert j.filter(F.col("new_format") == "repr").count() == 0
    assert j.filter(F.col("body_format").isNull() != F.col("new_format").isNull()).count() == 0
    differs = F.lit(False)
    for f in FIELDS:
        differs = differs | ~F.col(f).eqNullSafe(F.col("n_" + f))
    assert j.filter(differs).count() == 0


@pytest.mark.parametrize("fmt", ["json", "repr"])
def test_encoded_rows_decode_to_their_values(spark, root, fmt):
    trips = tables.trip_history(spark, root).withColumn("_row", F.monotonically_increasing_id())
    enc = encode_messages(trips.withColumn("trip_id", F.concat_ws("#", "trip_id", F.col("_row").cast("string"))),
                          fmt)
    dec = decode_messages(enc.select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), "value"))
    assert dec.filter(F.col("body_format").isNull()).count() == 0
    back = dec.select(F.split("trip_id", "#")[1].cast("long").alias("_row"),
                      F.col("start_time").try_cast("timestamp_ntz").alias("s"),
                      F.col("end_time").try_cast("timestamp_ntz").alias("e"),
                      F.col("start_location")[0].alias("slat"), F.col("start_location")[1].alias("slon"),
                      F.col("end_location")[0].alias("elat"), F.col("end_location")[1].alias("elon"),
                      *[F.col(c).alias("b_" + c) for c in ("status", "customer_id", "driver_id", "vehicle_id")])
    j = trips.join(back, "_row")
    assert j.count() == trips.count()
    same = F.col("start_time").eqNullSafe(F.col("s")) & F.col("end_time").eqNullSafe(F.col("e"))
    pairs = [("start_lat", "slat"), ("start_lon", "slon"), ("end_lat", "elat"), ("end_lon", "elon")]
    for a, b in pairs:
        same = same & F.col(a).eqNullSafe(F.col(b))
    ids = ["status"] + (["customer_id", "driver_id", "vehicle_id"] if fmt == "json" else [])
    for c in ids:
        same = same & F.col(c).eqNullSafe(F.col("b_" + c))
    if fmt == "repr":
        # The legacy form leaves null ids out, which decodes back to null as well.
        for c in ("customer_id", "driver_id", "vehicle_id"):
            same = same & F.col(c).eqNullSafe(F.col("b_" + c))
    assert j.filter(~same).count() == 0
