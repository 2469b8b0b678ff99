"""Message bodies: both wire formats decode alike, reject reasons, encode/normalise laws."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import topic_rules as rules
from tripflow.operators.conform import conform_messages
from tripflow.operators.messages import decode_messages, encode_messages, normalize_bodies
from tripflow.schemas import MESSAGE_SCHEMA, TRIP_HISTORY_SCHEMA

# Message bodies and trips below are made up for the test; some are deliberately corrupted.
JSON_BODY = (b'{"trip_id":"a","start_time":"2025-01-15T08:00:00.250000","end_time":"2025-01-15T08:25:00.250000",'
             b'"start_location":[40.7127535,-74.005973],"end_location":[5E-7,180.0],"status":"started"}')
LEGACY_BODY = (b'"{\'trip_id\': \'a\', \'start_time\': \'2025-01-15T08:00:00.250000\', \'end_time\': '
               b'\'2025-01-15T08:25:00.250000\', \'start_location\': (Decimal(\'40.7127535\'), Decimal(\'-74.005973\')), '
               b'\'end_location\': (Decimal(\'5E-7\'), Decimal(\'180.000000\')), \'status\': \'started\'}"')


def messages(spark, bodies):
    rows = [("ride_created", 0, i, dt.datetime(2025, 1, 15, 9, 0), 0, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_both_formats_decode_to_the_same_row(spark):
    out = decode_messages(messages(spark, [JSON_BODY, LEGACY_BODY])).orderBy("offset").collect()
    assert [r.body_format for r in out] == ["json", "repr"]
    fields = ["trip_id", "start_time", "end_time", "start_location", "end_location", "status"]
    assert [out[0][f] for f in fields] == [out[1][f] for f in fields]
    assert out[0].start_location == [Decimal("40.7127535"), Decimal("-74.0059730")]
    assert out[0].end_location == [Decimal("0.0000005"), Decimal("180.0000000")]


@pytest.mark.parametrize("body,reason", [
    (None, "undecodable"), (b"", "undecodable"), (b"\xff\xfe", "undecodable"), (b'{"trip_id":', "undecodable"),
    (b"[1,2]", "undecodable"), (b'"just text"', "undecodable"),
    (b"{}", "missing_field"),
    (JSON_BODY.replace(b',"status":"started"', b""), "missing_field"),
    (JSON_BODY.replace(b"2025-01-15T08:00:00.250000", b"not-a-time"), "bad_timestamp"),
    (JSON_BODY.replace(b"08:25:00.250000", b"08:09:00.250000"), "bad_duration"),
    (JSON_BODY.replace(b"08:25:00.250000", b"09:01:00.250000"), "bad_duration"),
    (JSON_BODY.replace(b"08:25:00.250000", b"07:55:00.250000"), "bad_duration"),
    (JSON_BODY.replace(b"08:25:00.250000", b"08:10:00.250000"), None),
    (JSON_BODY.replace(b"08:25:00.250000", b"09:00:00.250000"), None),
    (JSON_BODY.replace(b"[5E-7,180.0]", b"[5E-7]"), "bad_location"),
    (JSON_BODY.replace(b"[5E-7,180.0]", b"[1,2,3]"), "bad_location"),
    (JSON_BODY.replace(b"[5E-7,180.0]", b"[91,0]"), "bad_location"),
    (JSON_BODY.replace(b"[5E-7,180.0]", b"[0,-181]"), "bad_location"),
    (JSON_BODY.replace(b'"status":"started"', b'"status":"started","client_meta":"x\xc3\xa9"'), None),
    (JSON_BODY.replace(b'"status":"started"', b'"status":"started","customer_id":null'), None),
])
def test_reject_reasons(spark, body, reason):
    out = conform_messages(messages(spark, [body])).collect()[0]
    assert out.reject_reason == reason
    assert rules.conform(body)[0] == reason


def history_rows(spark):
    rows = [
        ("t1", dt.datetime(2025, 1, 15, 8, 0), dt.datetime(2025, 1, 15, 8, 10), Decimal("0"), Decimal("0"),
         Decimal("0"), Decimal("1"), "started", "c1", "d1", "v1", dt.datetime(2025, 1, 15, 9)),
        ("t2", dt.datetime(2025, 1, 15, 8, 4, 59, 999999), dt.datetime(2025, 1, 15, 8, 29, 59, 999999),
         Decimal("0"), Decimal("179.5"), Decimal("0"), Decimal("-179.5"), "started", None, "d2", None,
         dt.datetime(2025, 1, 15, 9)),
        ("t3", dt.datetime(2025, 1, 15, 8, 5), dt.datetime(2025, 1, 15, 9, 5), Decimal("90"), Decimal("0"),
         Decimal("-90"), Decimal("0"), "started", "c'3", "d\"3", "v3", dt.datetime(2025, 1, 15, 9)),
        ("t4", dt.datetime(2025, 1, 15, 8, 10), dt.datetime(2025, 1, 15, 8, 30), Decimal("10.1234567"),
         Decimal("-0.0000001"), Decimal("10"), Decimal("10"), "started", None, None, None, dt.datetime(2025, 1, 15, 9)),
    ]
    return spark.createDataFrame(rows, TRIP_HISTORY_SCHEMA)


@pytest.mark.parametrize("fmt", ["json", "repr"])
def test_encode_then_decode_gives_back_the_rows(spark, fmt):
    trips = history_rows(spark)
    enc = encode_messages(trips, fmt)
    assert enc.filter(F.col("key").isNotNull()).count() == 0
    msgs = enc.select(F.lit("ride_created").alias("topic"), F.lit(0).alias("partition"),
                      F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
                      F.lit(0).alias("timestampType"), "key", "value")
    back = conform_messages(msgs, keep=()).drop("reject_reason")
    cols = ["trip_id", "start_time", "end_time", "start_lat", "start_lon", "end_lat", "end_lon", "status"]
    if fmt == "json":
        cols += ["customer_id", "driver_id", "vehicle_id"]
    assert sorted(map(tuple, back.select(cols).collect())) == sorted(map(tuple, trips.select(cols).collect()))
    if fmt == "repr":
        ids = ["customer_id", "driver_id", "vehicle_id"]
        got = {r.trip_id: tuple(r)[1:] for r in back.select("trip_id", *ids).collect()}
        assert got == {r.trip_id: tuple(r)[1:] for r in trips.select("trip_id", *ids).collect()}


def test_encoded_times_use_iso_text(spark):
    body = encode_messages(history_rows(spark).filter("trip_id in ('t1', 't2')"), "json") \
        .orderBy("trip_id").select(F.col("value").cast("string")).collect()
    assert '"start_time":"2025-01-15T08:00:00"' in body[0][0]
    assert '"start_time":"2025-01-15T08:04:59.999999"' in body[1][0]
    assert '"customer_id":null' in body[1][0]


def test_normalize_rewrites_legacy_only(spark):
    src = messages(spark, [JSON_BODY, LEGACY_BODY, b"\xff\xfe", None])
    out = {r.offset: r.value for r in normalize_bodies(src).collect()}
    assert out[0] == JSON_BODY and out[2] == b"\xff\xfe" and out[3] is None
    assert out[1].startswith(b'{"trip_id":"a","start_time"')
    assert b"[40.7127535,-74.005973]" in out[1] and b"[5E-7,180.000000]" in out[1]
    before = decode_messages(src).drop("value", "body_format").orderBy("offset").collect()
    after = decode_messages(normalize_bodies(src)).drop("value", "body_format").orderBy("offset").collect()
    assert before == after


def test_conform_trips_splits_valid_and_rejected(spark):
    from tripflow.operators.conform import conform_trips

    decoded = decode_messages(messages(spark, [JSON_BODY, LEGACY_BODY, b"{}", None]))
    valid, rejected = conform_trips(decoded)
    assert sorted(r.offset for r in valid.collect()) == [0, 1]
    assert sorted((r.offset, r.reject_reason) for r in rejected.collect()) == [(2, "missing_field"), (3, "undecodable")]


def test_normalize_keeps_quotes_inside_strings(spark):
    import json as pyjson

    enc = encode_messages(history_rows(spark), "repr")
    src = enc.select(F.lit("ride_created").alias("topic"), F.lit(0).alias("partition"),
                     F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
                     F.lit(0).alias("timestampType"), "key", "value")
    norm = normalize_bodies(src)
    for r in norm.collect():
        body = pyjson.loads(r.value.decode("utf-8"))
        assert isinstance(body, dict) and list(body)[:6] == ["trip_id", "start_time", "end_time", "start_location",
                                                             "end_location", "status"]
    fields = ["trip_id", "start_time", "end_time", "start_location", "end_location", "status",
              "customer_id", "driver_id", "vehicle_id"]
    before = sorted(map(tuple, decode_messages(src).select(fields).collect()), key=str)
    after = sorted(map(tuple, decode_messages(norm).select(fields).collect()), key=str)
    assert before == after
    ids = {r.customer_id for r in decode_messages(norm).collect()}
    assert "c'3" in ids


def with_location(location: bytes) -> bytes:
    return JSON_BODY.replace(b"[40.7127535,-74.005973]", location)


# Made-up bodies that look right at first sight.
@pytest.mark.parametrize("body,reason", [
    (b"{'trip_id': 'a', 'status': 'started'}", "undecodable"),
    (JSON_BODY + b" and more", "undecodable"),
    (JSON_BODY + b"," + JSON_BODY, "undecodable"),
    (with_location(b'["1.5","2.5"]'), "bad_location"),
    (with_location(b'"somewhere"'), "bad_location"),
    (with_location(b"7"), "bad_location"),
    (with_location(b'{"lat":1}'), "bad_location"),
    (with_location(b"null"), "missing_field"),
    (JSON_BODY.replace(b"2025-01-15T08:00:00.250000", b"2025"), "bad_timestamp"),
    (JSON_BODY.replace(b"2025-01-15T08:00:00.250000", b"2025-01-15T10:00:00.250000+02:00"), None),
    (JSON_BODY.replace(b"2025-01-15T08:00:00.250000", b"20250115T080000.250000"), None),
    (JSON_BODY.replace(b"2025-01-15T08:00:00.250000", b"20250115T1000+0200"), None),
    (JSON_BODY.replace(b"2025-01-15T08:00:00.250000", b"2025-01-15T09:00:00 Europe/Paris"), "bad_timestamp"),
    (with_location(b"[90.00000004,0]"), "bad_location"),
    (with_location(b"[90.0,-180.00000004]"), "bad_location"),
    (with_location(b"[90.0,-180.0]"), None),
    (b"\n" + LEGACY_BODY, None),
    (LEGACY_BODY.replace(b"'status'", b"'shared': True, 'status'"), None),
])
def test_near_misses(spark, body, reason):
    assert conform_messages(messages(spark, [body])).first().reject_reason == reason


def test_legacy_text_is_unchanged_and_may_be_long(spark):
    note = "x" * 100_000
    body = LEGACY_BODY.replace(b"'started'", b"'started (app)', 'note': '" + note.encode() + b"'")
    assert decode_messages(messages(spark, [body])).first().status == "started (app)"
    assert note.encode() in bytes(normalize_bodies(messages(spark, [body])).first()["value"])


# Made-up texts that contain what the legacy format's code is made of, or that Python writes with escapes.
@pytest.mark.parametrize("text", ["a\xa0b", "\\xa0", "Decimal('3')", "(None, True)", "it's \"so\"", "'", "\U000e0001\x00\u2028\n\t", "\\", "\\'\\"])
def test_legacy_strings_keep_any_text(spark, text):
    import json as pyjson

    inner = pyjson.loads(LEGACY_BODY).replace("'started'", repr(text))
    body = messages(spark, [pyjson.dumps(inner).encode()])
    assert decode_messages(body).first().status == text
    assert pyjson.loads(bytes(normalize_bodies(body).first()["value"]))["status"] == text
