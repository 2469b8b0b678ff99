"""Plain-Python statement of the topic rules, record by record, for tests only.

Slow on purpose: it reads every record with ``json`` and ``ast`` and applies
the validity rules literally, to check the Spark expressions against.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import math
import re
from decimal import Decimal

import pyarrow.parquet as pq

TRIP_FIELDS = ["trip_id", "start_time", "end_time", "start_location", "end_location", "status"]
_DEC = re.compile(r"Decimal\('([^']*)'\)")


def read(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def decode(value: bytes | None):
    """(body_format, dict) or (None, None)."""
    if not value:
        return None, None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_float=Decimal)
    except (UnicodeDecodeError, ValueError):
        return None, None
    if isinstance(obj, str):
        try:
            lit = ast.literal_eval(_DEC.sub(lambda m: repr("\0DEC" + m.group(1)), obj))
        except (ValueError, SyntaxError):
            return None, None
        if not isinstance(lit, dict):
            return None, None

        def fix(v):
            if isinstance(v, str) and v.startswith("\0DEC"):
                return Decimal(v[4:])
            if isinstance(v, (list, tuple)):
                return [fix(x) for x in v]
            return v
        return "repr", {k: fix(v) for k, v in lit.items()}
    if isinstance(obj, dict):
        return "json", obj
    return None, None


def parse_time(s):
    if not isinstance(s, str):
        return None
    try:
        return dt.datetime.fromisoformat(s)
    except ValueError:
        return None


def point(loc):
    if not isinstance(loc, (list, tuple)) or len(loc) != 2:
        return None
    if not all(isinstance(x, (int, Decimal)) and not isinstance(x, bool) for x in loc):
        return None
    lat, lon = Decimal(loc[0]), Decimal(loc[1])
    if not (-90 <= lat <= 90 and -180 <= lon <= 180):
        return None
    return lat, lon


def conform(value: bytes | None):
    """(reject_reason or None, trip dict or None)."""
    fmt, d = decode(value)
    if fmt is None:
        return "undecodable", None
    if any(d.get(f) is None for f in TRIP_FIELDS):
        return "missing_field", None
    s, e = parse_time(d["start_time"]), parse_time(d["end_time"])
    if s is None or e is None:
        return "bad_timestamp", None
    if not dt.timedelta(minutes=10) <= e - s <= dt.timedelta(minutes=60):
        return "bad_duration", None
    p0, p1 = point(d["start_location"]), point(d["end_location"])
    if p0 is None or p1 is None:
        return "bad_location", None
    return None, {"trip_id": d["trip_id"], "start_time": s, "end_time": e, "start": p0, "end": p1,
                  "customer_id": d.get("customer_id"), "driver_id": d.get("driver_id"),
                  "vehicle_id": d.get("vehicle_id")}


def haversine_m(p0, p1) -> int:
    lat1, lon1 = p0
    lat2, lon2 = p1
    a = (math.sin(math.radians(float(lat2 - lat1)) / 2) ** 2
         + math.cos(math.radians(float(lat1))) * math.cos(math.radians(float(lat2)))
         * math.sin(math.radians(float(lon2 - lon1)) / 2) ** 2)
    return int(math.floor(2 * 6371008.8 * math.asin(math.sqrt(min(1.0, a))) + 0.5))


def earliest_valid_trips(messages: list[dict]) -> dict[str, dict]:
    best: dict[str, tuple] = {}
    for m in messages:
        reason, trip = conform(m["value"])
        if reason is None:
            k = (m["timestamp"], m["partition"], m["offset"])
            if trip["trip_id"] not in best or k < best[trip["trip_id"]][0]:
                best[trip["trip_id"]] = (k, trip, m)
    return {t: (trip, m) for t, (_, trip, m) in best.items()}


def hourly_volume(messages: list[dict]) -> dict:
    out: dict = {}
    for trip, _ in earliest_valid_trips(messages).values():
        h = trip["start_time"].replace(minute=0, second=0, microsecond=0)
        n, mins, dist = out.get(h, (0, 0, 0))
        minutes = int((trip["end_time"] - trip["start_time"]).total_seconds() // 60)
        out[h] = (n + 1, mins + minutes, dist + haversine_m(trip["start"], trip["end"]))
    return out
