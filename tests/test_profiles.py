"""Profiles and vehicles against record-by-record Python statements of the rules."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from tests.topic_rules import read
from tripflow.operators.profiles import upsert_latest
from tripflow.plans import users

SCALES = ["sf0.01", "odd"]
TIERS = ["Bronze", "Silver", "Gold", "Platinum"]


def utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t and t.tzinfo else t


def versions(rows, key="user_id"):
    """One row per (key, received_at), ties broken by the remaining columns, nulls last."""
    best = {}
    for r in rows:
        k = (r[key], r["received_at"])
        rank = tuple((v is None, v) for c, v in r.items() if c not in (key, "received_at"))
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    return [r for _, r in best.values()]


@pytest.fixture(scope="module", params=SCALES)
def root(request):
    return os.path.join(data_dir(), request.param)


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def test_change_log(spark, root):
    by_user = defaultdict(list)
    for r in versions(read(root, "user_profiles")):
        by_user[r["user_id"]].append(r)
    want = set()
    for uid, vs in by_user.items():
        vs.sort(key=lambda r: r["received_at"])
        for old, new in zip(vs, vs[1:]):
            for c in old:
                if c not in ("user_id", "received_at") and old[c] != new[c]:
                    want.add((uid, utc(new["received_at"]), c, text(old[c]), text(new[c])))
    got = {(r.user_id, utc(r.changed_at), r.column_name, r.old_value, r.new_value)
           for r in users.profile_change_log(spark, root).collect()}
    assert got == want


def is_iso(s):
    try:
        dt.datetime.fromisoformat(s)
        return True
    except (TypeError, ValueError):
        return False


def test_validate_user_profiles(spark, root):
    want = set()
    for r in versions(read(root, "user_profiles")):
        t = r["user_type"].strip().lower() if r["user_type"] is not None else None
        k = (r["user_id"], utc(r["received_at"]))
        rating = r["user_rating"]
        issues = {
            "unknown_type": t not in ("driver", "customer"),
            "bad_created_at": not is_iso(r["created_at"]),
            "bad_rating": rating is None or not 3.5 <= rating <= 5.0 or abs(rating * 10 - round(rating * 10)) > 1e-8,
            "missing_email": t in ("driver", "customer") and r["email"] is None,
            "missing_driver_field": t == "driver" and any(r[c] is None for c in (
                "driver_license_number", "driver_rating_count", "years_of_experience", "vehicle_id")),
            "missing_customer_field": t == "customer" and any(r[c] is None for c in (
                "customer_loyalty_status", "total_rides", "average_fare_amount")),
            "bad_tier": t == "customer" and r["customer_loyalty_status"] is not None
            and r["customer_loyalty_status"] not in TIERS,
        }
        want |= {k + (i,) for i, bad in issues.items() if bad}
    got = {(r.user_id, utc(r.received_at), r.issue) for r in users.validate_user_profiles(spark, root).collect()}
    assert got == want


def test_quarantine_keeps_whole_profiles(spark, root, tmp_dir):
    found = users.validate_user_profiles(spark, root, out=f"{tmp_dir}/failing")
    stored = spark.read.parquet(f"{tmp_dir}/failing")
    assert stored.columns == [*spark.read.parquet(f"{root}/user_profiles.parquet").columns, "issues"]
    assert stored.count() == found.select("user_id", "received_at").distinct().count()


def test_latest_profiles_keep_newest(spark, root):
    latest = {}
    for r in versions(read(root, "user_profiles")):
        if r["user_id"] not in latest or r["received_at"] > latest[r["user_id"]]["received_at"]:
            latest[r["user_id"]] = r
    got = {r.user_id: r for r in users.latest_user_profiles(spark, root).collect()}
    assert set(got) == set(latest)
    for uid, r in latest.items():
        g = got[uid]
        assert utc(g.received_at) == utc(r["received_at"])
        assert g.user_type == (r["user_type"].strip().lower() if r["user_type"] is not None else None)
        assert g.email == r["email"] and g.user_rating == r["user_rating"]


def test_upsert_never_takes_an_older_version(spark, root):
    from tripflow.sources import tables
    profiles = tables.user_profiles(spark, root)
    newest = profiles.groupBy("user_id").agg({"received_at": "max"}).withColumnRenamed("max(received_at)", "m")
    older = profiles.join(newest, "user_id").filter("received_at < m").drop("m")
    current = upsert_latest(None, profiles)
    merged = upsert_latest(current, older)
    a = sorted(map(tuple, current.collect()), key=str)
    b = sorted(map(tuple, merged.collect()), key=str)
    assert a == b


def test_vehicle_dimension(spark, root):
    rows = read(root, "vehicles")
    spell = Counter(r["vehicle_make"].strip() for r in rows if r["vehicle_make"] is not None)
    best = {}
    for m, n in spell.items():
        k = m.lower()
        if k not in best or (-n, m.encode()) < (-spell[best[k]], best[k].encode()):
            best[k] = m
    latest, first, regs = {}, {}, defaultdict(set)
    for r in versions(rows, "vehicle_id"):
        v = r["vehicle_id"]
        regs[v].add(r["received_at"])
        first[v] = min(first.get(v, r["received_at"]), r["received_at"])
        if v not in latest or r["received_at"] > latest[v]["received_at"]:
            latest[v] = r
    got = {r.vehicle_id: r for r in users.vehicle_dimension(spark, root).collect()}
    assert set(got) == set(latest)
    for v, r in latest.items():
        make = best[r["vehicle_make"].strip().lower()] if r["vehicle_make"] is not None else None
        g = got[v]
        assert (g.vehicle_make, g.registrations, utc(g.first_registered_at)) == (make, len(regs[v]), utc(first[v]))
        assert g.vehicle_category == r["vehicle_category"]


def test_current_table_merge_keeps_newer_rows(spark, root, tmp_dir):
    first = os.path.join(tmp_dir, "current1")
    users.latest_user_profiles(spark, root, out=first)
    again = users.latest_user_profiles(spark, root, current=first, out=os.path.join(tmp_dir, "current2"))
    a = sorted(map(tuple, spark.read.parquet(first).collect()), key=str)
    assert sorted(map(tuple, again.collect()), key=str) == a
