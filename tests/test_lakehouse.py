"""Catalog tables against records chosen one by one, and merges that touch only what changed."""

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests import topic_rules as rules
from tests.conftest import data_dir
from tripflow.plans.lakehouse import build_lakehouse_tables
from tripflow.sources.catalog import merge_into_table


@pytest.fixture
def database(spark, tmp_dir):
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_dir}/{name}'")
    return name


def utc(t):
    return t.replace(tzinfo=None)


def latest(rows, key, at):
    out = {}
    for r in rows:
        if r[key] not in out or r[at] > out[r[key]][at]:
            out[r[key]] = r
    return out


def expected(root):
    first = {}
    for m in rules.read(root, "ride_messages"):
        reason, trip = rules.conform(m["value"])
        if reason is None:
            at = (m["timestamp"], m["partition"], m["offset"])
            first[trip["trip_id"]] = min(first.get(trip["trip_id"], (at, trip["start_time"])), (at, trip["start_time"]))
    trips = {i: (t["start_time"].date(), utc(t["ingested_at"])) for i, t in latest(rules.read(root, "trip_history"), "trip_id", "ingested_at").items()}
    trips |= {i: (start.date(), utc(at[0])) for i, (at, start) in first.items()}
    want = {("trips", i, *t) for i, t in trips.items()}
    for i, u in latest(rules.read(root, "user_profiles"), "user_id", "received_at").items():
        kind = (u["user_type"] or "").strip().lower()
        if kind in ("driver", "customer"):
            want.add((f"{kind}s", i, None, utc(u["received_at"])))
    return want | {("vehicles", i, None, utc(v["received_at"])) for i, v in latest(rules.read(root, "vehicles"), "vehicle_id", "received_at").items()}


def files(spark, database):
    where = spark.sql(f"DESCRIBE DATABASE {database}").where("info_name = 'Location'").head()[1]
    return sorted(glob.glob(where.removeprefix("file:") + "/**/*.parquet", recursive=True))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_hold_the_chosen_records(spark, database, scale):
    root = os.path.join(data_dir(), scale)
    rows = [tuple(r) for r in build_lakehouse_tables(spark, root, database).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(root)
    before = files(spark, database)
    again = build_lakehouse_tables(spark, root, database).collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in build_lakehouse_tables(spark, root, database).collect())
    assert before and files(spark, database) == before


def test_merge_moves_removes_and_keeps(spark, database):
    def merge(rows):
        df = spark.createDataFrame(rows, "id string, day date, version int, wanted boolean")
        return merge_into_table(df, f"{database}.t", "id", "day", [-F.col("version")], F.col("wanted"))

    def held():
        return sorted((r.id, str(r.day), r.version) for r in spark.table(f"{database}.t").collect())

    a, b, c = (dt.date(2026, 3, d) for d in (1, 2, 3))
    merge([("x", a, 1, True), ("y", a, 1, True), ("z", b, 1, True), ("never", b, 1, False)])
    assert held() == [("x", "2026-03-01", 1), ("y", "2026-03-01", 1), ("z", "2026-03-02", 1)]
    assert merge([("x", a, 1, True), ("never", b, 1, False)]) == 0
    assert merge([("z", c, 2, True), ("x", b, 0, True)]) == 2  # z moves and leaves its day empty, the older x stays out
    assert held() == [("x", "2026-03-01", 1), ("y", "2026-03-01", 1), ("z", "2026-03-03", 2)]
    assert merge([("y", a, 2, False), ("w", None, 1, True)]) == 2
    assert held() == [("w", "None", 1), ("x", "2026-03-01", 1), ("z", "2026-03-03", 2)]
