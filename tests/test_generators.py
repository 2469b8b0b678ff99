"""Generated tables: exact sizes, formats, repeatability and distributions."""

import os
import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripflow.functions.vin import vin_is_valid
from tripflow.plans import generated
from tripflow.sources import generate as G

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
N = 100_000


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_vehicles_repeatable_across_partitionings(spark):
    a = G.gen_vehicles(spark, 2000, seed=7, partitions=1)
    b = G.gen_vehicles(spark, 2000, seed=7, partitions=13)
    assert rows(a) == rows(b)
    assert rows(a) != rows(G.gen_vehicles(spark, 2000, seed=8))


def test_vehicle_columns(spark):
    v = G.gen_vehicles(spark, N, seed=3)
    s = v.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("vehicle_id").alias("ids"),
        F.count_if(~F.col("vehicle_id").rlike(UUID4.pattern)).alias("bad_ids"),
        F.count_if(~vin_is_valid(F.col("vehicle_identification_number"))).alias("bad_vins"),
        F.count_if(~F.col("vehicle_license_plate").rlike(r"^[A-Z0-9 -]{5,9}$")).alias("bad_plates"),
        F.count_if(~F.col("vehicle_model_year").rlike(r"^MY[0-9]{4}$")).alias("bad_years"),
        F.count_distinct("vehicle_make").alias("makes"), F.count_distinct("vehicle_model").alias("models"),
        F.count_distinct("vehicle_category").alias("cats"),
    ).first()
    assert (s.n, s.ids, s.bad_ids, s.bad_vins, s.bad_plates, s.bad_years) == (N, N, 0, 0, 0, 0)
    assert (s.makes, s.models, s.cats) == (len(G.VEHICLE_MAKES), len(G.VEHICLE_MODELS), len(G.VEHICLE_CATEGORIES))
    assert v.filter(F.greatest(*[F.col(c).isNull() for c in v.columns])).count() == 0


def test_user_distributions(spark):
    u = G.gen_users(spark, N, "customer", None, seed=11, as_of="2026-03-01T00:00:00")
    s = u.agg(
        F.avg("user_rating").alias("mean"), F.avg((F.col("user_rating") == 5.0).cast("int")).alias("p50"),
        F.avg((F.col("user_rating") == 4.9).cast("int")).alias("p49"),
        F.avg(F.col("is_active").cast("int")).alias("active"), F.avg("average_fare_amount").alias("fare"),
        F.min("created_at").alias("c0"), F.max("created_at").alias("c1"),
        F.min("total_rides").alias("r0"), F.max("total_rides").alias("r1"),
        F.count_distinct("user_id").alias("ids"),
    ).first()
    assert abs(s.mean - 4.70) <= 0.01 and abs(s.p50 - 0.127) <= 0.01 and abs(s.p49 - 0.217) <= 0.01
    assert abs(s.active - 0.5) <= 0.01 and abs(s.fare - 52.5) <= 0.5
    assert str(s.c0) >= "2026-01-01" and str(s.c1) <= "2026-03-01"
    assert (s.r0, s.r1, s.ids) == (1, 200, N)
    tiers = {r[0]: r[1] / N for r in u.groupBy("customer_loyalty_status").count().collect()}
    assert set(tiers) == set(G.LOYALTY_TIERS) and all(abs(p - 0.25) <= 0.01 for p in tiers.values())
    assert u.filter(F.col("email") != F.format_string("%s.%s@%s", "first_name", "last_name",
                                                        F.substring_index("email", "@", -1))).count() == 0


def test_gender_and_unknown_type(spark):
    male = {r[0] for r in G.gen_users(spark, 5000, "driver", "M", seed=1).select("first_name").collect()}
    other = {r[0] for r in G.gen_users(spark, 5000, "driver", None, seed=1).select("first_name").collect()}
    assert male <= set(G.MALE_FIRST_NAMES) and other <= set(G.FEMALE_FIRST_NAMES)
    admin = G.gen_users(spark, 100, "admin", "M", seed=1)
    subtype = ["email", "driver_license_number", "driver_rating_count", "years_of_experience", "vehicle_id",
               "customer_loyalty_status", "total_rides", "average_fare_amount"]
    assert admin.filter(F.greatest(*[F.col(c).isNotNull() for c in subtype])).count() == 0
    assert {r[0] for r in admin.select("user_type").distinct().collect()} == {"admin"}


def test_drivers_reference_generated_vehicles(spark):
    d = G.gen_drivers(spark, 5000, 300, seed=5)
    v = G.gen_vehicles(spark, 300, seed=5)
    assert d.join(v, "vehicle_id", "left_anti").count() == 0
    first = d.limit(1).collect()[0]
    assert first.vehicle_id == v.limit(1).collect()[0].vehicle_id
    s = d.agg(F.min("driver_rating_count"), F.max("driver_rating_count"),
              F.count_distinct("years_of_experience")).first()
    assert tuple(s) == (10, 500, 20)


def test_trips(spark):
    t = G.gen_trips(spark, N, seed=9, as_of="2026-03-01T00:00:00", spacing="1 second")
    m = t.select(((F.unix_micros(F.col("end_time").cast("timestamp"))
                   - F.unix_micros(F.col("start_time").cast("timestamp"))) / 60_000_000).alias("m"))
    s = m.agg(F.avg("m"), F.count_distinct("m"), F.min("m"), F.max("m")).first()
    assert abs(s[0] - 35) <= 0.3 and tuple(s)[1:] == (51, 10, 60)
    last = t.orderBy(F.col("start_time").desc()).first()
    assert str(last.start_time) == "2026-03-02 03:46:39"
    assert t.filter(~F.col("start_lat").between(-90, 90) | ~F.col("start_lon").between(-180, 180)).count() == 0
    boxed = G.gen_trips(spark, 1000, seed=9, bbox=(40.0, 41.0, -74.5, -73.5))
    assert boxed.filter(~F.col("end_lat").between(40, 41) | ~F.col("end_lon").between(-74.5, -73.5)).count() == 0


def test_link_trips_repeatable_and_resolving(spark):
    trips = G.gen_trips(spark, 20_000, seed=2)
    a = G.link_trips(trips, 50, 40, 30, seed=4)
    b = G.link_trips(trips.repartition(7), 50, 40, 30, seed=4)
    assert rows(a) == rows(b)
    customers = G.gen_customers(spark, 50, seed=4).select(F.col("user_id").alias("customer_id"))
    drivers = G.gen_drivers(spark, 40, 30, seed=4).select(F.col("user_id").alias("driver_id"), "vehicle_id")
    assert a.join(customers, "customer_id", "left_anti").count() == 0
    assert a.join(drivers, ["driver_id", "vehicle_id"], "left_anti").count() == 0
    share = a.groupBy("customer_id").count().agg(F.min("count"), F.max("count")).first()
    expected, sd = 20_000 / 50, (20_000 * (1 / 50) * (49 / 50)) ** 0.5
    assert expected - 5 * sd <= share[0] and share[1] <= expected + 5 * sd


def test_avoid_ids_keeps_rows(spark):
    v = G.gen_vehicles(spark, 100, seed=1)
    clash = v.limit(10).select("vehicle_id")
    out = G.avoid_ids(v, "vehicle_id", clash, "vehicle_id", seed=1)
    assert out.count() == 100
    assert out.join(clash, "vehicle_id").count() == 0
    assert out.select("vehicle_id").distinct().count() == 100


def test_type_and_gender_by_row(spark):
    kind, gender = F.when(F.col("id") % 2 == 0, "driver").otherwise("customer"), F.when(F.col("id") % 3 == 0, "M")
    rows = G.gen_users(spark, 600, kind, gender, seed=2).collect()
    assert [r.user_type for r in rows] == ["driver", "customer"] * 300
    assert len({r.user_id for r in rows}) == 600
    for i, r in enumerate(rows):
        assert (r.vehicle_id is None) == (r.customer_loyalty_status is not None) == (r.user_type == "customer")
        assert (r.first_name in G.MALE_FIRST_NAMES) == (i % 3 == 0)


def test_registered_generators_take_their_size(spark):
    root = os.path.join(data_dir(), "sf0.001")
    assert generated.generate_vehicles(spark, root, n=7).count() == 7
    assert generated.generate_users(spark, root, n=5, as_of="2025-02-01T00:00:00").agg(F.max("created_at")).first()[0].year == 2025
    linked = generated.link_trips(spark, root, n_customers=2, n_drivers=3, n_vehicles=1)
    assert linked.agg(*(F.count_distinct(c) for c in ("customer_id", "driver_id", "vehicle_id"))).first() == (2, 3, 1)
