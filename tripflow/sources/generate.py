"""Seeded, distributed generators for vehicles, users, drivers, customers and trips.

Every table is ``spark.range(n)`` followed by one projection: no shuffle,
no Python per row.  Each value is a keyed hash of (seed, tag, row number)
(see :mod:`tripflow.functions.keyed`), so the same arguments give the same
rows whatever the partition count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.keyed import choice, pattern, randint, uniform, uuid4
from tripflow.functions.times import US_PER_MINUTE, epoch_us, ntz_from_us
from tripflow.functions.vin import VIN_ALPHABET, vin_check_digit
from tripflow.schemas import LOYALTY_TIERS

# Vocabularies of our own for the generated descriptive columns.
VEHICLE_MAKES = ["Toyota", "Honda", "Ford", "Chevrolet", "Nissan", "Hyundai", "Kia", "Volkswagen", "Subaru",
                 "Mazda", "Tesla", "BMW", "Mercedes-Benz", "Audi", "Lexus", "Volvo", "Peugeot", "Renault",
                 "Skoda", "Fiat"]
VEHICLE_MODELS = ["Corolla", "Civic", "Focus", "Malibu", "Altima", "Elantra", "Rio", "Golf", "Impreza", "Mazda3",
                  "Model 3", "3 Series", "C-Class", "A4", "ES", "S60", "308", "Clio", "Octavia", "Tipo", "Camry",
                  "Accord", "Fusion", "Sentra", "Sonata", "Optima", "Passat", "Legacy", "Prius", "Leaf"]
VEHICLE_CATEGORIES = ["Sedan", "Hatchback", "SUV", "Minivan", "Wagon", "Coupe", "Pickup", "Crossover"]
PLATE_TEMPLATES = ["LLL-DDDD", "DLLL DDD", "LL DDDDD"]
MALE_FIRST_NAMES = ["James", "John", "Robert", "Michael", "William", "David", "Joseph", "Thomas", "Daniel",
                    "Matthew", "Luis", "Ahmed", "Kenji", "Olumide", "Sean", "José", "Mateo", "Noah", "Liam", "Omar"]
FEMALE_FIRST_NAMES = ["Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Barbara", "Susan", "Jessica",
                      "Sarah", "Karen", "Ana", "Fatima", "Yuki", "Chiamaka", "Siobhan", "Zoë", "Sofia", "Emma",
                      "Olivia", "Amira"]
LAST_NAMES = ["Smith", "Johnson", "Williams", "Brown", "Jones", "Garcia", "Miller", "Davis", "Rodriguez",
              "Martinez", "O'Brien", "Nguyen", "Kim", "Okafor", "Müller", "Silva", "Tanaka", "Haddad",
              "Van der Berg", "Smith-Jones"]
USER_NAME_WORDS = ["blue", "swift", "quiet", "lucky", "north", "river", "stone", "maple", "echo", "pixel",
                   "amber", "delta", "orbit", "cedar", "lumen"]
EMAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.example", "post.example"]
MODEL_YEARS = (2008, 2026)


def _as_of_us(as_of: str | dt.datetime) -> int:
    t = dt.datetime.fromisoformat(str(as_of)) if not isinstance(as_of, dt.datetime) else as_of
    epoch = dt.datetime(1970, 1, 1)
    return int((t.replace(tzinfo=None) - epoch) / dt.timedelta(microseconds=1))


def vehicle_id(seed: int, index: Column) -> Column:
    """The id of generated vehicle ``index`` (shared by drivers that reference it)."""
    return uuid4(seed, "vehicle", index)


def user_id(seed: int, user_type: str | None, index: Column) -> Column:
    return uuid4(seed, f"user:{user_type}", index)


def vin(seed: int, key: Column) -> Column:
    """17 VIN characters (no I, O, Q) with a valid check digit in position 9."""
    chars = [choice(seed, f"vin:{i}", key, list(VIN_ALPHABET)) if i != 8 else F.lit("0") for i in range(17)]
    draft = F.concat(*chars)
    return F.concat(F.substring(draft, 1, 8), vin_check_digit(draft), F.substring(draft, 10, 8))


def gen_vehicles(spark: SparkSession, n: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` vehicles: id, VIN, plate, make, model, category, model year (independent draws)."""
    i = F.col("id")
    plate = F.element_at(F.array(*[pattern(seed, f"plate:{t}", i, t) for t in PLATE_TEMPLATES]),
                         randint(seed, "plate", i, 1, len(PLATE_TEMPLATES)))
    return spark.range(0, n, 1, partitions).select(
        vehicle_id(seed, i).alias("vehicle_id"),
        vin(seed, i).alias("vehicle_identification_number"),
        plate.alias("vehicle_license_plate"),
        choice(seed, "make", i, VEHICLE_MAKES).alias("vehicle_make"),
        choice(seed, "model", i, VEHICLE_MODELS).alias("vehicle_model"),
        choice(seed, "category", i, VEHICLE_CATEGORIES).alias("vehicle_category"),
        F.concat(F.lit("MY"), randint(seed, "year", i, *MODEL_YEARS).cast("string")).alias("vehicle_model_year"),
    )


def _rating(seed: int, tag: str, key: Column) -> Column:
    """round(3.5 + 1.5 * b, 1) with b ~ Beta(4, 1): inverse CDF of x^4 is u^(1/4)."""
    b = F.sqrt(F.sqrt(uniform(seed, tag, key)))
    return F.floor(F.lit(35.0) + F.lit(15.0) * b + F.lit(0.5)) / F.lit(10.0)


def gen_users(spark: SparkSession, n: int, user_type: str | Column | None = "customer", gender: str | Column | None = None,
              seed: int = 0, as_of: str = "2026-03-01T00:00:00", n_vehicles: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """``n`` users of ``user_type``: base columns, plus driver or customer columns.

    first_name comes from the male list exactly when ``gender == "M"``.
    created_at lies from 1 January of ``as_of``'s year up to ``as_of``.
    Types other than driver and customer leave email and subtype columns null.
    Driver ``i`` has vehicle ``i % n_vehicles`` (default: ``n``).
    ``user_type`` and ``gender`` may also be expressions over the row number ``id``.
    """
    i = F.col("id")
    t = "any" if isinstance(user_type, Column) else user_type
    kind = F.lit(user_type).cast("string")
    end_us = _as_of_us(as_of)
    start_us = _as_of_us(dt.datetime(dt.datetime.fromisoformat(str(as_of)).year, 1, 1))
    first = F.when(F.lit(gender) == "M", choice(seed, f"first_male:{t}", i, MALE_FIRST_NAMES)) \
        .otherwise(choice(seed, f"first_female:{t}", i, FEMALE_FIRST_NAMES))
    base = spark.range(0, n, 1, partitions).select(
        "id",
        user_id(seed, t, i).alias("user_id"),
        first.alias("first_name"),
        choice(seed, f"last:{t}", i, LAST_NAMES).alias("last_name"),
        F.concat(choice(seed, f"uname:{t}", i, USER_NAME_WORDS), F.lit("_"),
                 choice(seed, f"uname2:{t}", i, USER_NAME_WORDS), randint(seed, f"unum:{t}", i, 1, 999)
                 .cast("string")).alias("user_name"),
        pattern(seed, f"phone:{t}", i, "DDD-DDD-DDDD").alias("phone_number"),
        _rating(seed, f"rating:{t}", i).alias("user_rating"),
        ntz_from_us(F.lit(start_us) + F.floor(uniform(seed, f"created:{t}", i) * F.lit(end_us - start_us))
                    .cast("bigint")).alias("created_at"),
        (uniform(seed, f"active:{t}", i) < 0.5).alias("is_active"),
        kind.alias("user_type"),
        F.lit("v1.0").alias("user_schema_version"),
    )
    is_driver, is_customer = kind == "driver", kind == "customer"
    email = F.format_string("%s.%s@%s", "first_name", "last_name", choice(seed, f"domain:{t}", i, EMAIL_DOMAINS))
    nv = n_vehicles or n

    def only(flag: Column, c: Column, typ: str) -> Column:
        return F.when(flag, c.cast(typ))

    out = base.select(
        *[c for c in base.columns if c != "id"],
        only(is_driver | is_customer, email, "string").alias("email"),
        only(is_driver, pattern(seed, "license", i, "LLL-DDDD"), "string").alias("driver_license_number"),
        only(is_driver, randint(seed, "rating_count", i, 10, 500), "int").alias("driver_rating_count"),
        only(is_driver, randint(seed, "experience", i, 1, 20), "int").alias("years_of_experience"),
        only(is_driver, vehicle_id(seed, i % F.lit(nv)), "string").alias("vehicle_id"),
        only(is_customer, choice(seed, "tier", i, LOYALTY_TIERS), "string").alias("customer_loyalty_status"),
        only(is_customer, randint(seed, "rides", i, 1, 200), "int").alias("total_rides"),
        only(is_customer, F.floor(F.lit(500.0) + F.lit(9500.0) * uniform(seed, "fare", i) + F.lit(0.5)) / 100.0,
             "double").alias("average_fare_amount"),
    )
    return out


DRIVER_OUTPUT = ["user_id", "first_name", "last_name", "user_rating", "is_active", "user_type", "email",
                 "driver_license_number", "driver_rating_count", "years_of_experience", "vehicle_id"]
CUSTOMER_OUTPUT = ["user_id", "first_name", "last_name", "user_rating", "is_active", "user_type", "email",
                   "customer_loyalty_status", "total_rides", "average_fare_amount"]


def gen_drivers(spark: SparkSession, n: int, n_vehicles: int, gender: str | None = None, seed: int = 0,
                as_of: str = "2026-03-01T00:00:00", partitions: int | None = None) -> DataFrame:
    """``n`` drivers; driver ``i`` drives vehicle ``i % n_vehicles`` of ``gen_vehicles(n_vehicles, seed)``."""
    return gen_users(spark, n, "driver", gender, seed, as_of, n_vehicles, partitions).select(*DRIVER_OUTPUT)


def gen_customers(spark: SparkSession, n: int, gender: str | None = None, seed: int = 0,
                  as_of: str = "2026-03-01T00:00:00", partitions: int | None = None) -> DataFrame:
    """``n`` customers with tier, ride count and average fare."""
    return gen_users(spark, n, "customer", gender, seed, as_of, None, partitions).select(*CUSTOMER_OUTPUT)


def _micro_degrees(seed: int, tag: str, key: Column, lo: float, hi: float) -> Column:
    """A coordinate with six fraction digits, uniform on [lo, hi]."""
    lo_i, hi_i = int(round(lo * 1_000_000)), int(round(hi * 1_000_000))
    k = F.lit(lo_i) + F.floor(uniform(seed, tag, key) * F.lit(hi_i - lo_i + 1)).cast("bigint")
    return (k.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(10,7)")


def gen_trips(spark: SparkSession, n: int, seed: int = 0, as_of: str = "2026-03-01T00:00:00",
              spacing: str = "1 second", bbox: tuple[float, float, float, float] | None = None,
              partitions: int | None = None, index: Column | None = None, start: Column | None = None) -> DataFrame:
    """``n`` started trips; trip ``i`` starts at ``as_of + i * spacing``.

    Durations are whole minutes uniform on 10..60.  Pickup and drop-off are
    independent points, uniform on the globe or in ``bbox`` =
    (lat_min, lat_max, lon_min, lon_max).
    """
    from tripflow.functions.times import interval_us

    lat_min, lat_max, lon_min, lon_max = bbox or (-90.0, 90.0, -180.0, 180.0)
    df = spark.range(0, n, 1, partitions)
    return trip_columns(df, seed, F.col("id") if index is None else index,
                        start if start is not None else
                        ntz_from_us(F.lit(_as_of_us(as_of)) + F.col("id") * F.lit(interval_us(spacing))),
                        (lat_min, lat_max, lon_min, lon_max))


def trip_columns(df: DataFrame, seed: int, i: Column, start: Column,
                 bbox: tuple[float, float, float, float]) -> DataFrame:
    """The projection shared by the trip table and the trip feed."""
    lat_min, lat_max, lon_min, lon_max = bbox
    minutes = randint(seed, "minutes", i, 10, 60)
    return df.select(
        uuid4(seed, "trip", i).alias("trip_id"),
        start.alias("start_time"),
        ntz_from_us(epoch_us(start) + minutes.cast("bigint") * F.lit(US_PER_MINUTE)).alias("end_time"),
        _micro_degrees(seed, "start_lat", i, lat_min, lat_max).alias("start_lat"),
        _micro_degrees(seed, "start_lon", i, lon_min, lon_max).alias("start_lon"),
        _micro_degrees(seed, "end_lat", i, lat_min, lat_max).alias("end_lat"),
        _micro_degrees(seed, "end_lon", i, lon_min, lon_max).alias("end_lon"),
        F.lit("started").alias("status"),
    )


def link_trips(trips: DataFrame, n_customers: int, n_drivers: int, n_vehicles: int, seed: int = 0) -> DataFrame:
    """Give each trip a generated customer, driver and that driver's vehicle.

    The choice hashes (seed, trip_id) only, so copies of a trip get the same
    parties on any partitioning; it is a projection with no shuffle.
    """
    tid = F.col("trip_id")
    c_idx = F.floor(uniform(seed, "link:customer", tid) * F.lit(n_customers)).cast("bigint")
    d_idx = F.floor(uniform(seed, "link:driver", tid) * F.lit(n_drivers)).cast("bigint")
    return trips.withColumns({
        "customer_id": user_id(seed, "customer", c_idx),
        "driver_id": user_id(seed, "driver", d_idx),
        "vehicle_id": vehicle_id(seed, d_idx % F.lit(n_vehicles)),
    })


def avoid_ids(generated: DataFrame, id_col: str, existing: DataFrame, existing_col: str, seed: int) -> DataFrame:
    """Guarantee generated ids differ from ``existing`` ids.

    A row whose id already exists (vanishingly rare for UUIDs) gets a fresh
    id hashed from the clashing one; one left join, no row dropped.
    """
    known = existing.select(F.col(existing_col).alias("_known")).distinct()
    flagged = generated.join(known, generated[id_col] == known["_known"], "left")
    fresh = uuid4(seed, "retry", F.col(id_col), F.lit(1))
    return flagged.withColumn(id_col, F.when(F.col("_known").isNotNull(), fresh).otherwise(F.col(id_col))) \
        .drop("_known").select(*generated.columns)
