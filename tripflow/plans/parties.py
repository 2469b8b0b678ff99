"""Jobs joining clean trips to customers, drivers and vehicles.

Trips are aggregated per party key *before* the join, so the join carries
one row per party instead of one per trip and the hot driver or customer
is combined map-side.  Joins that must stay per trip rely on adaptive
execution: small sides are broadcast after their size is measured and
skewed partitions are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import profiles as P
from tripflow.operators.dedupe import first_per_key
from tripflow.operators.metrics import (TIER_INPUTS, customer_metrics, driver_metrics, rank_within, trips_per_key,
                                        vehicle_metrics)
from tripflow.operators.reach import parties_in_ranges, renew_summaries
from tripflow.operators.vehicles import latest_registrations
from tripflow.plans.common import clean_history
from tripflow.session import ensure_utc, job_dir
from tripflow.sources import tables


def _customers(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    ensure_utc(spark)
    return P.customers(tables.user_profiles(spark, root), columns)


def _trips_per(spark: SparkSession, root: str, key: str, alias: str | None = None) -> DataFrame:
    return trips_per_key(clean_history(spark, root, [key]), key, alias)


def customer_profile_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's profile ride count against observed clean trips."""
    c = _customers(spark, root, ["total_rides"])
    per = _trips_per(spark, root, "customer_id", "user_id")
    j = c.join(per, "user_id", "left")
    observed = F.coalesce("trips", F.lit(0)).cast("bigint")
    return j.select("user_id", "tier", F.col("total_rides").alias("profile_total_rides"),
                    observed.alias("observed_trips"),
                    (F.col("total_rides").cast("bigint") - observed).alias("difference"))


def top_customers_by_tier(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per loyalty tier, the k customers with the most clean trips."""
    c = _customers(spark, root, []).select("user_id", "tier")
    per = _trips_per(spark, root, "customer_id", "user_id")
    j = c.join(per, "user_id")
    ranked = rank_within(j, ["tier"], [F.col("trips").desc(), "user_id"], k)
    return ranked.select("tier", F.col("rank").cast("int"), "user_id", "trips")


def customer_signup_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers by signup month and tier: how many, how many active, how many rode."""
    c = _customers(spark, root, ["created_at", "is_active"])
    riders = _trips_per(spark, root, "customer_id", "user_id").select("user_id", F.lit(True).alias("rode"))
    j = c.join(riders, "user_id", "left")
    return j.groupBy(F.trunc("created_at", "month").alias("signup_month"), "tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_active")).alias("active_customers"),
        F.count_if(F.coalesce("rode", F.lit(False))).alias("with_trips"),
    )


def customer_tier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per tier: customers, active ones, mean rating, mean profile fare, observed trips."""
    return customer_metrics(_customers(spark, root, TIER_INPUTS), clean_history(spark, root, ["customer_id"]))


def _latest_profiles(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Latest profile per user, reading only user_id, received_at and ``columns``."""
    ensure_utc(spark)
    return P.latest_versions(tables.user_profiles(spark, root), columns)


def driver_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and day: trips, minutes, distinct customers, rating and experience."""
    per = driver_metrics(clean_history(spark, root, ["customer_id", "driver_id"]))
    prof = _latest_profiles(spark, root, ["user_rating", "years_of_experience"]).select(
        F.col("user_id").alias("driver_id"), "user_rating", "years_of_experience")
    return per.join(prof, "driver_id", "left")


def trips_by_driver_experience(spark: SparkSession, root: str) -> DataFrame:
    """Trips, drivers and trips per driver by the drivers' years of experience."""
    per = _trips_per(spark, root, "driver_id")
    prof = _latest_profiles(spark, root, ["years_of_experience"]).select(
        F.col("user_id").alias("driver_id"), "years_of_experience")
    j = per.join(prof, "driver_id", "left")
    g = j.groupBy("years_of_experience").agg(
        F.count(F.lit(1)).alias("drivers"), F.sum("trips").cast("bigint").alias("trips"))
    return g.withColumn("trips_per_driver", F.col("trips") / F.col("drivers"))


def vehicle_driver_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips driven in a vehicle other than the one on the driver's latest profile.

    Distinct (driver, vehicle) pairs are compared with the profiles first, so
    the busiest driver meets the profile join as a handful of rows; only the
    mismatching pairs are then matched back to trips.
    """
    t = clean_history(spark, root, ["driver_id", "vehicle_id"]).filter(
        F.col("vehicle_id").isNotNull() & F.col("driver_id").isNotNull())
    prof = _latest_profiles(spark, root, ["vehicle_id"]).filter(F.col("vehicle_id").isNotNull()).select(
        F.col("user_id").alias("driver_id"), F.col("vehicle_id").alias("profile_vehicle_id"))
    pairs = t.select("driver_id", "vehicle_id").distinct().join(prof, "driver_id") \
        .filter(F.col("vehicle_id") != F.col("profile_vehicle_id"))
    return t.join(pairs, ["driver_id", "vehicle_id"]).select(
        "trip_id", "driver_id", F.col("vehicle_id").alias("trip_vehicle_id"), "profile_vehicle_id")


def orphan_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """Trip keys (customer, driver, vehicle) that no profile or registration knows.

    Distinct keys are checked against the known ids first (a hot driver is
    one row there); trips are then matched to the few unknown keys.
    """
    ensure_utc(spark)
    t = clean_history(spark, root, ["customer_id", "driver_id", "vehicle_id"])
    keys = t.select("trip_id", F.inline(F.array(
        F.struct(F.lit("customer").alias("key_kind"), F.col("customer_id").alias("key_value")),
        F.struct(F.lit("driver").alias("key_kind"), F.col("driver_id").alias("key_value")),
        F.struct(F.lit("vehicle").alias("key_kind"), F.col("vehicle_id").alias("key_value")),
    ))).filter(F.col("key_value").isNotNull())
    users = tables.user_profiles(spark, root).select(F.col("user_id").alias("key_value")).distinct()
    vehicles = tables.vehicles(spark, root).select(F.col("vehicle_id").alias("key_value")).distinct()
    known = users.select(F.lit("user").alias("space"), "key_value").unionByName(
        vehicles.select(F.lit("vehicle").alias("space"), "key_value"))
    space = F.when(F.col("key_kind") == "vehicle", F.lit("vehicle")).otherwise(F.lit("user"))
    keyed = keys.withColumn("space", space)
    unknown = keyed.select("space", "key_value").distinct().join(known, ["space", "key_value"], "left_anti")
    return keyed.join(unknown, ["space", "key_value"], "left_semi").select("trip_id", "key_kind", "key_value")


def vehicle_category_metrics(spark: SparkSession, root: str, window: str = "1 hour") -> DataFrame:
    """Per window and vehicle category: trips, minutes and distinct vehicles."""
    ensure_utc(spark)
    cat = latest_registrations(tables.vehicles(spark, root), ["vehicle_category"])
    return vehicle_metrics(clean_history(spark, root, ["vehicle_id"]), cat, window)


def trips_by_model_year(spark: SparkSession, root: str) -> DataFrame:
    """Trips and distinct vehicles used, by vehicle model year."""
    ensure_utc(spark)
    t = clean_history(spark, root, ["vehicle_id"])
    per = t.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("trips"))
    yr = latest_registrations(tables.vehicles(spark, root), ["vehicle_model_year"])
    j = per.join(yr, "vehicle_id", "left")
    return j.groupBy("vehicle_model_year").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.count("vehicle_id").alias("vehicles"),
    )


def trip_fare_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Fares charged per loyalty tier: clean trips with a fare, their total and mean.

    The latest closing report of a trip holds its fare. Fares are summed per
    customer before the profiles are joined, so a busy customer is one row.
    """
    closings = tables.trip_closings(spark, root).select("trip_id", "fare_amount", "received_at")
    fares = first_per_key(closings, ["trip_id"], [F.col("received_at").desc()], ["received_at"]).where("fare_amount is not null")
    per = (clean_history(spark, root, ["customer_id"]).join(fares, "trip_id").groupBy("customer_id")
           .agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("fares")))
    profiles = tables.user_profiles(spark, root).select("user_id", "customer_loyalty_status", "received_at")
    tiers = P.latest_versions(profiles).select(F.col("user_id").alias("customer_id"), P.canonical_tier(F.col("customer_loyalty_status")).alias("tier"))
    total = F.sum("fares").cast("decimal(17,2)")
    return (per.join(tiers, "customer_id", "left").groupBy("tier")
            .agg(F.sum("trips").alias("trips"), total.alias("total_fare"), (total.cast("double") / F.sum("trips")).alias("mean_fare")))


def active_parties_by_range(spark: SparkSession, root: str, days: tuple[int, ...] = (1, 7, 28), out: str | None = None) -> DataFrame:
    """Renew the daily summaries in ``out`` and estimate the distinct parties of the last ``days`` days of every day with trips."""
    ensure_utc(spark)
    path = out or job_dir(spark, "daily_parties")
    landed = tables.trip_history(spark, root).select("trip_id", "start_time", "end_time", "customer_id", "driver_id", "vehicle_id", "ingested_at")
    renew_summaries(landed, path)
    summaries = spark.read.parquet(path)
    ranges = summaries.select(F.col("day").alias("end_day"), F.explode(F.array(*map(F.lit, days))).alias("days"))
    return parties_in_ranges(summaries, ranges)
