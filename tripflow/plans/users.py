"""Jobs over user profile documents and vehicle registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import profiles as P
from tripflow.operators import vehicles as V
from tripflow.operators.masking import mask_profiles
from tripflow.session import ensure_utc, job_dir
from tripflow.sources import tables
from tripflow.sources.topic import FolderTransport


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return tables.user_profiles(spark, root)


def _vehicles(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return tables.vehicles(spark, root)


def _stored(spark: SparkSession, df: DataFrame, out: str | None, name: str) -> DataFrame:
    path = out or job_dir(spark, name)
    tables.write_table(df, path, mode="overwrite")
    return spark.read.parquet(path)


def latest_user_profiles(spark: SparkSession, root: str, current: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Merge profile documents into the current-state user table and store it.

    ``current`` is an existing current-state table (optional); a newer
    ``received_at`` replaces its row, an older one never does.  The merged
    table is written to ``out`` (a new folder by default) and read back.
    """
    existing = spark.read.parquet(current) if current else None
    return _stored(spark, P.upsert_latest(existing, _profiles(spark, root)), out, "current_users")


def user_profile_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every profile version with its validity interval (type-2 history), stored.

    Rebuilt from all documents, so new documents close the versions they follow.
    """
    return _stored(spark, P.version_history(_profiles(spark, root)), out, "user_history")


def driver_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Drivers from their latest profile, with whether their vehicle is registered."""
    d = P.drivers(_profiles(spark, root))
    known = _vehicles(spark, root).select("vehicle_id").distinct().withColumn("vehicle_known", F.lit(True))
    j = d.join(known, "vehicle_id", "left")
    return j.select("user_id", "first_name", "last_name", "email", "phone_number", "user_rating", "is_active",
                    "driver_license_number", "driver_rating_count", "years_of_experience", "vehicle_id",
                    F.coalesce("vehicle_known", F.lit(False)).alias("vehicle_known"))


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Customers from their latest profile, tier in canonical spelling."""
    c = P.customers(_profiles(spark, root))
    return c.select("user_id", "first_name", "last_name", "email", "user_rating", "is_active", "created_at",
                    F.col("tier").alias("customer_loyalty_status"), "total_rides", "average_fare_amount")


def validate_user_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Schema problems per profile version.

    Failing versions are written whole, with their issues, to a quarantine
    table, from which they can be mended and loaded again.
    """
    failing = _stored(spark, P.failing_profiles(_profiles(spark, root)), out, "profile_quarantine")
    return failing.select("user_id", "received_at", F.explode("issues").alias("issue"))


def profile_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Column-level changes between consecutive versions of each user's profile."""
    return P.change_log(_profiles(spark, root))


def shared_email_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Emails (case and blanks ignored) used by more than one account."""
    return P.shared_emails(_profiles(spark, root))


def rating_rollup_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Users by type and rating, with per-type subtotals and a grand total."""
    latest = P.latest_versions(_profiles(spark, root), ["user_type", "user_rating"]).select(
        P.normalized_type(F.col("user_type")).alias("user_type"), "user_rating")
    r = latest.rollup("user_type", "user_rating").agg(
        F.grouping_id().cast("int").alias("gid"),
        F.count(F.lit(1)).alias("users"),
        F.avg("user_rating").alias("mean_rating"),
    )
    level = F.when(F.col("gid") == 3, F.lit(2)).otherwise(F.col("gid"))
    return r.select(level.alias("level"), "user_type", "user_rating", "users", "mean_rating")


def vehicle_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per vehicle: current registration, cleaned make, registration history."""
    return V.vehicle_dimension(_vehicles(spark, root))


def validate_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Registration problems: VIN form and check digit, model year, category, make blanks."""
    return V.vehicle_issues(_vehicles(spark, root))


def fleet_mix_cube(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle counts over all combinations of make, category and model year."""
    return V.fleet_cube(_vehicles(spark, root))


def mask_user_profiles(spark: SparkSession, root: str, seed: int = 0, out: str | None = None) -> DataFrame:
    """Store a copy of all profiles without personal data; pass a secret ``seed`` for copies that leave the team."""
    return _stored(spark, mask_profiles(_profiles(spark, root), seed), out, "masked_profiles")


def publish_profile_documents(spark: SparkSession, root: str, transport=None) -> DataFrame:
    """Publish the current record of every user and vehicle to the topic of its table and read both back."""
    transport = transport or FolderTransport(job_dir(spark, "topics"))
    for topic, documents in ((tables.USER_PROFILES, P.user_documents(_profiles(spark, root))), (tables.VEHICLES, V.vehicle_documents(_vehicles(spark, root)))):
        transport.publish(documents, topic)
    read = [transport.read(spark, t).select("topic", F.col("key").cast("string").alias("id"), "value") for t in (tables.USER_PROFILES, tables.VEHICLES)]
    return read[0].unionByName(read[1])
