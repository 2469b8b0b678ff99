"""User profile documents: latest version, type-2 history, dimensions, checks.

A user has one row per received version; the greatest ``received_at`` is
current.  Versions per user are few, so grouping by ``user_id`` is never
skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import parse_iso
from tripflow.operators.dedupe import first_per_key, latest_received
from tripflow.schemas import CUSTOMER_COLUMNS, DRIVER_COLUMNS, LOYALTY_TIERS, PROFILE_COLUMNS, USER_COLUMNS


def normalized_type(c: Column) -> Column:
    """user_type trimmed and lower-cased (null stays null)."""
    return F.lower(F.trim(c))


def canonical_tier(c: Column) -> Column:
    """Loyalty tier matched ignoring case and blanks, in canonical spelling; else null."""
    key = F.lower(F.trim(c))
    expr = None
    for tier in LOYALTY_TIERS:
        expr = (F.when(key == tier.lower(), F.lit(tier)) if expr is None
                else expr.when(key == tier.lower(), F.lit(tier)))
    return expr


def latest_versions(profiles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per user_id: the version with the greatest received_at (only ``columns``, if given)."""
    return latest_received(profiles, "user_id", columns)


def current_users(profiles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current-state user table: latest version, type normalised, created_at typed."""
    latest = latest_versions(profiles, columns)
    return latest.select(
        *[normalized_type(F.col(c)).alias(c) if c == "user_type"
          else parse_iso(F.col(c)).alias(c) if c == "created_at"
          else F.col(c) for c in PROFILE_COLUMNS if c in latest.columns],
        "received_at",
    )


def customers(profiles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Users whose latest version is a customer, with the canonical ``tier``.

    ``columns`` names the profile columns needed besides type and tier.
    """
    need = None if columns is None else ["user_type", "customer_loyalty_status", *columns]
    cur = current_users(profiles, need).filter(F.col("user_type") == "customer")
    return cur.withColumn("tier", canonical_tier(F.col("customer_loyalty_status")))


def drivers(profiles: DataFrame) -> DataFrame:
    """Users whose latest version is a driver."""
    return current_users(profiles).filter(F.col("user_type") == "driver")


def upsert_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new profile documents into a current-state table keyed by user_id.

    A newer ``received_at`` replaces the stored row; an older one never does.
    ``current`` rows are already normalised; ``incoming`` rows are raw.
    """
    fresh = current_users(incoming)
    if current is None:
        return fresh
    both = current.select(fresh.columns).unionByName(fresh)
    return first_per_key(both, ["user_id"], [F.col("received_at").desc()], ["received_at"])


def version_history(profiles: DataFrame) -> DataFrame:
    """Type-2 history: one row per (user_id, received_at) with validity interval."""
    versions = first_per_key(profiles, ["user_id", "received_at"], [F.lit(1)])
    w = Window.partitionBy("user_id").orderBy("received_at")
    nxt = F.lead("received_at").over(w)
    return versions.select(
        "user_id",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("received_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        normalized_type(F.col("user_type")).alias("user_type"),
        "user_rating", "is_active", "email", "vehicle_id", "driver_rating_count",
        "customer_loyalty_status", "total_rides",
    )


def _as_text(c: Column, dtype: str) -> Column:
    """A value as text: numbers in shortest round-trip form, booleans true/false."""
    if dtype == "boolean":
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def change_log(profiles: DataFrame) -> DataFrame:
    """One row per changed column between consecutive versions of each user."""
    versions = first_per_key(profiles, ["user_id", "received_at"], [F.lit(1)])
    compared = [c for c in versions.columns if c not in ("user_id", "received_at")]
    types = dict(versions.dtypes)
    w = Window.partitionBy("user_id").orderBy("received_at")
    prev = versions.select(
        "user_id", "received_at",
        F.lag("received_at").over(w).alias("_prev_at"),
        *[F.lag(c).over(w).alias(f"_old_{c}") for c in compared],
        *[F.col(c).alias(f"_new_{c}") for c in compared],
    ).filter(F.col("_prev_at").isNotNull())
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 _as_text(F.col(f"_old_{c}"), types[c]).alias("old_value"),
                 _as_text(F.col(f"_new_{c}"), types[c]).alias("new_value"),
                 (~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))).alias("changed"))
        for c in compared
    ])
    return (prev.select("user_id", F.col("received_at").alias("changed_at"), F.inline(changes))
            .filter("changed").drop("changed"))


def failing_profiles(profiles: DataFrame) -> DataFrame:
    """Whole profile versions that break schema rules, with the array ``issues``."""
    versions = first_per_key(profiles, ["user_id", "received_at"], [F.lit(1)])
    t = normalized_type(F.col("user_type"))
    is_driver, is_customer = t == "driver", t == "customer"
    rating = F.col("user_rating")
    tenths = rating * 10
    rating_bad = (rating.isNull() | (rating < 3.5) | (rating > 5.0)
                  | (F.abs(tenths - F.round(tenths)) > 1e-8))
    checks = {
        "unknown_type": t.isNull() | ~t.isin("driver", "customer"),
        "bad_created_at": parse_iso(F.col("created_at")).isNull(),
        "bad_rating": rating_bad,
        "missing_email": (is_driver | is_customer) & F.col("email").isNull(),
        "missing_driver_field": is_driver & (F.col("driver_license_number").isNull()
                                             | F.col("driver_rating_count").isNull()
                                             | F.col("years_of_experience").isNull()
                                             | F.col("vehicle_id").isNull()),
        "missing_customer_field": is_customer & (F.col("customer_loyalty_status").isNull()
                                                 | F.col("total_rides").isNull()
                                                 | F.col("average_fare_amount").isNull()),
        "bad_tier": is_customer & F.col("customer_loyalty_status").isNotNull()
        & ~F.col("customer_loyalty_status").isin(*LOYALTY_TIERS),
    }
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return versions.withColumn("issues", F.array_compact(flagged)).filter(F.size("issues") > 0)


def shared_emails(profiles: DataFrame) -> DataFrame:
    """Emails (trimmed, lower-cased) held by two or more users' latest versions."""
    latest = latest_versions(profiles, ["email"]).select("user_id", F.lower(F.trim("email")).alias("email"))
    grouped = latest.filter(F.col("email").isNotNull()).groupBy("email").agg(
        F.count_distinct("user_id").alias("users"),
        F.array_sort(F.collect_set("user_id")).alias("user_ids"),
    )
    return grouped.filter(F.col("users") >= 2)


def user_documents(profiles: DataFrame) -> DataFrame:
    """Messages with the latest profile of every user: the id as key, a JSON object as value.

    Drivers and customers carry the fields of their kind, others the common
    ones; missing values are written as null.
    """
    def document(*more: str) -> Column:
        return F.to_json(F.struct(*USER_COLUMNS, *more), {"ignoreNullFields": "false"})

    kind = normalized_type(F.col("user_type"))
    body = (F.when(kind == "driver", document(*DRIVER_COLUMNS))
            .when(kind == "customer", document("email", *CUSTOMER_COLUMNS)).otherwise(document()))
    latest = latest_received(profiles, "user_id")
    return latest.select(F.encode("user_id", "UTF-8").alias("key"), F.encode(body, "UTF-8").alias("value"))
