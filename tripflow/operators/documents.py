"""Ride documents: trips with their vehicle, driver and customer as nested records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.profiles import latest_versions
from tripflow.operators.vehicles import latest_registrations

VEHICLE_FIELDS = ["vehicle_id", "vehicle_make", "vehicle_model", "vehicle_category", "vehicle_model_year"]
DRIVER_FIELDS = ["user_id", "first_name", "last_name", "user_rating", "is_active", "years_of_experience",
                 "driver_rating_count"]
CUSTOMER_FIELDS = ["user_id", "first_name", "last_name", "user_rating", "is_active", "customer_loyalty_status"]


def packed(dim: DataFrame, key: str, join_key: str, fields: list[str], name: str) -> DataFrame:
    """Dimension rows as (join_key, struct of fields) ready for a left join."""
    return dim.select(F.col(key).alias(join_key), F.struct(*fields).alias(name))


def ride_documents(trips: DataFrame, vehicles: DataFrame, profiles: DataFrame,
                   vehicle_fields=VEHICLE_FIELDS, driver_fields=DRIVER_FIELDS,
                   customer_fields=CUSTOMER_FIELDS) -> DataFrame:
    """Left-join the latest vehicle, driver and customer records as structs.

    A null or unmatched key gives a null struct; no trip is dropped.  Works
    with a streaming ``trips`` frame (stream-static joins).
    """
    vcols = list(dict.fromkeys(["vehicle_id", "received_at", *vehicle_fields]))
    v = packed(latest_registrations(vehicles.select(*vcols)), "vehicle_id", "_vehicle_key", vehicle_fields, "vehicle")
    # One deduplicated user table serves both roles; only the needed columns are read.
    ucols = list(dict.fromkeys(["user_id", "received_at", *driver_fields, *customer_fields]))
    users = latest_versions(profiles.select(*ucols))
    d = packed(users, "user_id", "_driver_key", driver_fields, "driver")
    c = packed(users, "user_id", "_customer_key", customer_fields, "customer")
    out = (trips
           .join(v, trips["vehicle_id"] == v["_vehicle_key"], "left")
           .join(d, F.col("driver_id") == d["_driver_key"], "left")
           .join(c, F.col("customer_id") == c["_customer_key"], "left"))
    return out.drop("_vehicle_key", "_driver_key", "_customer_key")
