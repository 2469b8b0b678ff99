"""Declared schemas: nothing in tripflow infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

TOPIC = "ride_created"

# The six fields every trip message must carry, in wire order.
TRIP_FIELDS = ["trip_id", "start_time", "end_time", "start_location", "end_location", "status"]
# Optional party keys that follow them.
PARTY_FIELDS = ["customer_id", "driver_id", "vehicle_id"]

COORD = T.DecimalType(10, 7)
# Coordinates as given, to tell 90.00000004 from 90 before they are stored.
EXACT_COORD = T.DecimalType(18, 15)

# Records of the topic as Spark's Kafka source returns them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Message body as parsed: every field as text so that a wrongly typed value
# never spoils the whole record; locations are re-parsed on their own.
BODY_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in TRIP_FIELDS + PARTY_FIELDS]
)

TRIP_COLUMNS = ["trip_id", "start_time", "end_time", "start_lat", "start_lon", "end_lat", "end_lon",
                "status", "customer_id", "driver_id", "vehicle_id"]

TRIP_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("start_lat", COORD),
    T.StructField("start_lon", COORD),
    T.StructField("end_lat", COORD),
    T.StructField("end_lon", COORD),
    T.StructField("status", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
])

TRIP_HISTORY_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType())])

CLOSING_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("fare_amount", T.DecimalType(7, 2)),
    T.StructField("received_at", T.TimestampType()),
])

VEHICLE_COLUMNS = ["vehicle_id", "vehicle_identification_number", "vehicle_license_plate", "vehicle_make",
                   "vehicle_model", "vehicle_category", "vehicle_model_year"]

USER_COLUMNS = ["user_id", "first_name", "last_name", "user_name", "phone_number", "user_rating",
                "created_at", "is_active", "user_type", "user_schema_version"]
DRIVER_COLUMNS = ["email", "driver_license_number", "driver_rating_count", "years_of_experience", "vehicle_id"]
CUSTOMER_COLUMNS = ["customer_loyalty_status", "total_rides", "average_fare_amount"]
PROFILE_COLUMNS = USER_COLUMNS + DRIVER_COLUMNS + CUSTOMER_COLUMNS

# Loyalty tiers in their canonical spelling.
LOYALTY_TIERS = ["Bronze", "Silver", "Gold", "Platinum"]
