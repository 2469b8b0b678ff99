"""The lakehouse: catalog tables of trips, drivers, customers and vehicles."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.dedupe import first_per_key, latest_received
from tripflow.plans.common import valid_topic_records
from tripflow.schemas import CUSTOMER_COLUMNS, DRIVER_COLUMNS, TRIP_COLUMNS, USER_COLUMNS, VEHICLE_COLUMNS
from tripflow.session import ensure_utc, job_dir
from tripflow.sources import tables
from tripflow.sources.catalog import merge_into_table

#: Parts of a table without dates; a merge rewrites those that it touches.
BUCKETS = 64


def known_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip: its first valid message, or its last landing if the topic has none.

    ``updated_at`` is when that row was published or landed, ``partition`` and
    ``offset`` tell the message and are null for landed trips.
    """
    live = valid_topic_records(spark, root).select(*TRIP_COLUMNS, F.col("timestamp").alias("updated_at"), "partition", "offset")
    landed = tables.trip_history(spark, root).withColumnRenamed("ingested_at", "updated_at")
    # Chosen among both in one pass: a join of the two would decode the topic twice.
    rows = live.unionByName(landed, allowMissingColumns=True)
    trips = first_per_key(rows, ["trip_id"], first_message_else_last_landing(), ["updated_at", "partition", "offset"])
    return trips.withColumn("trip_date", F.to_date("start_time"))


def first_message_else_last_landing() -> list[Column]:
    """Order in which rows of the same trip are preferred."""
    at = F.unix_micros("updated_at")
    return [F.col("offset").isNull(), F.when(F.col("offset").isNull(), -at).otherwise(at), F.col("partition"), F.col("offset")]


def _in_buckets(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumnRenamed("received_at", "updated_at").withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))


def build_lakehouse_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Merge everything received so far into the catalog tables of ``database`` and list their rows.

    Without a name a new database is made under the shared folder. ``trips`` is
    partitioned by ``trip_date``; ``drivers``, ``customers`` and ``vehicles``
    hold current records, and a user who changes sides leaves the old table.
    Running it again on the same data writes nothing.
    """
    ensure_utc(spark)
    if database is None:
        database = f"lakehouse_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{job_dir(spark, 'lakehouse')}'")
    merge_into_table(known_trips(spark, root), f"{database}.trips", "trip_id", "trip_date", first_message_else_last_landing())

    newest_first = [-F.unix_micros("updated_at")]
    users = _in_buckets(latest_received(tables.user_profiles(spark, root), "user_id"), "user_id")
    kind = F.lower(F.trim("user_type"))
    for name, own in (("driver", DRIVER_COLUMNS), ("customer", ["email", *CUSTOMER_COLUMNS])):
        merge_into_table(users.select(*USER_COLUMNS, *own, "updated_at", "bucket"), f"{database}.{name}s", "user_id", "bucket", newest_first, kind == name)
    vehicles = _in_buckets(latest_received(tables.vehicles(spark, root), "vehicle_id"), "vehicle_id").select(*VEHICLE_COLUMNS, "updated_at", "bucket")
    merge_into_table(vehicles, f"{database}.vehicles", "vehicle_id", "bucket", newest_first)

    def listed(name: str, id: str) -> DataFrame:
        rows = spark.table(f"{database}.{name}")
        date = F.col("trip_date") if name == "trips" else F.lit(None).cast("date").alias("trip_date")
        return rows.select(F.lit(name).alias("table_name"), F.col(id).alias("id"), date, "updated_at")

    return reduce(DataFrame.unionByName, [listed("trips", "trip_id"), listed("drivers", "user_id"), listed("customers", "user_id"), listed("vehicles", "vehicle_id")])
