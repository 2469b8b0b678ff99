"""Dashboard tables kept current by recomputing only the touched trip dates.

Marts are Parquet tables partitioned by date and written with dynamic
partition overwrite, so a refresh replaces exactly the dates it recomputes
and is safe to repeat.  A trip touches every date from its start to its
end (a trip crossing midnight is under way on both days).

Beside the marts lies what they are made of: ``landings``, every valid topic
record and landed trip by trip date, and ``marks``, how far each source has
been read.  A refresh decodes only the records after the marks.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.times import duration_within
from tripflow.operators import metrics as M
from tripflow.operators import profiles as P
from tripflow.operators.conform import MAX_MINUTES, MIN_MINUTES, conform_messages
from tripflow.operators.dedupe import clean_trips, earliest_delivery
from tripflow.operators.vehicles import latest_registrations
from tripflow.schemas import TRIP_COLUMNS
from tripflow.session import ensure_utc, job_dir
from tripflow.sources import tables


def _dates(rows: DataFrame) -> DataFrame:
    """Start and end dates of the rows that marts count: those of a plausible duration."""
    counted = rows.filter(duration_within(F.col("start_time"), F.col("end_time"), MIN_MINUTES, MAX_MINUTES))
    return counted.select(F.explode(F.array(F.to_date("start_time"), F.to_date("end_time"))).alias("mart_date"))


def touched_dates(landings: DataFrame, vehicles: DataFrame, new: Column | None, registered: Column | None) -> DataFrame:
    """Distinct trip dates whose marts can change through ``new`` landings and vehicles ``registered`` anew.

    A new row touches the dates of its trip and, because it may supersede an
    earlier landing of the same trip, the dates of every row of that trip. A
    vehicle registered anew may have changed its category, which touches the
    dates of all its trips. Without conditions every date is touched.
    """
    if new is None or registered is None:
        return _dates(landings).distinct()
    trips = landings.filter(new).select("trip_id").distinct()
    again = vehicles.filter(registered).select("vehicle_id").distinct()
    return (_dates(landings.join(trips, "trip_id", "left_semi"))
            .unionByName(_dates(landings.join(again, "vehicle_id", "left_semi"))).distinct())


def read_marks(spark: SparkSession, out: str) -> dict[tuple[str, int], int]:
    """How far each source and topic partition has been read; empty before the first build."""
    marks = tables.stored_or_none(spark, f"{out}/marks")
    return {} if marks is None else {(r.source, r.part): r.until for r in marks.groupBy("source", "part").agg(F.max("until").alias("until")).collect()}


def _beyond(marks: dict, source: str, part: Column, value: Column) -> Column:
    """Rows of a source after its marks; rows of a part without a mark are all new."""
    known = {p: until for (s, p), until in marks.items() if s == source}
    after = [(part == p) & (value > until) for p, until in known.items()]
    return reduce(Column.__or__, after, ~part.isin(list(known)) if known else F.lit(True))


def new_landings(spark: SparkSession, root: str, marks: dict) -> DataFrame:
    """Valid topic records and landed trips after ``marks``, one table; a topic trip lands when published."""
    messages = tables.ride_messages(spark, root).where(_beyond(marks, "topic", F.col("partition"), F.col("offset")))
    live = conform_messages(messages, keep=("partition", "offset", "timestamp")).where("reject_reason is null")
    live = live.select(*TRIP_COLUMNS, F.col("timestamp").alias("ingested_at"), "partition", "offset")
    until = marks.get(("history", 0))
    landed = tables.trip_history(spark, root).select(*TRIP_COLUMNS, "ingested_at")
    if until is not None:
        landed = landed.where(F.col("ingested_at") > F.timestamp_micros(F.lit(until)))
    return landed.unionByName(live, allowMissingColumns=True)


def one_landing(landings: DataFrame) -> DataFrame:
    """Clean trips from landings: the first message of a trip counts, and of it and the landed rows the latest."""
    live = landings.where("offset is not null").withColumn("timestamp", F.col("ingested_at"))
    first = earliest_delivery(live).select(*TRIP_COLUMNS, "ingested_at")
    return clean_trips(landings.where("offset is null").select(*TRIP_COLUMNS, "ingested_at").unionByName(first))


def build_marts(spark: SparkSession, root: str, out: str, since: str | None = None,
                history: DataFrame | None = None, vehicles: DataFrame | None = None,
                new: Column | None = None, registered: Column | None = None, resolve=clean_trips) -> list:
    """Recompute the date-partitioned marts for the dates touched since ``since``.

    ``history`` defaults to the stored landed trips, ``vehicles`` to the stored
    registrations; ``new`` and ``registered`` tell their new rows, by default
    those from ``since`` on, and ``resolve`` makes clean trips of landings.
    Returns the touched dates. The marts of tiers and drivers have no date and
    are rebuilt whole: tiers from the stored daily counts of each customer,
    drivers from their latest profiles.
    """
    ensure_utc(spark)
    history = tables.trip_history(spark, root) if history is None else history
    vehicles = tables.vehicles(spark, root) if vehicles is None else vehicles
    if since is not None:
        new, registered = (F.col(c) >= F.lit(since).cast("timestamp") for c in ("ingested_at", "received_at"))
    # One row per calendar day at most, so the list is small whatever the data size.
    dates = sorted(r["mart_date"] for r in touched_dates(history, vehicles, new, registered).collect())
    start_d, end_d = F.to_date("start_time"), F.to_date("end_time")
    on_touched = start_d.isin(dates) | end_d.isin(dates)
    # All landings of the trips that any landing puts on a touched date.
    landings = history if new is None else history.join(history.filter(on_touched).select("trip_id").distinct(), "trip_id", "left_semi")
    # Reused by every mart below.  The dedupe is deterministic, so a lost
    # cached block is recomputed to the same rows.
    trips = resolve(landings).filter(on_touched).persist(StorageLevel.MEMORY_AND_DISK)
    # Trips under way on a touched date may have started the day before.
    by_start = trips.filter(start_d.isin(dates))

    def store(df: DataFrame, time: str, mart: str) -> None:
        dated = df.withColumn("mart_date", F.to_date(time)).filter(F.col("mart_date").isin(dates))
        tables.replace_days(dated, os.path.join(out, mart), "mart_date", dates)

    store(M.trip_metrics(by_start, "5 minutes"), "window_start", "trip_volume_5m")
    store(M.active_trips(trips, "5 minutes"), "tick", "active_trips")
    store(M.vehicle_metrics(by_start, latest_registrations(vehicles, ["vehicle_category"]), "1 hour").drop("window_end"), "window_start", "vehicle_categories")
    store(M.pickup_hotspots(by_start, "1 hour", 0.01, 10), "window_start", "hotspots")
    store(M.driver_metrics(by_start), "day", "driver_daily")
    daily = by_start.filter("customer_id is not null").groupBy(F.col("customer_id").alias("user_id"), start_d.alias("day")).agg(F.count("*").alias("trips"))
    store(daily, "day", "customer_daily")
    trips.unpersist()

    profiles = tables.user_profiles(spark, root)
    per_customer = spark.read.parquet(os.path.join(out, "customer_daily")).groupBy("user_id").agg(F.sum("trips").alias("trips"))
    tables.write_table(M.tier_metrics(P.customers(profiles, M.TIER_INPUTS), per_customer), os.path.join(out, "customer_tiers"), mode="overwrite")
    drivers = P.current_users(profiles, ["user_type", "user_rating", "years_of_experience"]).filter("user_type = 'driver'")
    tables.write_table(drivers.select(F.col("user_id").alias("driver_id"), "user_rating", "years_of_experience"), os.path.join(out, "drivers"), mode="overwrite")
    return dates


MARTS = ["trip_volume_5m", "active_trips", "vehicle_categories", "hotspots", "driver_daily", "customer_daily"]


def refresh_marts(spark: SparkSession, root: str, out: str) -> list:
    """Read what arrived since the last refresh, bring the marts up to date and return the dates they changed on.

    The marks are stored last, so a refresh that was cut off is done again.
    """
    ensure_utc(spark)
    marks, path = read_marks(spark, out), f"{out}/landings"
    number = marks.get(("refresh", 0), -1) + 1
    arrived = new_landings(spark, root, marks).withColumn("trip_date", F.to_date("start_time")).withColumn("ingest_batch", F.lit(number))
    tables.write_table(arrived, path, ["trip_date", "ingest_batch"], mode="overwrite", dynamic_overwrite=True)
    landings, vehicles = spark.read.parquet(path), tables.vehicles(spark, root)
    registered = _beyond(marks, "vehicles", F.lit(0), F.unix_micros("received_at"))
    dates = build_marts(spark, root, out, history=landings, vehicles=vehicles, resolve=one_landing,
                        new=F.col("ingest_batch") == number if marks else None, registered=registered if marks else None)

    def mark(source: str, rows: DataFrame, part: Column, until: Column) -> DataFrame:
        return rows.groupBy(part.cast("int").alias("part")).agg(F.max(until).cast("long").alias("until")).select(F.lit(source).alias("source"), "part", "until")

    own, none = landings.where(F.col("ingest_batch") == number), F.lit(0)
    read = [mark("topic", own.where("offset is not null"), F.col("partition"), F.col("offset")), mark("history", own.where("offset is null"), none, F.unix_micros("ingested_at")),
            mark("vehicles", vehicles, none, F.unix_micros("received_at")), mark("refresh", spark.range(1), none, F.lit(number))]
    reduce(DataFrame.unionByName, read).coalesce(1).write.mode("append").parquet(f"{out}/marks")
    return dates


MARTS = ["trip_volume_5m", "active_trips", "vehicle_categories", "hotspots", "driver_daily", "customer_daily"]


def refresh_dashboard_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the marts under ``out`` up to date with what arrived since their last refresh.

    Marts that do not exist yet are built in full. Returns one row per mart
    and date: the rows it holds after the refresh.
    """
    path = out or job_dir(spark, "marts")
    refresh_marts(spark, root, path)
    parts = [spark.read.parquet(os.path.join(path, m)).groupBy("mart_date").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(m).alias("mart"), "mart_date", "rows") for m in MARTS]
    return reduce(DataFrame.unionByName, parts)
