"""Reports over clean landed trips: per trip, per day, per cell, per party."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import in_bbox
from tripflow.functions.times import US_PER_HOUR, duration_within, epoch_us
from tripflow.operators import metrics as M
from tripflow.operators.dedupe import dedupe_trips as dedupe_history
from tripflow.plans.common import COORDS, clean_history
from tripflow.session import ensure_utc
from tripflow.sources import tables


def dedupe_trips(spark: SparkSession, root: str) -> DataFrame:
    """Landed trips once per trip_id, the latest landing winning; no validation."""
    ensure_utc(spark)
    return dedupe_history(tables.trip_history(spark, root))


def trip_distances(spark: SparkSession, root: str) -> DataFrame:
    """Per clean trip: whole scheduled minutes and haversine metres."""
    return M.with_trip_measures(clean_history(spark, root, COORDS)).select("trip_id", "minutes", "distance_m")


def trip_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per day, clean trips by scheduled length in whole minutes."""
    m = M.with_minutes(clean_history(spark, root, []))
    return m.groupBy(F.to_date("start_time").alias("day"), F.col("minutes").cast("int").alias("minutes")) \
        .agg(F.count(F.lit(1)).alias("trips"))


def trips_by_distance_band(spark: SparkSession, root: str) -> DataFrame:
    """Per day, clean trips by distance band (km, lower bound inclusive; unknown for null)."""
    m = M.with_trip_measures(clean_history(spark, root, COORDS))
    return m.groupBy(F.to_date("start_time").alias("day"), M.distance_band(F.col("distance_m")).alias("band")) \
        .agg(F.count(F.lit(1)).alias("trips"))


def trips_in_bbox(spark: SparkSession, root: str, lat_min: float = -10, lat_max: float = 10,
                  lon_min: float = 170, lon_max: float = -170) -> DataFrame:
    """Clean trips with pickup and drop-off inside a box that may wrap the antimeridian."""
    t = clean_history(spark, root, COORDS)
    inside = (in_bbox(F.col("start_lat"), F.col("start_lon"), lat_min, lat_max, lon_min, lon_max)
              & in_bbox(F.col("end_lat"), F.col("end_lon"), lat_min, lat_max, lon_min, lon_max))
    return t.filter(inside).select("trip_id", "start_lat", "start_lon", "end_lat", "end_lon")


def implausible_trips(spark: SparkSession, root: str, max_kmh: float = 200) -> DataFrame:
    """Clean trips faster than ``max_kmh`` on average, or that never move."""
    m = M.with_trip_measures(clean_history(spark, root, COORDS)).filter(F.col("distance_m").isNotNull())
    speed = F.col("distance_m") / F.lit(1000.0) / (F.col("minutes") / F.lit(60.0))
    m = m.withColumn("speed_kmh", speed)
    reason = F.when(F.col("speed_kmh") > max_kmh, F.lit("too_fast")).when(F.col("distance_m") == 0, F.lit("no_movement"))
    return m.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select("trip_id", "distance_m", "minutes", "speed_kmh", "reason")


def pickup_hotspots(spark: SparkSession, root: str, window: str = "1 hour", cell_deg: float = 0.01,
                    k: int = 10) -> DataFrame:
    """The k busiest pickup grid cells in each window."""
    return M.pickup_hotspots(clean_history(spark, root, COORDS), window, cell_deg, k)


def pickup_dropoff_flows(spark: SparkSession, root: str, cell_deg: float = 0.1, k: int = 20) -> DataFrame:
    """Per day, the k busiest origin-destination pairs of grid cells."""
    return M.od_flows(clean_history(spark, root, COORDS), cell_deg, k)


def driver_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per day, the k drivers with the most clean trips."""
    return M.driver_leaderboard(clean_history(spark, root, ["driver_id"]), k)


def trips_rollup_day_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trips and minutes per (day, hour), day subtotals and a grand total."""
    m = M.with_minutes(clean_history(spark, root, []))
    r = m.rollup(F.to_date("start_time").alias("day"), F.hour("start_time").cast("int").alias("hour")).agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("minutes").cast("bigint").alias("total_minutes"),
    )
    # grouping_id is 0, 1 (hour rolled up) or 3 (both): map to levels 0, 1, 2.
    level = F.when(F.col("level") == 3, F.lit(2)).otherwise(F.col("level"))
    return r.select(level.alias("level"), "day", "hour", "trips", "total_minutes")


def hourly_series_gap_filled(spark: SparkSession, root: str) -> DataFrame:
    """Trip starts per hour over a continuous hourly calendar (zero-filled)."""
    t = clean_history(spark, root, [])
    per_hour = t.groupBy(F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("trips"))
    bounds = per_hour.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    cal = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return cal.join(per_hour, "hour_start", "left").select(
        "hour_start", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


def _daily_trips(spark: SparkSession, root: str) -> DataFrame:
    per_day = clean_history(spark, root, []).groupBy(F.to_date("start_time").alias("day")) \
        .agg(F.count(F.lit(1)).alias("trips"))
    return M.daily_series(per_day)


def rolling_trip_average(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips (zero-filled) with the mean over that day and the six before.

    The series has one row per calendar day, so the unpartitioned window
    runs over a few thousand rows at most.
    """
    daily = _daily_trips(spark, root)
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return daily.select("day", "trips", F.avg("trips").over(w).alias("avg_7d"))


def day_over_day_trip_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips against the previous day: change and relative change."""
    daily = _daily_trips(spark, root)
    prev = F.lag("trips").over(Window.orderBy("day"))
    d = daily.withColumn("prev_trips", prev)
    return d.select(
        "day", "trips", "prev_trips",
        (F.col("trips") - F.col("prev_trips")).alias("change"),
        F.when(F.col("prev_trips") != 0,
               (F.col("trips") - F.col("prev_trips")) / F.col("prev_trips").cast("double")).alias("pct_change"),
    )


def vehicle_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and day: trips, minutes and distinct drivers."""
    m = M.with_minutes(clean_history(spark, root, ["driver_id", "vehicle_id"]).filter(F.col("vehicle_id").isNotNull()))
    return m.groupBy("vehicle_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("minutes").cast("bigint").alias("total_minutes"),
        F.count_distinct("driver_id").alias("drivers"),
    )


def repeat_customer_driver_pairs(spark: SparkSession, root: str, min_trips: int = 3) -> DataFrame:
    """Customer-driver pairs with at least ``min_trips`` clean trips together."""
    t = clean_history(spark, root, ["customer_id", "driver_id"]).filter(
        F.col("customer_id").isNotNull() & F.col("driver_id").isNotNull())
    g = t.groupBy("customer_id", "driver_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    return g.filter(F.col("trips") >= min_trips)


def daily_unique_customers_approx(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Per day: exact clean trips and HyperLogLog++ estimates of distinct customers and drivers."""
    t = clean_history(spark, root, ["customer_id", "driver_id"])
    return t.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("driver_id", rsd).alias("drivers"),
    )


def trip_distance_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per day: approximate 50th, 90th and 99th percentile distance (rank error <= 1/accuracy)."""
    m = M.with_trip_measures(clean_history(spark, root, COORDS)).filter(F.col("distance_m").isNotNull())
    q = m.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("distance_m", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("day", "trips", *[F.col("q")[i].cast("bigint").alias(n)
                                      for i, n in enumerate(["p50_m", "p90_m", "p99_m"])])


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per day: riding customers, first-time riders and returning riders."""
    t = clean_history(spark, root, ["customer_id"]).filter(F.col("customer_id").isNotNull())
    days = t.select("customer_id", F.to_date("start_time").alias("day")).distinct()
    first = days.groupBy("customer_id").agg(F.min("day").alias("first_day"))
    j = days.join(first, "customer_id")
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_customers"),
        F.count_if(F.col("day") > F.col("first_day")).alias("returning_customers"),
    )


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts by first trip week; active customers in each later week."""
    t = clean_history(spark, root, ["customer_id"]).filter(F.col("customer_id").isNotNull())
    weeks = t.select("customer_id", F.date_trunc("week", "start_time").cast("date").alias("week")).distinct()
    cohort = weeks.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    j = weeks.join(cohort, "customer_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    active = j.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("customers"))
    size = active.filter(F.col("week_offset") == 0).select("cohort_week", F.col("customers").alias("cohort_size"))
    return active.join(size, "cohort_week").select("cohort_week", "week_offset", "customers", "cohort_size")


def history_trip_quality(spark: SparkSession, root: str) -> DataFrame:
    """Daily data-quality report over all landed rows (no dedupe, no validation)."""
    ensure_utc(spark)
    h = tables.trip_history(spark, root).withColumn("trip_date", F.to_date("start_time"))
    cols = [c for c in h.columns if c != "trip_date"]
    others = [c for c in cols if c != "ingested_at"]
    whole = h.groupBy("trip_date", *cols).agg(F.count(F.lit(1)).alias("n"))
    # distinct whole rows per trip without ingested_at: more than one landing differing only there.
    per_trip = whole.groupBy("trip_date", "trip_id", *[c for c in others if c != "trip_id"]).agg(
        F.count(F.lit(1)).alias("landings"))
    relanded = per_trip.filter(F.col("landings") > 1).groupBy("trip_date").agg(
        F.count_distinct("trip_id").alias("relanded"))
    bad_duration = F.col("end_time").isNotNull() & ~duration_within(F.col("start_time"), F.col("end_time"), 10, 60)
    late = (epoch_us(F.col("ingested_at")) - epoch_us(F.col("start_time"))) > F.lit(US_PER_HOUR)
    base = whole.groupBy("trip_date").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("trip_id").alias("trips"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.col("end_time").isNull(), F.col("n")).otherwise(0)).alias("null_end_time"),
        F.sum(F.when(bad_duration, F.col("n")).otherwise(0)).alias("bad_duration"),
        F.sum(F.when(F.col("start_lat").isNull() | F.col("start_lon").isNull(), F.col("n")).otherwise(0)).alias("null_pickup"),
        F.sum(F.when(F.col("vehicle_id").isNull(), F.col("n")).otherwise(0)).alias("null_vehicle"),
        F.sum(F.when(F.col("customer_id").isNull(), F.col("n")).otherwise(0)).alias("null_customer"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_rows"),
    )
    out = base.join(relanded, "trip_date", "left").withColumn("relanded", F.coalesce("relanded", F.lit(0)))
    names = ["rows", "trips", "repeated_rows", "relanded", "null_end_time", "bad_duration", "null_pickup",
             "null_vehicle", "null_customer", "late_rows"]
    return out.select("trip_date", *[F.col(c).cast("bigint").alias(c) for c in names])


def dates_to_refresh(spark: SparkSession, root: str, since: str = "2026-02-20T00:00:00") -> DataFrame:
    """Trip dates touched by rows landed at or after ``since`` (UTC), with row counts."""
    ensure_utc(spark)
    h = tables.trip_history(spark, root).filter(F.col("ingested_at") >= F.lit(since).cast("timestamp"))
    first, last = F.to_date("start_time"), F.coalesce(F.to_date("end_time"), F.to_date("start_time"))
    days = F.when(last >= first, F.sequence(first, last)).otherwise(F.array(first))
    return h.select(F.explode(days).alias("trip_date")).groupBy("trip_date").agg(F.count(F.lit(1)).alias("new_rows"))


def pickup_demand_by_hour_of_week(spark: SparkSession, root: str, cell_deg: float = 0.1) -> DataFrame:
    """Clean-trip pickups per grid cell and hour of the week (0 = Monday 00:00 UTC).

    The weekly demand profile a dispatcher plans driver supply with.  Trips
    with a null pickup coordinate are ignored.
    """
    from tripflow.functions.geo import grid_cell

    t = clean_history(spark, root, ["start_lat", "start_lon"]).filter(
        F.col("start_lat").isNotNull() & F.col("start_lon").isNotNull())
    how = ((F.dayofweek("start_time") + 5) % 7) * 24 + F.hour("start_time")
    return t.groupBy(grid_cell(F.col("start_lat"), cell_deg).alias("cell_lat"),
                     grid_cell(F.col("start_lon"), cell_deg).alias("cell_lon"),
                     how.cast("int").alias("hour_of_week")).agg(F.count(F.lit(1)).alias("trips"))
