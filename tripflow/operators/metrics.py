"""Dashboard metrics over trips: windows, ticks, grid cells and rankings.

Every aggregation here is an ordinary ``groupBy`` with partial (map-side)
aggregation, so hot keys are combined before the shuffle.  Rankings run on
the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import distance_m, grid_cell
from tripflow.functions.times import epoch_us, interval_us, ntz_from_us, whole_minutes


def with_trip_measures(trips: DataFrame) -> DataFrame:
    """Add ``minutes`` (whole, rounded down) and ``distance_m`` (haversine, whole metres)."""
    return trips.withColumns({
        "minutes": whole_minutes(F.col("start_time"), F.col("end_time")),
        "distance_m": distance_m(F.col("start_lat"), F.col("start_lon"), F.col("end_lat"), F.col("end_lon")),
    })


def with_minutes(trips: DataFrame) -> DataFrame:
    """Add ``minutes``: end minus start in whole minutes, rounded down."""
    return trips.withColumn("minutes", whole_minutes(F.col("start_time"), F.col("end_time")))


def _window_bounds(w: Column) -> list[Column]:
    return [w["start"].cast("timestamp_ntz").alias("window_start"), w["end"].cast("timestamp_ntz").alias("window_end")]


def trip_metrics(trips: DataFrame, window: str = "5 minutes", slide: str | None = None,
                 time_col: str = "start_time") -> DataFrame:
    """Trips, whole minutes and metres per tumbling (or sliding) window of start time.

    Windows are half-open and aligned to midnight UTC.  Works on streams
    when ``time_col`` carries a watermark.
    """
    m = with_trip_measures(trips)
    w = F.window(F.col(time_col), window, slide) if slide else F.window(F.col(time_col), window)
    agg = m.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("total_minutes"),
        F.coalesce(F.sum("distance_m"), F.lit(0)).cast("bigint").alias("total_distance_m"),
    )
    return agg.select(*_window_bounds(F.col("w")), "trips", "total_minutes", "total_distance_m")


def tick_expansion(trips: DataFrame, tick: str = "5 minutes") -> DataFrame:
    """One row per (trip, tick) for each tick t with start_time < t <= end_time."""
    t = interval_us(tick)
    s, e = epoch_us(F.col("start_time")), epoch_us(F.col("end_time"))
    first = (F.floor(s / F.lit(t)) + 1) * F.lit(t)
    last = F.floor(e / F.lit(t)) * F.lit(t)
    ticks = F.when(first <= last, F.sequence(first, last, F.lit(t))).otherwise(F.array().cast("array<bigint>"))
    return trips.select("*", F.explode(ticks).alias("_tick_us")).withColumn("tick", ntz_from_us(F.col("_tick_us")))


def active_trips(trips: DataFrame, tick: str = "5 minutes") -> DataFrame:
    """Trips under way at each tick (start_time < tick <= end_time); empty ticks absent."""
    exp = tick_expansion(trips.select("start_time", "end_time"), tick)
    return exp.groupBy("tick").agg(F.count(F.lit(1)).alias("active_trips"))


def rank_within(df: DataFrame, group: list[str], order: list[Column], k: int | None, name: str = "rank") -> DataFrame:
    """Dense 1..n ranking per group without shared ranks; keep ranks <= k."""
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    return out.filter(F.col(name) <= k) if k is not None else out


def pickup_hotspots(trips: DataFrame, window: str = "1 hour", cell_deg: float = 0.01, k: int = 10) -> DataFrame:
    """The k busiest pickup grid cells per window; ties to the lower cell."""
    pts = trips.filter(F.col("start_lat").isNotNull() & F.col("start_lon").isNotNull())
    counted = pts.groupBy(
        F.window("start_time", window).alias("w"),
        grid_cell(F.col("start_lat"), cell_deg).alias("cell_lat"),
        grid_cell(F.col("start_lon"), cell_deg).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("pickups"))
    ranked = rank_within(counted, ["w"], [F.col("pickups").desc(), "cell_lat", "cell_lon"], k)
    return ranked.select(*_window_bounds(F.col("w")), "cell_lat", "cell_lon", "pickups", "rank")


def od_flows(trips: DataFrame, cell_deg: float = 0.1, k: int = 20) -> DataFrame:
    """Per day, the k busiest origin-destination cell pairs."""
    pts = trips.filter(F.col("start_lat").isNotNull() & F.col("start_lon").isNotNull()
                       & F.col("end_lat").isNotNull() & F.col("end_lon").isNotNull())
    counted = pts.groupBy(
        F.to_date("start_time").alias("day"),
        grid_cell(F.col("start_lat"), cell_deg).alias("origin_lat"),
        grid_cell(F.col("start_lon"), cell_deg).alias("origin_lon"),
        grid_cell(F.col("end_lat"), cell_deg).alias("dest_lat"),
        grid_cell(F.col("end_lon"), cell_deg).alias("dest_lon"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    ranked = rank_within(counted, ["day"], [F.col("trips").desc(), "origin_lat", "origin_lon", "dest_lat", "dest_lon"], k)
    return ranked.select("day", F.col("rank").cast("int"), "origin_lat", "origin_lon", "dest_lat", "dest_lon", "trips")


def driver_leaderboard(trips: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k drivers with most trips, then most minutes, then lowest id."""
    per = with_minutes(trips.filter(F.col("driver_id").isNotNull())).groupBy(
        F.to_date("start_time").alias("day"), "driver_id"
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("minutes").cast("bigint").alias("total_minutes"))
    ranked = rank_within(per, ["day"], [F.col("trips").desc(), F.col("total_minutes").desc(), "driver_id"], k)
    return ranked.select("day", F.col("rank").cast("int"), "driver_id", "trips", "total_minutes")


# Distance bands in km, lower bound inclusive: (label, lower km).
DISTANCE_BANDS = [("0-1", 0), ("1-5", 1), ("5-20", 5), ("20-100", 20), ("100-1000", 100), ("1000+", 1000)]


def distance_band(distance: Column) -> Column:
    expr = F.when(distance.isNull(), F.lit("unknown"))
    for label, lower in reversed(DISTANCE_BANDS):
        expr = expr.when(distance >= lower * 1000, F.lit(label))
    return expr


def daily_series(per_day: DataFrame, day_col: str = "day", value_col: str = "trips") -> DataFrame:
    """Fill the calendar from the first to the last day with zero rows.

    ``per_day`` is already aggregated (one row per day), so the calendar is
    small and is built with ``sequence`` from its min and max.
    """
    bounds = per_day.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    cal = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(day_col))
    return cal.join(per_day, day_col, "left").select(
        day_col, F.coalesce(F.col(value_col), F.lit(0)).cast("bigint").alias(value_col))


def vehicle_metrics(trips: DataFrame, categories: DataFrame, window: str = "1 hour") -> DataFrame:
    """Per window and vehicle category: trips, whole minutes, distinct vehicles.

    ``categories`` has one row per vehicle_id with its ``vehicle_category``.
    Trips are first combined per (window, vehicle), so the busiest vehicle
    reaches the join as one row per window, and each joined row is one
    distinct vehicle.  Unknown or null vehicles form the null category.
    """
    per = with_minutes(trips).groupBy(F.window("start_time", window).alias("w"), "vehicle_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("minutes").alias("minutes"))
    j = per.join(categories.select("vehicle_id", "vehicle_category"), "vehicle_id", "left")
    g = j.groupBy("w", "vehicle_category").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("minutes").cast("bigint").alias("total_minutes"),
        F.count("vehicle_id").alias("distinct_vehicles"),
    )
    return g.select(*_window_bounds(F.col("w")), "vehicle_category", "trips", "total_minutes", "distinct_vehicles")


def driver_metrics(trips: DataFrame) -> DataFrame:
    """Per driver and day: trips, whole minutes and distinct customers (null drivers ignored)."""
    return with_minutes(trips.filter(F.col("driver_id").isNotNull())).groupBy(
        "driver_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("minutes").cast("bigint").alias("total_minutes"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


def trips_per_key(trips: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Trip counts per non-null ``key`` (combined map-side before any join)."""
    return trips.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(alias or key)) \
        .agg(F.count(F.lit(1)).alias("trips"))


#: Profile columns that the tier figures read besides type and tier.
TIER_INPUTS = ["is_active", "user_rating", "average_fare_amount"]


def customer_metrics(customers: DataFrame, trips: DataFrame) -> DataFrame:
    """Per loyalty tier: customers, active ones, mean rating, mean profile fare, observed trips.

    ``customers`` has user_id, tier and ``TIER_INPUTS``.
    """
    return tier_metrics(customers, trips_per_key(trips, "customer_id", "user_id"))


def tier_metrics(customers: DataFrame, trips_per_user: DataFrame) -> DataFrame:
    """The figures of :func:`customer_metrics` from trip counts (user_id, trips)."""
    j = customers.join(trips_per_user, "user_id", "left")
    return j.groupBy("tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_active")).alias("active_customers"),
        F.avg("user_rating").alias("mean_rating"),
        F.avg("average_fare_amount").alias("mean_profile_fare"),
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("observed_trips"),
    )
