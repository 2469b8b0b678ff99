"""Per-driver interval sweeps that stay balanced under a hot driver.

One driver may own a large share of all trips, so nothing here partitions
by driver alone.  Each trip has a bounded length (``max_minutes``), hence a
trip can only interact with trips that started at most ``max_minutes``
(plus a gap) earlier.  Work is therefore partitioned by (driver, time
bucket) and every bucket also receives the few trips of the preceding
``halo`` that can reach into it.  Only tiny per-(driver, bucket) summaries
are combined across buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import US_PER_DAY, epoch_us, interval_us, ntz_from_us

DEFAULT_BUCKET = "6 hours"


def _with_us(trips: DataFrame) -> DataFrame:
    return trips.select("trip_id", "driver_id",
                        epoch_us(F.col("start_time")).alias("s"), epoch_us(F.col("end_time")).alias("e"))


def _with_halo(trips: DataFrame, bucket_us: int, halo_us: int) -> DataFrame:
    """Rows tagged with ``bucket`` and ``home``; trips within ``halo_us`` of the
    next bucket's start are copied there with ``home = false``."""
    if halo_us > bucket_us:
        raise ValueError("bucket must be at least as long as the halo")
    b = F.floor(F.col("s") / F.lit(bucket_us))
    near_next = F.col("s") >= (b + 1) * F.lit(bucket_us) - F.lit(halo_us)
    tags = F.when(near_next, F.array(F.struct(b.alias("bucket"), F.lit(True).alias("home")),
                                     F.struct((b + 1).alias("bucket"), F.lit(False).alias("home")))) \
        .otherwise(F.array(F.struct(b.alias("bucket"), F.lit(True).alias("home"))))
    return trips.select("*", F.inline(tags))


def driver_shifts(trips: DataFrame, gap: str = "30 minutes", max_minutes: int = 60,
                  bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Split each driver's trips into shifts separated by breaks longer than ``gap``.

    A trip opens a shift when its start is more than ``gap`` after the latest
    end among the driver's earlier trips.  Trips must last at most
    ``max_minutes``.  Output: driver_id, shift_start, shift_end, trips.
    """
    gap_us = interval_us(gap)
    halo = max_minutes * 60_000_000 + gap_us
    bucket_us = max(interval_us(bucket), halo)
    rows = _with_halo(_with_us(trips.filter(F.col("driver_id").isNotNull())), bucket_us, halo)
    part = ["driver_id", "bucket"]
    before = Window.partitionBy(*part).orderBy("s", "trip_id").rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("e").over(before)
    flagged = rows.withColumn("opens", prev_end.isNull() | (F.col("s") > prev_end + F.lit(gap_us))) \
        .filter("home")
    upto = Window.partitionBy(*part).orderBy("s", "trip_id").rowsBetween(Window.unboundedPreceding, 0)
    local = flagged.withColumn("local_start", F.max(F.when(F.col("opens"), F.col("s"))).over(upto))
    # Last shift opened in each (driver, bucket); carried into later buckets.
    last = flagged.groupBy(*part).agg(F.max(F.when(F.col("opens"), F.col("s"))).alias("last_open"))
    carry_w = Window.partitionBy("driver_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("carry", F.max("last_open").over(carry_w)).select(*part, "carry")
    assigned = local.join(carry, part).withColumn("shift_us", F.coalesce("local_start", "carry"))
    shifts = assigned.groupBy("driver_id", "shift_us").agg(
        F.max("e").alias("end_us"), F.count(F.lit(1)).alias("trips"))
    return shifts.select("driver_id", ntz_from_us(F.col("shift_us")).alias("shift_start"),
                         ntz_from_us(F.col("end_us")).alias("shift_end"), "trips")


def overlap_stats(trips: DataFrame, max_minutes: int = 60, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Per driver: trips, unordered pairs of overlapping trips, peak concurrency.

    Intervals are half-open [start, end).  Pairs are counted by a sweep, never
    materialised: at each trip start, the number of the driver's trips
    already under way is the number of pairs that trip closes.
    """
    halo = max_minutes * 60_000_000
    bucket_us = max(interval_us(bucket), halo)
    rows = _with_halo(_with_us(trips.filter(F.col("driver_id").isNotNull())), bucket_us, halo)
    events = rows.select("driver_id", "bucket", "trip_id", "home", F.inline(F.array(
        F.struct(F.col("s").alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("delta")),
        F.struct(F.col("e").alias("t"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")),
    )))
    w = Window.partitionBy("driver_id", "bucket").orderBy("t", "kind", "trip_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    swept = events.withColumn("active", F.coalesce(F.sum("delta").over(w), F.lit(0)))
    starts = swept.filter((F.col("kind") == 1) & F.col("home"))
    per = starts.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("active").cast("bigint").alias("overlapping_pairs"),
        (F.max("active") + 1).cast("int").alias("max_concurrent"),
    )
    return per.filter(F.col("overlapping_pairs") > 0)


def busy_time(trips: DataFrame, slice_: str = "1 hour") -> DataFrame:
    """Per driver and day: length of the union of trip intervals, in microseconds.

    Each trip is cut at ``slice_`` boundaries (which divide the day); the
    union is computed per (driver, slice) with a running maximum of ends and
    the slices are summed per day.
    """
    sl = interval_us(slice_)
    if US_PER_DAY % sl:
        raise ValueError("slice must divide a day")
    t = _with_us(trips.filter(F.col("driver_id").isNotNull())).filter(F.col("e") > F.col("s"))
    first = F.floor(F.col("s") / F.lit(sl))
    last = F.floor((F.col("e") - 1) / F.lit(sl))
    pieces = t.select("driver_id", "trip_id", "s", "e", F.explode(F.sequence(first, last)).alias("slice"))
    cs = F.greatest(F.col("s"), F.col("slice") * F.lit(sl))
    ce = F.least(F.col("e"), (F.col("slice") + 1) * F.lit(sl))
    clipped = pieces.select("driver_id", "trip_id", "slice", cs.alias("cs"), ce.alias("ce"))
    w = Window.partitionBy("driver_id", "slice").orderBy("cs", "trip_id").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("ce").over(w)
    gained = F.greatest(F.lit(0), F.col("ce") - F.greatest(F.col("cs"), F.coalesce(reach, F.col("cs"))))
    per = clipped.select("driver_id", "slice", gained.alias("gained"))
    day = ntz_from_us(F.floor(F.col("slice") * F.lit(sl) / F.lit(US_PER_DAY)) * F.lit(US_PER_DAY)).cast("date")
    out = per.groupBy("driver_id", day.alias("day")).agg(F.sum("gained").cast("bigint").alias("busy_us"))
    return out.filter(F.col("busy_us") > 0).withColumn(
        "utilization", F.col("busy_us") / F.lit(float(US_PER_DAY)))


def asof_versions(facts: DataFrame, versions: DataFrame, key: Column, version_key: str, fact_time: Column,
                  version_time: str, fact_id: str) -> DataFrame:
    """For each fact, the version with the greatest ``version_time`` not after ``fact_time``.

    Equi-join on the key (a user has few versions, so the fan-out is small)
    keeping candidates not after the fact, then the latest per fact.  The
    pick is partitioned by the fact id alone: a hot key may have been split
    across tasks by adaptive skew handling, and the facts stay spread.
    """
    j = facts.join(versions, (key == versions[version_key]) & (versions[version_time] <= fact_time), "left")
    w = Window.partitionBy(F.col(fact_id)).orderBy(versions[version_time].desc_nulls_last(),
                                                   *[versions[c].asc_nulls_last() for c in versions.columns
                                                     if c not in (version_key, version_time)])
    return j.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")

