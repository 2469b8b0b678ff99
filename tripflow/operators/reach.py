"""Distinct customers, drivers and vehicles of any range of dates, from one summary a day.

A summary counts the day's trips and holds a HyperLogLog sketch of each kind of
party. Sketches of several days unite without counting anyone twice, so a range
costs as many small rows as it has days, however many trips they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.dedupe import clean_trips
from tripflow.sources.tables import replace_days, stored_or_none

PARTIES = {"customers": "customer_id", "drivers": "driver_id", "vehicles": "vehicle_id"}
#: 2 ** 14 registers: estimates are within 0.8 % two times in three, small counts nearly exact.
SKETCH_BITS = 14


def daily_summaries(trips: DataFrame) -> DataFrame:
    """Trips starting each day, and a sketch of each kind of party among them."""
    sketches = [F.hll_sketch_agg(c, SKETCH_BITS).alias(n) for n, c in PARTIES.items()]
    return trips.groupBy(F.to_date("start_time").alias("day")).agg(F.count("*").alias("trips"), *sketches)


def renew_summaries(landings: DataFrame, path: str) -> list:
    """Bring the summaries in ``path`` up to date with the landed trips and return the days renewed.

    Every summary notes the last landing it knew of. Later ones renew the days
    of their trips, those of earlier landings of the same trips included. The
    loader's clock must not run backwards.
    """
    stored = stored_or_none(landings.sparkSession, path)
    known = stored.agg(F.max("known_until")).head()[0] if stored else None
    until = landings.agg(F.max("ingested_at")).head()[0]
    start = F.to_date("start_time")
    if known is None:
        days, affected = [r[0] for r in landings.select(start).distinct().collect()], landings
    elif until == known:
        return []
    else:
        moved = landings.where(F.col("ingested_at") > F.lit(known)).select("trip_id").distinct()
        days = [r[0] for r in landings.join(moved, "trip_id", "left_semi").select(start).distinct().collect()]
        # All landings of the trips that any landing puts on one of the days.
        affected = landings.join(landings.where(start.isin(days)).select("trip_id").distinct(), "trip_id", "left_semi")
    summaries = daily_summaries(clean_trips(affected).where(start.isin(days))).withColumn("known_until", F.lit(until))
    replace_days(summaries, path, "day", days)
    return days


def parties_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Trips and estimated distinct parties of each range.

    ``ranges``: end_day and days, the number of days that end with it. A range
    without trips gives no row.
    """
    each = ranges.select("end_day", "days", F.explode(F.sequence(F.date_sub("end_day", F.col("days") - 1), "end_day")).alias("day"))
    united = [F.hll_sketch_estimate(F.hll_union_agg(n)).alias(n) for n in PARTIES]
    return each.join(summaries, "day").groupBy("end_day", "days").agg(F.sum("trips").alias("trips"), *united)
