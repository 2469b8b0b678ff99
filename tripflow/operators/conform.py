"""Type and validate decoded trips (times, points, durations).

A record is valid when it decodes, carries the six trip fields, both times
parse as ISO date-times, the scheduled duration is ``min_minutes`` to
``max_minutes`` inclusive, and each location is exactly two numbers with
latitude in [-90, 90] and longitude in [-180, 180].  The first rule broken
names the ``reject_reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import duration_within, parse_iso
from tripflow.operators.messages import decoded
from tripflow.schemas import COORD, EXACT_COORD, TRIP_FIELDS

MIN_MINUTES = 10
MAX_MINUTES = 60

REJECT_REASONS = ["undecodable", "missing_field", "bad_timestamp", "bad_duration", "bad_location"]


def _good_location(loc: Column) -> Column:
    lat, lon = F.try_element_at(loc, F.lit(1)), F.try_element_at(loc, F.lit(2))
    ok = (F.size(loc) == 2) & lat.between(-90, 90) & lon.between(-180, 180)
    return F.coalesce(ok, F.lit(False))


def conform_columns(decoded: dict[str, Column], min_minutes: int = MIN_MINUTES,
                    max_minutes: int = MAX_MINUTES, start: Column | None = None,
                    end: Column | None = None) -> dict[str, Column]:
    """Typed trip columns and ``reject_reason`` from decoded field expressions."""
    start = parse_iso(decoded["start_time"]) if start is None else start
    end = parse_iso(decoded["end_time"]) if end is None else end
    sloc, eloc = decoded["start_location"], decoded["end_location"]
    missing = F.lit(False)
    for f in TRIP_FIELDS:
        missing = missing | decoded[f].isNull()
    reason = (
        F.when(decoded["body_format"].isNull(), F.lit("undecodable"))
        .when(missing, F.lit("missing_field"))
        .when(start.isNull() | end.isNull(), F.lit("bad_timestamp"))
        .when(~duration_within(start, end, min_minutes, max_minutes), F.lit("bad_duration"))
        .when(~(_good_location(sloc) & _good_location(eloc)), F.lit("bad_location"))
    )
    return {
        "trip_id": decoded["trip_id"],
        "start_time": start,
        "end_time": end,
        "start_lat": F.try_element_at(sloc, F.lit(1)).try_cast(COORD),
        "start_lon": F.try_element_at(sloc, F.lit(2)).try_cast(COORD),
        "end_lat": F.try_element_at(eloc, F.lit(1)).try_cast(COORD),
        "end_lon": F.try_element_at(eloc, F.lit(2)).try_cast(COORD),
        "status": decoded["status"],
        "customer_id": decoded["customer_id"],
        "driver_id": decoded["driver_id"],
        "vehicle_id": decoded["vehicle_id"],
        "reject_reason": reason,
    }


def conform_messages(messages: DataFrame, keep=("partition", "offset"), min_minutes: int = MIN_MINUTES,
                     max_minutes: int = MAX_MINUTES, with_format: bool = False) -> DataFrame:
    """Decode and conform raw topic records (projections only, no shuffle).

    Output: ``keep`` columns, the typed trip columns and ``reject_reason``
    (null for a valid trip), plus ``body_format`` when ``with_format``.
    Batch or streaming.  The times are
    parsed behind a generator, as the body is, so that filters on the reason
    or on the times do not repeat the parse.
    """
    keep = list(keep)
    need = keep + (["value"] if "value" not in keep else [])
    d = decoded(messages.select(*dict.fromkeys(need)), keep=need, coord=EXACT_COORD)
    staged = d.select(*need, "body_format", *TRIP_FIELDS, "customer_id", "driver_id", "vehicle_id",
                      F.inline(F.array(F.struct(parse_iso(F.col("start_time")).alias("_start"), parse_iso(F.col("end_time")).alias("_end")))))
    cols = conform_columns({**{c: F.col(c) for c in staged.columns}}, min_minutes, max_minutes,
                           start=F.col("_start"), end=F.col("_end"))
    fmt = ["body_format"] if with_format else []
    return staged.select(*keep, *fmt, *[c.alias(n) for n, c in cols.items()])


def conform_trips(decoded: DataFrame, min_minutes: int = MIN_MINUTES, max_minutes: int = MAX_MINUTES,
                  keep=("partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """Split decoded trips into (valid, rejected) frames.

    ``decoded`` has the columns of :func:`decode_messages`.
    """
    cols = conform_columns({c: F.col(c) for c in decoded.columns}, min_minutes, max_minutes)
    typed = decoded.select(*[F.col(c) for c in keep], *[c.alias(n) for n, c in cols.items()])
    valid = typed.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = typed.filter(F.col("reject_reason").isNotNull())
    return valid, rejected
