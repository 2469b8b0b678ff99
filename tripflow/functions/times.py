"""Time arithmetic on naive (UTC) date-times.

Jobs pin the session zone to UTC, so ``timestamp_ntz`` and ``timestamp``
values convert without shifting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR


_FULL = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::\d\d)?)?\z"
# The same with seconds or some separators left out.
_SHORT = r"^\d{4}-?\d\d-?\d\d[T ]\d\d:?\d\d(?::?\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"


def parse_iso(text: Column) -> Column:
    """ISO-8601 date-time text to a naive UTC ``timestamp_ntz``; null when it does not parse.

    A date alone is not a date-time. A time with a UTC offset is converted to
    UTC; one without means UTC. Seconds and the separators may be left out.
    """
    other = text
    for pattern, filled in ((r"^(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)", "$1-$2-$3T$4:$5"), (r"(T\d\d:\d\d)(?=\d)", "$1:"),
                            (r"(T\d\d:\d\d)(?![:\d])", "$1:00"), (r"([+-]\d\d)(\d\d)\z", "$1:$2")):
        other = F.regexp_replace(other, pattern, filled)
    full = F.when(text.rlike(_FULL), text).when(text.rlike(_SHORT), other)
    return full.try_cast("timestamp").cast("timestamp_ntz")


def epoch_us(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC for a naive or zoned timestamp."""
    return F.unix_micros(ts.cast("timestamp"))


def ntz_from_us(us: Column) -> Column:
    """Naive UTC date-time from epoch microseconds."""
    return F.timestamp_micros(us).cast("timestamp_ntz")


def duration_us(start: Column, end: Column) -> Column:
    return epoch_us(end) - epoch_us(start)


def whole_minutes(start: Column, end: Column) -> Column:
    """End minus start in whole minutes, rounded down (bigint)."""
    return F.floor(duration_us(start, end) / F.lit(US_PER_MINUTE)).cast("bigint")


def duration_within(start: Column, end: Column, min_minutes: int, max_minutes: int) -> Column:
    """True when end - start lies in [min_minutes, max_minutes] exactly, null-safe false."""
    d = duration_us(start, end)
    ok = (d >= F.lit(min_minutes * US_PER_MINUTE)) & (d <= F.lit(max_minutes * US_PER_MINUTE))
    return F.coalesce(ok, F.lit(False))


def iso_text(ts: Column) -> Column:
    """``datetime.isoformat`` text: six fraction digits, none when the fraction is zero."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def interval_us(text: str) -> int:
    """Parse '5 minutes', '1 hour', '30 seconds', '2 days' into microseconds."""
    n, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "millisecond": 1000, "second": US_PER_SECOND,
             "minute": US_PER_MINUTE, "hour": US_PER_HOUR, "day": US_PER_DAY, "week": 7 * US_PER_DAY}[unit]
    return int(float(n) * scale)
