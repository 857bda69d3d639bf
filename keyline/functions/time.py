"""Time arithmetic on epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MS_PER_DAY = 86_400_000
LONG_MAX = (1 << 63) - 1
# Milliseconds from 0001-01-01 to 9999-12-31, the days that every reader of a table can show.
CALENDAR_MS = (-62_135_596_800_000, 253_402_300_799_999)
US_PER_DAY = 86_400_000_000


def floor_to(value: Column, step: int) -> Column:
    """Largest multiple of ``step`` at or below ``value`` (exact for longs); the lowest long if there is none."""
    return F.when(value.isNotNull(), F.coalesce(F.try_subtract(value, F.pmod(value, F.lit(step))), F.lit(-LONG_MAX - 1)))


def plus_ms(ms: Column, more: int) -> Column:
    """``ms + more``, held at the ends of the 64-bit range instead of overflowing."""
    return F.when(ms.isNotNull(), F.coalesce(F.try_add(ms, F.lit(more).cast("bigint")), F.lit(LONG_MAX if more > 0 else -LONG_MAX - 1)))


def ms_to_timestamp(ms: Column) -> Column:
    """Timestamp of epoch milliseconds; null where a timestamp cannot hold them."""
    bound = LONG_MAX // MICROS_PER_MS
    return F.when(ms.between(-bound, bound), F.timestamp_millis(F.greatest(F.least(ms, F.lit(bound)), F.lit(-bound))))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), 3_600_000_000))


def utc_hour_of_ms(ms: Column) -> Column:
    return ms_to_timestamp(floor_to(ms, 3_600_000))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("int"))


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds; null outside the years 1 to 9999."""
    day = F.when(ms.between(*CALENDAR_MS), F.floor(ms / F.lit(MS_PER_DAY)))
    return F.date_from_unix_date(day.try_cast("int"))


def parse_duration_ms(text: str | int) -> int:
    """``"15 seconds"``, ``"1 minute"``, ``"2 hours"`` or a number of ms."""
    if isinstance(text, int):
        return text
    parts = text.strip().split()
    amount = float(parts[0])
    unit = parts[1].lower().rstrip("s") if len(parts) > 1 else "ms"
    scale = {"ms": 1, "millisecond": 1, "second": 1000, "sec": 1000, "minute": 60_000,
             "min": 60_000, "hour": 3_600_000, "day": 86_400_000}[unit]
    return int(amount * scale)
