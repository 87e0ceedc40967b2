"""Time expressions computed from epoch values, independent of the session time zone.

Log times are shop wall-clock values read as UTC and broker times are UTC instants,
so buckets, hours and days are taken from epoch microseconds rather than from
zone-dependent functions such as ``hour`` or ``to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def floor_to(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since 1970-01-01 00:00 UTC."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def day_start(date: Column) -> Column:
    """Midnight UTC at the start of ``date`` as a timestamp."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND).cast("bigint")


def parse_duration(text: str) -> int:
    """Seconds in a duration such as ``'1 hour'``, ``'15 minutes'`` or ``'5 seconds'``."""
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    if unit not in units:
        raise ValueError(f"unknown duration unit in {text!r}")
    return int(amount) * units[unit]
