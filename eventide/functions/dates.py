"""Calendar days of epoch-microsecond timestamps, and day labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00"}


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def local_date(timestamp_micros: Column | str, tz: str = "UTC") -> Column:
    """Calendar date in zone ``tz`` of microseconds since 1970-01-01 00:00 UTC.

    Independent of the session time zone. For UTC the day number is exact
    integer arithmetic; other zones go through ``convert_timezone`` on a
    zone-less timestamp, which applies the zone's rules for that instant.
    """
    ts = _as_column(timestamp_micros)
    if tz in _UTC_NAMES:
        day = (ts - F.pmod(ts, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
        return F.date_from_unix_date(day.cast("int"))
    utc_wall = F.timestamp_add(
        "MICROSECOND", ts, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall).cast("date")


def day_end(day: Column | str, tz: str = "UTC") -> Column:
    """When a calendar day of zone ``tz`` ends, in microseconds since 1970-01-01 00:00 UTC."""
    midnight = F.date_add(_as_column(day), 1).cast("timestamp_ntz")
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), midnight)
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), utc_wall)


def date_key(day: Column | str) -> Column:
    """``yyyyMMdd`` text of a date, the shard naming of the export."""
    return F.date_format(_as_column(day), "yyyyMMdd")


def day_label(day: Column | str) -> Column:
    """Short axis label: month/day without zero padding, e.g. ``3/5``."""
    return F.date_format(_as_column(day), "M/d")


def range_label(start: dt.date, end: dt.date) -> Column:
    """The range as shown in report titles and the digest: ``yyyy/MM/dd~yyyy/MM/dd``."""
    return F.lit(f"{start:%Y/%m/%d}~{end:%Y/%m/%d}")
