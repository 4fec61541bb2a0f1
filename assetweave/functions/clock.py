"""Local-time helpers for feed fetch instants (stored in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Europe/Brussels"


def local_wall_clock(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` as a zone-less timestamp."""
    return F.from_utc_timestamp(ts, zone)


def utc_offset_text(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """The zone's UTC offset at that instant as ``+HH:MM``."""
    seconds = F.unix_micros(local_wall_clock(ts, zone)) / F.lit(1_000_000) - F.unix_micros(ts) / F.lit(1_000_000)
    minutes = F.round(seconds / 60).cast("int")
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(sign, F.lpad((F.abs(minutes) / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((F.abs(minutes) % 60).cast("string"), 2, "0"))


def format_local_time(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.000+hh:mm`` in the local zone."""
    local = local_wall_clock(ts, zone)
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(".000"), utc_offset_text(ts, zone))


_DAY_MICROS = 86_400_000_000


def micros_of_day(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Microseconds since local midnight."""
    return F.pmod(F.unix_micros(local_wall_clock(ts, zone)), F.lit(_DAY_MICROS))


def seconds_of_day(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Whole seconds since local midnight."""
    return F.floor(micros_of_day(ts, zone) / F.lit(1_000_000)).cast("long")


def clock_seconds(text: str) -> int:
    """'HH:MM:SS' to seconds since midnight."""
    h, m, s = (int(p) for p in text.split(":"))
    return h * 3600 + m * 60 + s


def in_daily_window(ts: Column, start: str | None, end: str | None, zone: str = DEFAULT_ZONE) -> Column:
    """Inside a daily window with inclusive bounds that may wrap midnight.

    An unset bound means the window is always open.
    """
    if not start or not end:
        return F.lit(True)
    tod = micros_of_day(ts, zone)
    lo, hi = clock_seconds(start) * 1_000_000, clock_seconds(end) * 1_000_000
    if lo <= hi:
        return (tod >= lo) & (tod <= hi)
    return (tod >= lo) | (tod <= hi)


def until_next_start(ts: Column, start: str, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock seconds to the strictly next start (1 .. 86400)."""
    t = seconds_of_day(ts, zone)
    s = F.lit(clock_seconds(start))
    return F.when(s > t, s - t).otherwise(s + F.lit(86400) - t).cast("long")
