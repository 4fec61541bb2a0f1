"""Date parsing and validity-interval predicates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"


def iso_date(col: Column) -> Column:
    """Strict ISO calendar date; empty or invalid text gives null."""
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, ISO_DATE))


def active_at(van: Column, tot: Column, as_of) -> Column:
    """Interval test: van < t and (tot null or tot > t); null van is false."""
    t = F.lit(as_of) if not isinstance(as_of, Column) else as_of
    return F.coalesce(van.isNotNull() & (van < t) & (tot.isNull() | (tot > t)), F.lit(False))


def as_date(value) -> _dt.date:
    """Accept a date, datetime or ISO text and return a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_timestamp(value) -> _dt.datetime:
    """Accept a datetime or ISO text and return a timezone-aware UTC datetime."""
    if isinstance(value, _dt.datetime):
        ts = value
    else:
        ts = _dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return ts
