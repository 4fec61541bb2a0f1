"""Text helpers with the white-space rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, NBSP)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def blank(col: Column) -> Column:
    """True for null or white-space-only text."""
    return col.isNull() | (strip_ws(col) == "")
