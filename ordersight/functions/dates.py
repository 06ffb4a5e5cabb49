"""Calendar helpers. Days and months are counted as boundaries crossed, not elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date or zone-free timestamp, as a DATE."""
    return F.trunc(F.to_date(_c(col)), "month")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from start to end: 23:59 to 00:01 the next day is 1."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start))).cast("long")


def month_offset(start: Column | str, end: Column | str) -> Column:
    """Month starts crossed from start to end: late January to early February is 1."""
    s, e = _c(start), _c(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("long")
