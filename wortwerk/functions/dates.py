"""Date bucket functions for rolling daily series up to coarser periods."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(d: Column) -> Column:
    return d


def week(d: Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(d, "week")


def month(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter(d: Column) -> Column:
    """First day of the calendar quarter."""
    return F.trunc(d, "quarter")


def year(d: Column) -> Column:
    return F.trunc(d, "year")


def quarter_30day(d: Column) -> Column:
    """The service's original quarter arithmetic, which assumes 30-day months.

    date - (day of month - 1) days - ((month - 1) mod 3) * 30 days.
    """
    back = (F.dayofmonth(d) - 1) + ((F.month(d) - 1) % 3) * 30
    return F.date_sub(d, back)


def half_month(d: Column) -> Column:
    """1st of the month for days 1-15, the 16th for days 16-31."""
    return F.when(F.dayofmonth(d) <= 15, F.trunc(d, "month")).otherwise(F.date_add(F.trunc(d, "month"), 15))


BUCKETS: dict[str, Callable[[Column], Column]] = {
    "day": day,
    "week": week,
    "month": month,
    "quarter": quarter,
    "year": year,
    "quarter_30day": quarter_30day,
}


def bucket_function(granularity: str | Callable[[Column], Column]) -> Callable[[Column], Column]:
    """Resolve a bucket name, or pass a caller-supplied ``Column -> Column`` function through."""
    if callable(granularity):
        return granularity
    try:
        return BUCKETS[granularity]
    except KeyError:
        raise ValueError(f"unknown granularity {granularity!r}; use one of {sorted(BUCKETS)}") from None
