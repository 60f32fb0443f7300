"""Report periods and date labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PRESETS = ("this_month", "last_30_days", "this_year")


def period_bounds(
    as_of: dt.date,
    start: dt.date | None = None,
    end: dt.date | None = None,
    preset: str | None = None,
) -> tuple[dt.date, dt.date]:
    """Inclusive (start, end) of a report period.

    Explicit dates win; one given without the other leaves the other at its
    default. Otherwise 'this_month' (the default) runs from the first
    of as_of's month to as_of, 'last_30_days' from as_of − 30 to as_of (31
    dates), and 'this_year' over the whole calendar year of as_of.
    """
    if start is not None or end is not None:
        low, high = period_bounds(as_of, preset=preset)
        return low if start is None else start, high if end is None else end
    preset = preset or "this_month"
    if preset == "this_month":
        return as_of.replace(day=1), as_of
    if preset == "last_30_days":
        return as_of - dt.timedelta(days=30), as_of
    if preset == "this_year":
        return dt.date(as_of.year, 1, 1), dt.date(as_of.year, 12, 31)
    raise ValueError(f"unknown period preset {preset!r}; expected one of {PRESETS}")


def in_period(c: Column | str, start: dt.date, end: dt.date) -> Column:
    """start ≤ c ≤ end on literal dates, so the predicate reaches the file scan."""
    col = F.col(c) if isinstance(c, str) else c
    return col.between(F.lit(start), F.lit(end))


def day_label(c: Column | str) -> Column:
    """'Mar 02': English three-letter month and two-digit day."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "MMM dd")
