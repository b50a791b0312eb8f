"""Date and calendar expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Dates of timestamps are taken in UTC whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_from_parts(year, month) -> Column:
    """First day of (year, month); null when the year is null or the month is not 1-12."""
    y, m = _col(year), _col(month)
    valid = y.isNotNull() & m.between(1, 12)
    return F.when(valid, F.make_date(y, m, F.lit(1)))


def month_of_text(text, formats=("yyyy-MM-dd", "d/M/yyyy")) -> Column:
    """First day of the month of a date written in any of ``formats``.

    Month-end and month-start dates give the same month. Text that matches
    no format gives null (footers and prose are rejected, never raised).
    """
    t = F.trim(_col(text))
    parsed = F.coalesce(*[F.try_to_date(t, f) for f in formats])
    return F.trunc(parsed, "month")


def format_day_first(date) -> Column:
    """A date as ``dd/MM/yyyy`` text."""
    return F.date_format(_col(date), "dd/MM/yyyy")


def calendar_features(ds) -> dict[str, Column]:
    """Calendar parts of a date: year, month, day, weekday (Monday = 0),
    day of year and a weekend flag (Saturday or Sunday)."""
    d = _col(ds)
    weekday = F.weekday(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "weekday": weekday,
        "day_of_year": F.dayofyear(d),
        "is_weekend": F.when(weekday >= 5, 1).otherwise(0),
    }
