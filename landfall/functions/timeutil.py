"""Time helpers: NTZ literals and run instants.

Literals are built from text and cast to TIMESTAMP_NTZ so they fold to
constants, compare with microsecond precision, and reach the scan as pushed
filters. Python datetimes are never turned into session-zone timestamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FMT = "%Y-%m-%d"


def as_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def as_date(value: str | dt.datetime | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def ts_text(value: str | dt.datetime | dt.date) -> str:
    """ISO text of an instant, microseconds kept."""
    return as_datetime(value).isoformat(sep=" ", timespec="microseconds")


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal column."""
    return F.lit(ts_text(value)).cast("timestamp_ntz")


def day_text(value: str | dt.datetime | dt.date) -> str:
    return as_date(value).strftime(DATE_FMT)


def midnight_before(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Midnight of the calendar day before ``value``'s day."""
    return as_datetime(as_date(value)) - dt.timedelta(days=1)


_EPOCH = "1970-01-01 00:00:00"


def ntz_as_utc_instant(col: Column) -> Column:
    """A TIMESTAMP_NTZ wall-clock value as the TIMESTAMP instant with the same UTC reading.

    Structured Streaming's watermarks need instants; reading the wall clock as UTC
    keeps hour windows on whole wall-clock hours whatever the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col))


def utc_instant_as_ntz(col: Column) -> Column:
    """The inverse of :func:`ntz_as_utc_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit(_EPOCH).cast("timestamp_ntz"))
