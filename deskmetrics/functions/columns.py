"""Small column helpers used across the library."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A GUID in its 8-4-4-4-12 hexadecimal text form.
GUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def guid(col: Column | str) -> Column:
    """GUID text compared without regard to case: lower-cased, null kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def is_guid(col: Column) -> Column:
    """True when the text is a GUID; null for null."""
    return col.rlike(GUID_PATTERN)


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal that constant-folds and pushes into Parquet scans."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")


def utc_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP`` literal for a UTC wall-clock value, whatever the session zone."""
    return F.lit(value.replace(tzinfo=dt.timezone.utc))


def utc_instant(ts: Column) -> Column:
    """A UTC wall-clock ``TIMESTAMP_NTZ`` as a ``TIMESTAMP`` instant, independent of the session zone."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), seconds, F.lit("UTC")
    )


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` (wall-clock timestamps), as a double."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def month_start(col: Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(col), "month")


def utc_month(instant: Column) -> Column:
    """First day of the UTC month of a ``TIMESTAMP``, whatever the session zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int")), "month")


def time_of_day_minutes(ts: Column) -> Column:
    """Minutes since midnight of a wall-clock timestamp, with fraction (double).

    Built from the clock fields, so it does not depend on the session zone.
    """
    seconds = F.date_part(F.lit("SECOND"), ts).cast("double")
    return (F.hour(ts) * 60 + F.minute(ts)).cast("double") + seconds / F.lit(60.0)
