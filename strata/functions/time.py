"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_start_seconds(d: Column | str) -> Column:
    """Epoch seconds of 00:00 UTC on a DATE."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(86400)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def utc_instant(instant: dt.datetime) -> Column:
    """A TIMESTAMP literal for ``instant``, read as UTC when it has no time zone."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (instant - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(instant: Column | str) -> Column:
    """The calendar date of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(instant)) / F.lit(86_400_000_000)).cast("int"))
